"""Column expressions (``Column -> Column``) used by the operators.

All are built from Spark's own functions, so they run inside whole-stage code generation.
"""

from quarry.functions.events import (event_subtype_enum, event_type_enum, event_type_word,
                                     event_rest_words, is_number, is_whole_number, is_event_time,
                                     null_if_blank, or_default, split_list, to_enum, to_flag, to_number)
from quarry.functions.hashing import city_bucket, java_string_hash, uniform_draw
from quarry.functions.stats import mean_of, variance_of
from quarry.functions.arrays import let
from quarry.functions.text import (clean_for_index, clean_for_stats, tokens)

__all__ = [
    "tokens", "clean_for_stats", "clean_for_index",
    "event_type_word", "event_rest_words", "event_type_enum", "event_subtype_enum",
    "is_number", "is_whole_number", "is_event_time", "null_if_blank", "split_list",
    "to_enum", "to_number", "to_flag", "or_default",
    "let", "java_string_hash", "city_bucket", "uniform_draw", "mean_of", "variance_of",
]
