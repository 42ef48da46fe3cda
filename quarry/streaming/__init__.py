"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress and aggregation state in a checkpoint folder, and writes
each micro-batch's changed rows to ``{output}/batch_id=N`` with an overwrite of that one
folder, so a replayed batch after a failure rewrites the same data (exactly-once effect).
:func:`current_table` resolves the latest row per key.
"""

from quarry.streaming.tables import CompactedTable, current_table, run_to_compacted_table, run_to_table
from quarry.streaming.jobs import (field_profile_stream, merge_vehicle_records, user_vin_state_stream,
                                   vehicle_catalog, vehicle_records, vin_activity_from_state, word_count_stream)

__all__ = ["current_table", "run_to_table", "word_count_stream", "field_profile_stream",
           "user_vin_state_stream", "vin_activity_from_state", "CompactedTable", "run_to_compacted_table",
           "vehicle_records", "merge_vehicle_records", "vehicle_catalog"]
