"""Readers and writers of the library's inputs and outputs."""

from quarry.sources.readers import (AVRO, read_city_buckets, read_event_log, read_impressions, read_lines,
                                    read_listings, read_session_records, read_table, split_paths)
from quarry.sources.writers import (write_by_category, write_city_buckets, write_json_text,
                                    write_kv_text, write_session_records, write_single_csv,
                                    write_tuple_text)

__all__ = [
    "AVRO", "split_paths", "read_city_buckets", "read_lines", "read_event_log", "read_impressions", "read_listings",
    "read_session_records", "read_table", "write_kv_text", "write_json_text", "write_tuple_text",
    "write_city_buckets", "write_single_csv", "write_session_records", "write_by_category",
]
