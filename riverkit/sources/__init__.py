"""Sources: typed tables, text lines and message topics."""

from riverkit.sources.tables import SCHEMAS, read_table, stream_table, table_path
from riverkit.sources.text import numbered_lines, stream_lines
from riverkit.sources.topics import decoded_records, kafka_records, topic_snapshot, topic_values

__all__ = [
    "SCHEMAS", "decoded_records", "kafka_records", "numbered_lines", "read_table",
    "stream_lines", "stream_table", "table_path",
    "topic_snapshot", "topic_values",
]
