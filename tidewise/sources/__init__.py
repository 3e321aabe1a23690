"""Sources and sinks: declared schemas, table and stream readers, topic decoding, writers."""

from .schemas import SCHEMAS
from .tables import distinct_rows, read_table, stream_table, table_path

__all__ = ["SCHEMAS", "distinct_rows", "read_table", "stream_table", "table_path"]
