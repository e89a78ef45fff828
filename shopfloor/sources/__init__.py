"""Declared schemas, table readers and table writers."""

from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import read_table, stream_table, table_path
from shopfloor.sources.sinks import replace_table

__all__ = ["SCHEMAS", "read_table", "stream_table", "table_path", "replace_table"]
