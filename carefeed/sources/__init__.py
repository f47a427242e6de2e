"""Declared schemas, table readers and the versioned state store."""

from carefeed.sources.schemas import SCHEMAS, STATE_SCHEMA, RESPONSE_LOG_SCHEMA
from carefeed.sources.tables import load_sources, read_table, empty_table

__all__ = ["SCHEMAS", "STATE_SCHEMA", "RESPONSE_LOG_SCHEMA", "load_sources", "read_table", "empty_table"]
