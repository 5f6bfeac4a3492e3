"""Sources and sinks: declared schemas, table readers, validated ingest, bundles."""

from podium.sources.schemas import SCHEMAS
from podium.sources.tables import read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
