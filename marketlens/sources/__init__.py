"""Table schemas, readers and report sinks."""

from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import read_table, scan_shards, load

__all__ = ["SCHEMAS", "read_table", "scan_shards", "load"]
