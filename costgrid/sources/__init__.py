"""Reading the source roles with declared schemas, and writing committed tables."""

from costgrid.sources.loader import SchemaMismatchError, Sources, check_schema, load_source
from costgrid.sources.tables import SnapshotTable, UpsertLog

__all__ = [
    "SchemaMismatchError",
    "SnapshotTable",
    "Sources",
    "UpsertLog",
    "check_schema",
    "load_source",
]
