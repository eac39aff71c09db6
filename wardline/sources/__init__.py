"""Table specifications and readers."""

from wardline.sources.catalog import CORE_TABLES, SPECS, ForeignKey, TableSpec, spec
from wardline.sources.load import (
    canonical_enum,
    conform,
    load_all_tables,
    load_table,
    read_table,
    read_tables,
    table_path,
)

__all__ = [
    "CORE_TABLES", "SPECS", "ForeignKey", "TableSpec", "spec", "canonical_enum", "conform", "load_all_tables",
    "load_table", "read_table", "read_tables", "table_path",
]
