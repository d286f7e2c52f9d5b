"""Reading, validating and publishing tables."""

from ledgerlens.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    require_columns,
    table_path,
)
from ledgerlens.sources.publish import drop_snapshot, publish, shared_dir, stage_table

__all__ = [
    "TABLE_SCHEMAS",
    "drop_snapshot",
    "publish",
    "read_table",
    "require_columns",
    "shared_dir",
    "stage_table",
    "table_path",
]
