"""Write modes for catalog tables and JDBC databases."""

from tallystar.sinks.modes import (
    APPEND,
    RECREATE,
    RELOAD,
    REPLACE,
    Staged,
    TableWrite,
    publish,
    stage_all,
    swap_all,
    write_table,
)

__all__ = ["APPEND", "RECREATE", "RELOAD", "REPLACE", "Staged", "TableWrite", "publish", "stage_all", "swap_all", "write_table"]
