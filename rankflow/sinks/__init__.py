"""Day-partitioned ranking tables: creating them and replacing whole days."""

from rankflow.sinks.day_tables import (
    TableStore,
    clear_day,
    create_day_table,
    fresh_store,
    read_day_table,
    replace_days,
    shared_folder,
)

__all__ = [
    "TableStore",
    "clear_day",
    "create_day_table",
    "fresh_store",
    "read_day_table",
    "replace_days",
    "shared_folder",
]
