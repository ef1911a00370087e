"""Table sources and sinks: Parquet tables, headed CSV, JSON documents."""

from scorewatch.sources.tables import (
    read_csv_table,
    read_features,
    read_table,
    register_table,
    write_csv_table,
    write_features,
)

__all__ = [
    "read_csv_table",
    "read_features",
    "read_table",
    "register_table",
    "write_csv_table",
    "write_features",
]
