"""Sinks: Parquet tables and the reporting warehouse."""

from pricetrail.sinks.files import append_table, overwrite_partitions, overwrite_table

__all__ = [
    "append_table",
    "overwrite_partitions",
    "overwrite_table",
]
