"""Parquet sinks: partition-replacing writes and whole-table replacement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pricetrail.profile import PARTITION_COLUMNS
from pricetrail.workspace import path_exists, run_folder, shuffles_deleted_after

#: Folder value of a partition key that is NULL.
HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def overwrite_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str] = PARTITION_COLUMNS
) -> None:
    """Writes `df` partitioned by month, replacing only the partitions present in `df`.

    Rows with a NULL date share one default partition, replaced like any other. The
    rebalance hint lets adaptive execution split a large month into several tasks
    while each task still writes few partitions, instead of every task writing a file
    into every month.
    """
    with shuffles_deleted_after(df.sparkSession):
        (
            df.hint("rebalance", *partition_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(path)
        )


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replaces a whole unpartitioned table."""
    with shuffles_deleted_after(df.sparkSession):
        df.write.mode("overwrite").parquet(path)


def stored_apart(df: DataFrame) -> DataFrame:
    """`df` computed once into a table of its own, read back from there.

    For rows that several steps read, or that replace part of their own source. The files are
    compressed by column and the plan's shuffle files go at once, unlike with a checkpoint.
    """
    path = run_folder(df.sparkSession, "apart")
    overwrite_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clear_partition(like: DataFrame, path: str, keys: Mapping[str, object]) -> None:
    """Leaves one partition of a table without rows; `like` gives the table's columns.

    Replacing partitions only reaches those that have new rows, so an empty one is written.
    """
    folder = "/".join([path, *(f"{k}={HIVE_NULL if v is None else v}" for k, v in keys.items())])
    if path_exists(like.sparkSession, folder):
        overwrite_table(like.drop(*keys).limit(0), folder)


def append_table(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def replace_partitioned_table(
    df: DataFrame, path: str, partition_cols: Sequence[str] = PARTITION_COLUMNS
) -> None:
    """Replaces a whole partitioned table (for tables recomputed in full, such as gold)."""
    with shuffles_deleted_after(df.sparkSession):
        (
            df.hint("rebalance", *partition_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*partition_cols)
            .parquet(path)
        )
