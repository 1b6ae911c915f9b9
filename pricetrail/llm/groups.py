"""Work on groups of rows that no task has to hold whole.

A group of any size is cut into blocks of bounded size, and every pair of blocks becomes
one unit of work, so that all pairs of rows can be compared without listing them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, keys: list[str], member: str, size: int) -> DataFrame:
    """Each row of a group of two or more, once for every pair of blocks it belongs to.

    Adds `_low`, `_high` (the pair of blocks) and `_block` (the row's own). Rows sharing
    keys, `_low` and `_high` are at most about 2 * `size`. Groups of one row are left out.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / size).cast("int")
    own = F.pmod(F.xxhash64(member, F.lit(17)), blocks).cast("int")
    return (
        rows.join(counts, keys)
        .withColumn("_block", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("_low", F.least("_block", "_other"))
        .withColumn("_high", F.greatest("_block", "_other"))
        .drop("_n", "_other")
    )


def map_groups(
    rows: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table | None], schema: str, batch_rows: int = 20_000
) -> DataFrame:
    """Calls `work` with the rows of each group and returns what it gives.

    Rows stream through sorted partitions; a task holds one group at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, held = [], 0
        for group in _groups(batches, keys):
            out = work(group)
            if out is not None and out.num_rows:
                ready.append(out)
                held += out.num_rows
            if held >= batch_rows:
                yield from pa.concat_tables(ready).combine_chunks().to_batches()
                ready, held = [], 0
        if ready:
            yield from pa.concat_tables(ready).combine_chunks().to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    open_key, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, dtype=bool)
        for k in keys:
            column = batch.column(k).to_numpy(zero_copy_only=False)
            changed[1:] |= column[1:] != column[:-1]
        cuts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            key = tuple(batch.column(k)[start].as_py() for k in keys)
            if parts and key != open_key:
                yield pa.Table.from_batches(parts)
                parts = []
            open_key = key
            parts.append(batch.slice(start, end - start))
    if parts:
        yield pa.Table.from_batches(parts)
