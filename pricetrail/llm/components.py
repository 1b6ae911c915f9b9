"""Connected components of a large link table.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014). Every step is an aggregation and a join; its result
goes to the shared checkpoint folder, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.workspace import shared_root


def _state(links: DataFrame) -> tuple:
    """Count and order-free hash of the links: equal states mean equal tables."""
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def _drop_finished_work(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of earlier steps.

    It does so once the driver's JVM has collected the plans that made them, which a driver with
    little to do may put off while the executors' disks fill.
    """
    spark.sparkContext._jvm.System.gc()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest reachable node.

    `links` has columns u and v of one orderable type, in any direction, repeats allowed.
    """
    shared_root(links.sparkSession)
    down = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = _state(down)
    while state[0]:
        both = down.union(down.select("v", "u"))
        least = both.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        large = (
            down.join(least, down.v == least.w)
            .select("u", F.least("v", "m").alias("v"))
            .distinct()
        )
        least = large.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        small = large.join(least, large.u == least.w)
        down = (
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("w", "m"))
            .where("u != v")
            .distinct()
            .checkpoint()
        )
        before, state = state, _state(down)
        if state == before:
            break
    _drop_finished_work(links.sparkSession)
    roots = down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
