"""Cheap estimates on very large histories, and the random audit sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.calendar import month_start, week_start, year_start
from pricetrail.profile import DEFAULT_BRANDS, PRODUCTS, STATES

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_stations_by_brand_year(
    history: DataFrame, brands: Sequence[str] = DEFAULT_BRANDS, rsd: float = DISTINCT_RSD
) -> DataFrame:
    chosen = history.where(F.col("brand").isin(*brands))
    return chosen.groupBy(year_start(F.col("collected_on")).alias("time"), "brand").agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("stations_est")
    )


def approx_distinct_stations_by_state_month(typed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    day = F.col("collected_on")
    rows = typed.where(day.isNotNull())
    return rows.groupBy(F.year(day).alias("year"), F.month(day).alias("month"), "state").agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("stations_est"),
        F.count(F.lit(1)).alias("observations"),
    )


def approx_weekly_price_quantiles(
    typed: DataFrame, quantiles: Sequence[float] = (0.1, 0.5, 0.9), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    day, price = F.col("collected_on"), F.col("sale_price")
    rows = typed.where(day.isNotNull() & price.isNotNull())
    sketch = F.percentile_approx(price, list(quantiles), accuracy)
    agg = rows.groupBy(week_start(day).alias("week"), "product").agg(
        F.count(F.lit(1)).alias("n"), sketch.alias("_q")
    )
    names = [f"p{round(q * 100):02d}" for q in quantiles]
    return agg.select("week", "product", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def audit_sample(raw: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Up to `k` rows per (state, product) stratum, drawn uniformly without replacement.

    Every row gets a key from a hash of the seed, its content and its copy number, and the `k`
    smallest keys of each stratum are kept, so a seed gives the same rows however the input is
    partitioned. Spark applies the per-stratum limit before the shuffle, so no stratum is
    gathered whole into one task.
    """
    rows = raw.where(F.col("state").isin(*STATES) & F.col("product").isin(*PRODUCTS))
    # Repeated rows are separate candidates, told apart by their number.
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    content = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns]
    keyed = copies.withColumn("_draw", F.xxhash64(F.lit(seed), "_copy", *content))
    order = Window.partitionBy("state", "product").orderBy("_draw")
    picked = keyed.withColumn("_pick", F.row_number().over(order)).where(F.col("_pick") <= k)
    return picked.select(*rows.columns)


#: Of the sketches kept by month: a standard error of 0.8% with at most 16 KB each.
SKETCH_SIZE = 14


def station_summaries(typed: DataFrame) -> DataFrame:
    """One mergeable sketch of the surveyed stations per state and month."""
    rows = typed.select("state", month_start(F.col("collected_on")).alias("month"), "station_id").dropna(subset=["month", "station_id"])
    return rows.groupBy("state", "month").agg(F.hll_sketch_agg("station_id", F.lit(SKETCH_SIZE)).alias("stations"))


def stations_in_periods(summaries: DataFrame) -> DataFrame:
    """Distinct stations of every range of months of a state, from the monthly sketches alone.

    From each first month on, the sketches are merged month by month; the work is bounded by the
    calendar, however many stations there are.
    """
    months = summaries.groupBy("state").agg(F.sort_array(F.collect_list(F.struct("month", "stations"))).alias("months"))
    ranges = months.select("state", "months", F.explode(F.sequence(F.lit(1), F.size("months"))).alias("first"))
    rest = F.slice("months", F.col("first") + 1, F.size("months"))
    start = F.array(F.element_at("months", F.col("first")))

    def merged(done: Column, month: Column) -> Column:
        union = F.hll_union(F.element_at(done, -1)["stations"], month["stations"])
        return F.concat(done, F.array(F.struct(month["month"].alias("month"), union.alias("stations"))))

    periods = ranges.select("state", F.element_at("months", F.col("first"))["month"].alias("from_month"), F.inline(F.aggregate(rest, start, merged)))
    return periods.select("state", "from_month", F.col("month").alias("to_month"), F.hll_sketch_estimate("stations").cast("double").alias("stations_est"))
