"""The dashboard's panel data and filter lists, as DataFrame functions.

Aggregates read the price history (typed observations) or the station table; the panel
calculations (latest value, shares, pivots) run on the small aggregated results.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.calendar import week_start, year_start
from pricetrail.functions.stats import exact_mean
from pricetrail.profile import DEFAULT_BRANDS, DEFAULT_DATE_RANGE, DEFAULT_PRODUCTS, MATRIX_BRANDS


def stations_by_brand_year(history: DataFrame, brands: Sequence[str] = DEFAULT_BRANDS) -> DataFrame:
    """Distinct stations per (year, brand) for the chosen brands; NULL dates form a NULL year."""
    chosen = history.where(F.col("brand").isin(*brands))
    return chosen.groupBy(year_start(F.col("collected_on")).alias("time"), "brand").agg(
        F.count_distinct("station_id").alias("stations")
    )


def stations_by_state(stations: DataFrame) -> DataFrame:
    """Station rows with an id per state of the station table (not distinct)."""
    return stations.groupBy("state").agg(F.count("station_id").alias("stations"))


def stations_by_brand(stations: DataFrame, brands: Sequence[str] = DEFAULT_BRANDS) -> DataFrame:
    """Distinct stations per current brand, for the chosen brands."""
    chosen = stations.where(F.col("brand").isin(*brands))
    return chosen.groupBy("brand").agg(F.count_distinct("station_id").alias("stations"))


def state_brand_matrix(stations: DataFrame, brands: Sequence[str] = MATRIX_BRANDS) -> DataFrame:
    """Per state, distinct stations of each brand (exact match); 0 for an absent brand."""
    counts = [
        F.count_distinct(F.when(F.col("brand") == b, F.col("station_id"))).alias(b.lower().replace(" ", "_"))
        for b in brands
    ]
    return stations.groupBy("state").agg(*counts)


def weekly_avg_price(history: DataFrame, products: Sequence[str] = DEFAULT_PRODUCTS) -> DataFrame:
    """Unweighted mean sale price per (Monday week, product) for the chosen products."""
    chosen = history.where(F.col("product").isin(*products))
    return chosen.groupBy(week_start(F.col("collected_on")).alias("time"), "product").agg(
        exact_mean(F.col("sale_price")).alias("avg_price")
    )


def in_date_range(df: DataFrame, date_from: str, date_to: str, day: str = "collected_on") -> DataFrame:
    """Rows collected between two dates, inclusive.

    On a table partitioned by (year, month) an equivalent predicate on the partition
    keys is added, so that whole months outside the range are never read.
    """
    start, end = F.lit(date_from).cast("date"), F.lit(date_to).cast("date")
    out = df.where(F.col(day).between(start, end))
    if {"year", "month"} <= set(df.columns):
        key = F.col("year") * 100 + F.col("month")
        out = out.where(
            key.between(F.year(start) * 100 + F.month(start), F.year(end) * 100 + F.month(end))
        )
    return out


def weekly_avg_price_in_range(
    history: DataFrame,
    products: Sequence[str] = DEFAULT_PRODUCTS,
    date_from: str = DEFAULT_DATE_RANGE[0],
    date_to: str = DEFAULT_DATE_RANGE[1],
) -> DataFrame:
    return weekly_avg_price(in_date_range(history, date_from, date_to), products)


def distinct_values(history: DataFrame, column: str) -> DataFrame:
    """Every raw value of a column, NULL included, for a filter list."""
    return history.select(column).distinct()


def latest_weekly_price(weekly: DataFrame) -> DataFrame:
    """Per product, the newest week with a non-NULL average, and that average."""
    known = weekly.where(F.col("time").isNotNull() & F.col("avg_price").isNotNull())
    return known.groupBy("product").agg(
        F.max("time").alias("week"), F.max_by("avg_price", "time").alias("avg_price")
    )


def latest_brand_count(by_year: DataFrame) -> DataFrame:
    """Per brand, the station count of its own most recent year."""
    known = by_year.where(F.col("time").isNotNull())
    return known.groupBy("brand").agg(
        F.year(F.max("time")).alias("year"), F.max_by("stations", "time").alias("stations")
    )


def brand_share(by_brand: DataFrame) -> DataFrame:
    """Each brand's count as a percentage of the total over the rows given.

    The input is the aggregate of the chosen brands, one row per brand, so the
    whole-table window covers a handful of rows.
    """
    total = F.sum("stations").over(Window.partitionBy())
    return by_brand.withColumn("share_pct", F.try_divide(100.0 * F.col("stations"), total))


def state_brand_share(matrix: DataFrame, brands: Sequence[str] = MATRIX_BRANDS) -> DataFrame:
    """Each brand's share of the state's total over the matrix brands; NULL when it is 0."""
    names = [b.lower().replace(" ", "_") for b in brands]
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    shares = {f"{n}_pct": F.try_divide(100.0 * F.col(n), total) for n in names}
    return matrix.withColumns(shares)


def series_pivot(df: DataFrame, time: str, label: str, value: str, labels: Sequence[str]) -> DataFrame:
    """A panel as a chart reads it: one row per time, in order, and one column per label.

    Columns are named after their label in lower case, with '_' for other characters; missing
    points stay NULL. A NULL time comes last.
    """
    wide = df.groupBy(time).pivot(label, list(labels)).agg(F.first(value))
    names = [re.sub("[^a-z0-9]+", "_", x.lower()).strip("_") for x in labels]
    return wide.toDF(time, *names).orderBy(F.asc_nulls_last(time))
