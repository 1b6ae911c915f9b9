"""Diagnostics of delivered files: repeats, late rows, unreadable values, spellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.calendar import file_half_year
from pricetrail.functions.parsing import is_unparseable, parse_day_first_date, parse_decimal_comma
from pricetrail.functions.text import digits_only, normalize_spelling
from pricetrail.profile import PRODUCTS, RAW_COLUMNS, SOURCE_FILE, STATES



def duplicate_rows_report(raw: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows over all columns (NULL equal to NULL), repeats."""
    distinct_rows = raw.groupBy(SOURCE_FILE, *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(SOURCE_FILE).agg(
        F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def _file_period(typed: DataFrame) -> DataFrame:
    """Adds the first and last month index of the half-year each file name states."""
    year, half = file_half_year(F.col(SOURCE_FILE))
    first = year * 12 + (half - 1) * 6
    return typed.withColumns({"_first": first, "_last": first + 5})


def batch_month_footprint(typed: DataFrame) -> DataFrame:
    """Per file and (year, month) bucket its rows touch: rows, and whether in its half-year."""
    counted = typed.groupBy(SOURCE_FILE, "year", "month").agg(F.count(F.lit(1)).alias("rows"))
    month = F.col("year") * 12 + F.col("month") - 1
    with_period = _file_period(counted)
    in_period = F.when(F.col("year").isNotNull(), month.between(F.col("_first"), F.col("_last")))
    return with_period.select(SOURCE_FILE, "year", "month", "rows", in_period.alias("in_period"))


def late_rows_report(typed: DataFrame) -> DataFrame:
    """Per file and month, rows dated outside the file's half-year; early if before it."""
    counted = typed.where(F.col("collected_on").isNotNull()).groupBy(SOURCE_FILE, "year", "month").agg(
        F.count(F.lit(1)).alias("rows")
    )
    month = F.col("year") * 12 + F.col("month") - 1
    with_period = _file_period(counted)
    outside = with_period.where(~month.between(F.col("_first"), F.col("_last")))
    return outside.select(SOURCE_FILE, "year", "month", "rows", (month < F.col("_first")).alias("early"))


def unparseable_values_report(raw: DataFrame) -> DataFrame:
    """Per file and typed column: rows and distinct texts present but not readable."""
    checks = [
        ("collected_on", parse_day_first_date(F.col("collected_on"))),
        ("sale_price", parse_decimal_comma(F.col("sale_price"))),
        ("purchase_price", parse_decimal_comma(F.col("purchase_price"))),
    ]
    bad = [
        F.when(is_unparseable(F.col(c), typed), F.struct(F.lit(c).alias("column"), F.col(c).alias("text")))
        for c, typed in checks
    ]
    exploded = raw.select(SOURCE_FILE, F.explode(F.array_compact(F.array(*bad))).alias("b"))
    return exploded.groupBy(SOURCE_FILE, F.col("b.column").alias("column")).agg(
        F.count(F.lit(1)).alias("bad_rows"), F.count_distinct("b.text").alias("bad_values")
    )


VARIANT_COLUMNS = ("state", "product", "brand", "city")


def value_variants(raw: DataFrame, columns: Sequence[str] = VARIANT_COLUMNS) -> DataFrame:
    """Raw spellings that differ only in case, spacing or accents, per column."""
    values = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("v")
    ).where(F.col("v.value").isNotNull())
    spellings = values.groupBy("v.column", "v.value").agg(F.count(F.lit(1)).alias("_rows"))
    keyed = spellings.withColumn("normalized", normalize_spelling(F.col("value")))
    grouped = keyed.groupBy("column", "normalized").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("_rows").alias("rows"),
        F.array_sort(F.collect_list("value")).alias("spellings"),
    )
    return grouped.where(F.col("variants") >= 2)


def station_id_variants(raw: DataFrame) -> DataFrame:
    """Tax ids written in more than one way once reduced to their digits."""
    spellings = raw.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    keyed = spellings.withColumn("digits", digits_only(F.col("station_id")))
    grouped = keyed.groupBy("digits").agg(
        F.array_sort(F.collect_list("station_id")).alias("spellings"),
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("_n"),
    )
    return grouped.where(F.col("_n") >= 2).drop("_n")


def same_day_price_conflicts(typed: DataFrame) -> DataFrame:
    """(station, product, day) surveyed with at least two distinct sale prices."""
    rows = typed.where(
        F.col("station_id").isNotNull() & F.col("product").isNotNull() & F.col("collected_on").isNotNull()
    )
    agg = rows.groupBy("station_id", "product", "collected_on").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sale_price").alias("prices"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
    )
    return agg.where(F.col("prices") >= 2)


def product_availability_by_state(raw: DataFrame) -> DataFrame:
    """Share of a state's stations that sell each product (valid codes only)."""
    rows = raw.where(
        F.col("station_id").isNotNull() & F.col("state").isin(*STATES) & F.col("product").isin(*PRODUCTS)
    )
    pairs = rows.select("state", "product", "station_id").distinct()
    per_product = pairs.groupBy("state", "product").agg(F.count(F.lit(1)).alias("stations"))
    # At most one row per valid state code.
    totals = pairs.groupBy("state").agg(F.count_distinct("station_id").alias("stations_total"))
    out = per_product.join(F.broadcast(totals), "state")
    return out.withColumn("share_pct", 100.0 * F.col("stations") / F.col("stations_total"))


def stale_stations(typed: DataFrame, max_days: int = 90) -> DataFrame:
    """Stations unseen for more than `max_days` before the newest collection date."""
    rows = typed.where(F.col("collected_on").isNotNull())
    newest = rows.select(F.max("collected_on")).scalar()
    last = rows.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.max("collected_on").alias("last_seen")
    )
    out = last.withColumn("days_unseen", F.datediff(newest, F.col("last_seen")))
    return out.where(F.col("days_unseen") > max_days)


ADDRESS_COLUMNS = ("state", "city", "street", "street_number", "postal_code")


def multi_outlet_tax_ids(raw: DataFrame) -> DataFrame:
    """Tax ids reported at two or more distinct addresses (NULL parts equal)."""
    rows = raw.where(F.col("station_id").isNotNull())
    per_address = rows.groupBy("station_id", *ADDRESS_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    per_id = per_address.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.sum("_rows").alias("rows"),
        F.count_distinct("state").alias("states"),
    )
    return per_id.where(F.col("addresses") >= 2)
