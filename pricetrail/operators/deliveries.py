"""Accounts of delivered files: column profiles, rows lost on loading, and a cleaned table.

All functions take the raw text rows of every delivery, from plain files and archives alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.parsing import parse_decimal_comma
from pricetrail.functions.text import digits_only, normalize_spelling
from pricetrail.operators.silver import to_silver
from pricetrail.profile import BATCH, DATE_COLUMN, PRICE_COLUMNS, RAW_COLUMNS, SOURCE_FILE
from pricetrail.workspace import join_groups, shared_root

CODE_COLUMNS = ("station_id", "postal_code")


def file_column_profile(bronze: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct values of each column per batch, and what changed since the last.

    new_values and gone_values compare a batch with the one before it by name; they are NULL
    for the first. Values are counted per batch first; each then votes for its own batch and
    for the next one, so no batch's values are held together.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in RAW_COLUMNS]))
    shared_root(bronze.sparkSession)
    values = bronze.select(BATCH, pairs.alias("v")).groupBy(BATCH, "v.column", "v.value").agg(
        F.count(F.lit(1)).alias("_rows")
    ).checkpoint()
    # One row per delivered file.
    in_order = Window.partitionBy().orderBy(BATCH)
    order = values.select(BATCH).distinct().where(F.col(BATCH).isNotNull()).select(
        BATCH, F.lead(BATCH).over(in_order).alias("_next"), F.lag(BATCH).over(in_order).isNotNull().alias("_follows")
    )
    here = F.struct(F.col(BATCH), F.lit(True).alias("here"), F.col("_rows").alias("rows"), F.col("_follows").alias("follows"))
    after = F.struct(F.col("_next").alias(BATCH), F.lit(False).alias("here"), F.lit(0).cast("long").alias("rows"),
                     F.lit(True).alias("follows"))
    votes = F.when(F.col("_next").isNull(), F.array(here)).otherwise(F.array(here, after))
    marked = join_groups(values, order, [BATCH]).select("column", "value", F.explode(votes).alias("m"))
    each = marked.groupBy(F.col(f"m.{BATCH}").alias(BATCH), "column", "value").agg(
        F.sum("m.rows").alias("_rows"),
        F.bool_or("m.here").alias("_here"),
        (~F.bool_and("m.here")).alias("_before"),
        F.bool_or("m.follows").alias("_follows"),
    )

    def number(condition: Column) -> Column:
        return F.count(F.when(F.col("value").isNotNull() & condition, 1))

    follows = F.coalesce(F.bool_or("_follows"), F.lit(False))
    return each.groupBy(BATCH, "column").agg(
        F.sum("_rows").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_rows"))), F.lit(0)).alias("nulls"),
        number(F.col("_here")).alias("distinct_values"),
        F.when(follows, number(F.col("_here") & ~F.col("_before"))).alias("new_values"),
        F.when(follows, number(F.col("_before") & ~F.col("_here"))).alias("gone_values"),
    )


def load_reconciliation(raw: DataFrame, manifest: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per file: rows delivered, rows in silver, and rows lost to the file that owns their month.

    `raw` has the rows with their file in `source_file`, `delivered` the `name` of files that
    may hold no rows. A month belongs to the file with the highest manifest ordinal that has
    rows in it; rows without a date share one bucket. Files that the manifest does not list
    own nothing. Everything after the first aggregate has one row per file and month.
    """
    buckets = to_silver(raw, keep=[SOURCE_FILE]).groupBy(F.col(SOURCE_FILE).alias("name"), "year", "month").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    listed = manifest.groupBy("name").agg(F.max("ordinal").alias("ordinal"))
    owner = F.max("ordinal").over(Window.partitionBy("year", "month"))
    owned = buckets.join(listed, "name", "left").withColumn("_kept", F.coalesce(F.col("ordinal") == owner, F.lit(False)))
    none = [F.lit(0).cast("long").alias("_rows"), F.lit(None).cast("int").alias("year"), F.lit(False).alias("_kept")]
    rows = (
        owned.select("name", "ordinal", "_rows", "year", "_kept")
        .unionByName(listed.select("name", "ordinal", *none))
        .unionByName(delivered.select("name", F.lit(None).cast("int").alias("ordinal"), *none))
    )

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_rows")).otherwise(0))

    return rows.groupBy("name").agg(
        F.max("ordinal").cast("int").alias("ordinal"),
        F.sum("_rows").alias("delivered"),
        total(F.col("_kept")).alias("kept"),
        total(~F.col("_kept") & F.col("year").isNotNull()).alias("lost_dated"),
        total(~F.col("_kept") & F.col("year").isNull()).alias("lost_undated"),
    )


def readable_date(text: Column) -> Column:
    """Date from day/month/year, padded or not, or from year-month-day; NULL for no real day."""
    return F.when(text.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "d/M/yyyy")).when(
        text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


def standardized_observations(bronze: DataFrame) -> DataFrame:
    """Observations with one spelling per value and no repeated lines within a batch.

    Tax ids and postal codes keep their digits, other texts lose case, accents and surplus
    white space, and empty ones become NULL. Unknown codes stay as they are.
    """

    def clean(column: str) -> Column:
        text = F.col(column)
        if column == DATE_COLUMN:
            return readable_date(text).alias(column)
        if column in PRICE_COLUMNS:
            return parse_decimal_comma(text).alias(column)
        return F.nullif(digits_only(text) if column in CODE_COLUMNS else normalize_spelling(text), F.lit("")).alias(column)

    return bronze.select(BATCH, *RAW_COLUMNS).select(BATCH, *map(clean, RAW_COLUMNS)).distinct()
