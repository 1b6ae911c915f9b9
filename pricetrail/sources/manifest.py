"""The manifest of published survey files and which of them have not landed yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUPPORTED_FORMATS = ("csv", "zip")


def read_manifest_json(spark: SparkSession, path: str) -> DataFrame:
    """A JSON manifest `{period: {path, name}}`, newest first, as (ordinal, period, path, name)."""
    text = spark.read.option("wholetext", True).text(path)
    entries = F.from_json("value", "map<string, struct<path: string, name: string>>")
    return text.select(F.posexplode(entries).alias("ordinal", "period", "entry")).select(
        F.col("ordinal").cast("int"), "period", "entry.path", "entry.name"
    )


def source_format(path_col: str = "path") -> F.Column:
    """Format implied by the URL suffix, lower-cased; any other suffix fails the job."""
    suffix = F.lower(F.substring_index(F.col(path_col), ".", -1))
    return F.when(suffix.isin(*SUPPORTED_FORMATS), suffix).otherwise(
        F.raise_error(F.concat(F.lit("unsupported source format: "), F.col(path_col)))
    )


def pending_sources(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Manifest entries whose file name has not landed (exact match), with their format."""
    pending = manifest.join(landed.select("name").distinct(), "name", "left_anti")
    return pending.select("ordinal", "period", "path", "name", source_format("path").alias("format"))
