"""Survey tables stored as Parquet under one folder, one `<name>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OBSERVATIONS = "price_observations"
ARCHIVES = "price_archives"
MANIFEST = "survey_manifest"
LANDED = "landed_files"
CHECKS = "quality_checks"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw survey lines: `source_file` and the 16 text columns."""
    return read_table(spark, folder, OBSERVATIONS)


def archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARCHIVES)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MANIFEST)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDED)


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHECKS)
