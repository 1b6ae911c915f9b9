"""Calendar buckets of a collection date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(day: Column) -> Column:
    """Monday on or before the date, as a date (weeks start on Monday)."""
    return F.trunc(day, "week")


def year_start(day: Column) -> Column:
    """January 1 of the date's year, as a date."""
    return F.trunc(day, "year")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def half_year(day: Column) -> Column:
    """'YYYY_01' for January to June, 'YYYY_02' for July to December."""
    return F.concat(
        F.year(day).cast("string"), F.when(F.month(day) <= 6, F.lit("_01")).otherwise(F.lit("_02"))
    )


def file_half_year(file_name: Column) -> tuple[Column, Column]:
    """(year, half) a survey file name states: 'sh_2021_02.csv' -> (2021, 2)."""
    year = F.regexp_extract(file_name, r"([0-9]{4})_(0[12])", 1)
    half = F.regexp_extract(file_name, r"([0-9]{4})_(0[12])", 2)
    return (
        F.when(year != "", year.cast("int")),
        F.when(half != "", half.cast("int")),
    )


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0: orders (year, month) pairs and makes month arithmetic exact."""
    return year * 12 + (month - 1)
