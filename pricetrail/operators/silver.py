"""Typing raw survey rows into the silver table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.parsing import parse_day_first_date, parse_decimal_comma
from pricetrail.profile import DATE_COLUMN, PRICE_COLUMNS, RAW_COLUMNS


def typed_columns(keep: Iterable[str] = ()) -> list[F.Column]:
    """The 16 survey columns with the date and both prices typed, then `year` and `month`.

    Columns named in `keep` (such as the source file) are passed through first.
    """
    day = parse_day_first_date(F.col(DATE_COLUMN))
    out = [F.col(c) for c in keep]
    for column in RAW_COLUMNS:
        if column == DATE_COLUMN:
            out.append(day.alias(column))
        elif column in PRICE_COLUMNS:
            out.append(parse_decimal_comma(F.col(column)).alias(column))
        else:
            out.append(F.col(column))
    out += [F.year(day).alias("year"), F.month(day).alias("month")]
    return out


def to_silver(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One typed row per raw row; no row is dropped and text columns stay as given."""
    return raw.select(*typed_columns(keep))


def typed_observations(raw: DataFrame) -> DataFrame:
    """Typed rows without the partition keys."""
    return to_silver(raw).drop("year", "month")


def _schema(columns) -> "T.StructType":
    from pyspark.sql import types as T

    kinds = {
        "collected_on": T.DateType(),
        "prev_collected_on": T.DateType(),
        "sale_price": T.DoubleType(),
        "purchase_price": T.DoubleType(),
        "prev_sale_price": T.DoubleType(),
        "days_since_prev": T.IntegerType(),
        "year": T.IntegerType(),
        "month": T.IntegerType(),
    }
    return T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in columns])


def silver_schema():
    """Schema of the silver table, partition keys last."""
    from pricetrail.profile import SILVER_COLUMNS

    return _schema(SILVER_COLUMNS)


def history_schema():
    from pricetrail.profile import HISTORY_COLUMNS

    return _schema(HISTORY_COLUMNS)
