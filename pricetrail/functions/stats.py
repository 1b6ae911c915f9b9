"""Order-independent aggregates of prices.

A double sum depends on the order in which partial sums are combined, so the same
query can differ in its last digits from run to run. Prices are decimal text with few
decimals, so they are summed as decimals instead: the sum is exact, and the mean
(the exact sum as a double, divided by the count) is the same whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Fits a machine word, which keeps sums fast; other values are averaged as doubles.
PRICE_DECIMAL = "decimal(18,6)"


def exact_difference(a: Column, b: Column) -> Column:
    """a - b without the rounding noise of doubles, where both are short decimals."""
    short = a.try_cast(PRICE_DECIMAL) - b.try_cast(PRICE_DECIMAL)
    return F.coalesce(short.cast("double"), a - b)


def mean_parts(value: Column) -> Column:
    """What the mean of a group adds to the mean of larger ones: see `combined_mean`.

    An aggregate with the sum of the values as short decimals, their sum as doubles, their
    number, and whether all of them are short decimals.
    """
    short = value.try_cast(PRICE_DECIMAL)
    return F.struct(
        F.sum(short).alias("exact"),
        F.sum(value.cast("double")).alias("plain"),
        F.count(value).alias("n"),
        F.bool_and(value.isNull() | F.coalesce(short.cast("double") == value, F.lit(False))).alias("short"),
    )


def combined_mean(parts: str, over: WindowSpec | None = None) -> Column:
    """Mean from a column of `mean_parts`: of each row, or of the rows of a window.

    It comes from the exact sum if all values are short decimals, and from the sum of the
    doubles otherwise; NULL when there are no values.
    """
    exact, plain, n, short = (F.col(f"{parts}.{c}") for c in ("exact", "plain", "n", "short"))
    if over is not None:
        exact, plain, n, short = F.sum(exact).over(over), F.sum(plain).over(over), F.sum(n).over(over), F.bool_and(short).over(over)
    return F.try_divide(F.when(short, exact.cast("double")).otherwise(plain), n)


def exact_mean(value: Column) -> Column:
    """Mean of the non-NULL values; NULL when there are none.

    It comes from their exact sum if all of them are short decimals, and is the plain mean
    of the doubles otherwise.
    """
    short = value.try_cast(PRICE_DECIMAL)
    unchanged = F.bool_and(value.isNull() | F.coalesce(short.cast("double") == value, F.lit(False)))
    exact = F.try_divide(F.sum(short).cast("double"), F.count(value))
    return F.when(unchanged, exact).otherwise(F.avg(value.cast("double")))
