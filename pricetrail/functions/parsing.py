"""Typing of survey text: day-first dates and decimal-comma prices.

Bad values become NULL instead of failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.profile import DATE_FORMAT

# A padded day-first date: two-digit day and month, four-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
# A plain decimal number after the comma has been turned into a point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def parse_day_first_date(text: Column, fmt: str = DATE_FORMAT) -> Column:
    """`dd/MM/yyyy` text to a date; unpadded, ISO, impossible or empty text gives NULL."""
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_date(text, fmt))


def parse_decimal_comma(text: Column) -> Column:
    """Price text with a decimal comma to a double.

    Every ',' becomes '.', so '4,599' is 4.599 and '4.59' stays 4.59, while a thousands
    separator ('1.234,56') leaves two points and gives NULL.
    """
    dotted = F.translate(text, ",", ".")
    return F.when(dotted.rlike(DECIMAL_PATTERN), dotted.try_cast("double"))


def is_unparseable(text: Column, typed: Column) -> Column:
    """True when a present text value types to NULL."""
    return text.isNotNull() & typed.isNull()


def strip_suffix(name: Column, suffix: str = ".csv") -> Column:
    """File name without a final suffix: 'sh_2021_01.csv' -> 'sh_2021_01'."""
    return F.when(
        name.endswith(suffix), F.substring(name, F.lit(1), F.length(name) - len(suffix))
    ).otherwise(name)
