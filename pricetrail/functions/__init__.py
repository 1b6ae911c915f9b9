"""Column functions: typing, calendar buckets and spelling normalization."""

from pricetrail.functions.calendar import (
    file_half_year,
    half_year,
    month_index,
    month_start,
    week_start,
    year_start,
)
from pricetrail.functions.parsing import (
    is_unparseable,
    parse_day_first_date,
    parse_decimal_comma,
    strip_suffix,
)
from pricetrail.functions.stats import combined_mean, exact_mean, mean_parts

__all__ = [
    "combined_mean",
    "exact_mean",
    "mean_parts",
    "file_half_year",
    "half_year",
    "is_unparseable",
    "month_index",
    "month_start",
    "parse_day_first_date",
    "parse_decimal_comma",
    "strip_suffix",
    "week_start",
    "year_start",
]
