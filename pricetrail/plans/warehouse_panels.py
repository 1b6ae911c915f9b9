"""Dashboard panels as SQL over the two published warehouse tables.

Every statement sees only the views `price_history` and `stations`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.profile import DEFAULT_BRANDS, DEFAULT_PRODUCTS, MATRIX_BRANDS


def _quoted(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "\\'") + "'" for v in values)


STATEMENTS = {
    "stations_by_brand_year": f"""
        SELECT CAST(date_trunc('YEAR', collected_on) AS DATE) AS time, brand, count(DISTINCT station_id) AS value
        FROM price_history WHERE brand IN ({_quoted(DEFAULT_BRANDS)}) GROUP BY 1, 2""",
    "stations_by_state": "SELECT state, count(station_id) AS value FROM stations GROUP BY state",
    "stations_by_brand": f"""
        SELECT brand, count(DISTINCT station_id) AS value
        FROM stations WHERE brand IN ({_quoted(DEFAULT_BRANDS)}) GROUP BY brand""",
    "state_brand_matrix": f"""
        SELECT state, wanted.brand, count(DISTINCT CASE WHEN s.brand = wanted.brand THEN station_id END) AS value
        FROM stations s LATERAL VIEW explode(array({_quoted(MATRIX_BRANDS)})) wanted AS brand GROUP BY state, wanted.brand""",
    "weekly_avg_price": f"""
        SELECT CAST(date_trunc('WEEK', collected_on) AS DATE) AS time, product, avg(sale_price) AS value
        FROM price_history WHERE product IN ({_quoted(DEFAULT_PRODUCTS)}) GROUP BY 1, 2""",
    "distinct_products": "SELECT DISTINCT product FROM price_history",
    "distinct_brands": "SELECT DISTINCT brand FROM price_history",
}
COLUMNS = {"time": "date", "state": "string", "brand": "string", "product": "string", "value": "double"}


def panel_rows(spark: SparkSession, statements: dict[str, str] = STATEMENTS) -> DataFrame:
    """Results of all statements in one table: panel, time, state, brand, product, value."""
    out = None
    for panel, sql in statements.items():
        found = spark.sql(sql)
        part = found.select(
            F.lit(panel).alias("panel"),
            *[(F.col(c) if c in found.columns else F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()],
        )
        out = part if out is None else out.unionByName(part)
    return out
