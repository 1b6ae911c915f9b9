"""Scheduled refresh of every dashboard panel and both filter lists.

Each panel's data is computed from the gold tables and stored as its own small table;
the refresh returns all panels in one long table: (panel, time, label, measure, value).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators import dashboard


def panels(history: DataFrame, stations: DataFrame, store: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Panel name -> its data, read back after `store` has kept it under its name.

    Panels that follow from another one are computed from its stored rows.
    """
    done = {}

    def keep(name: str, data: DataFrame) -> DataFrame:
        done[name] = store(name, data)
        return done[name]

    by_year = keep("stations_by_brand_year", dashboard.stations_by_brand_year(history))
    keep("latest_brand_count", dashboard.latest_brand_count(by_year))
    keep("stations_by_state", dashboard.stations_by_state(stations))
    by_brand = keep("stations_by_brand", dashboard.stations_by_brand(stations))
    keep("brand_share", dashboard.brand_share(by_brand))
    matrix = keep("state_brand_matrix", dashboard.state_brand_matrix(stations))
    keep("state_brand_share", dashboard.state_brand_share(matrix))
    weekly = keep("weekly_avg_price", dashboard.weekly_avg_price(history))
    keep("latest_weekly_price", dashboard.latest_weekly_price(weekly))
    keep("weekly_avg_price_in_range", dashboard.weekly_avg_price_in_range(history))
    # Both filter lists come from one pass over the history.
    choices = store("filter_choices", history.select("product", "brand").distinct())
    keep("distinct_products", dashboard.distinct_values(choices, "product"))
    keep("distinct_brands", dashboard.distinct_values(choices, "brand"))
    return done


# Which column of each panel is its time axis and which its label.
_AXES = {
    "stations_by_brand_year": ("time", "brand"),
    "latest_brand_count": (None, "brand"),
    "stations_by_state": (None, "state"),
    "stations_by_brand": (None, "brand"),
    "brand_share": (None, "brand"),
    "state_brand_matrix": (None, "state"),
    "state_brand_share": (None, "state"),
    "weekly_avg_price": ("time", "product"),
    "latest_weekly_price": ("week", "product"),
    "weekly_avg_price_in_range": ("time", "product"),
    "distinct_products": (None, "product"),
    "distinct_brands": (None, "brand"),
}


def _long(name: str, df: DataFrame) -> DataFrame:
    time, label = _AXES[name]
    measures = [c for c in df.columns if c not in (time, label)]
    base = df.select(
        F.lit(name).alias("panel"),
        (F.col(time) if time else F.lit(None)).cast("date").alias("time"),
        F.col(label).alias("label"),
        *[F.col(m).cast("double").alias(m) for m in measures],
    )
    if not measures:
        return base.select("panel", "time", "label", F.lit(None).cast("string").alias("measure"),
                           F.lit(None).cast("double").alias("value"))
    return base.unpivot(["panel", "time", "label"], measures, "measure", "value")


def refresh(spark: SparkSession, history: DataFrame, stations: DataFrame, out: str) -> DataFrame:
    """Stores every panel under `out/<panel>` and returns them all, read back, in long form."""

    def store(name: str, data: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        data.write.mode("overwrite").parquet(path)
        return spark.read.schema(data.schema).parquet(path)

    parts = [_long(name, data) for name, data in panels(history, stations, store).items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
