"""Dashboard figures that differ between two states of the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators import dashboard, series

KEYS = ("panel", "measure", "time", "series")
#: Means closer than this are the same figure.
TOLERANCE = 1e-6


def figures(observations: DataFrame) -> DataFrame:
    """Every value of the dashboard's panels as a row: panel, measure, time, series, value."""
    stations = series.station_dimension(observations)
    panels = {
        "weekly_avg_price": (dashboard.weekly_avg_price(observations), "product"),
        "stations_by_brand_year": (dashboard.stations_by_brand_year(observations), "brand"),
        "stations_by_state": (dashboard.stations_by_state(stations), "state"),
        "stations_by_brand": (dashboard.stations_by_brand(stations), "brand"),
        "state_brand_matrix": (dashboard.state_brand_matrix(stations), "state"),
    }
    out = None
    for name, (panel, label) in panels.items():
        time = F.col("time") if "time" in panel.columns else F.lit(None)
        values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in panel.columns if c not in ("time", label)]
        rows = panel.select(
            F.lit(name).alias("panel"), time.cast("date").alias("time"), F.col(label).alias("series"), F.inline(F.array(*values))
        ).select(*KEYS, "value")
        out = rows if out is None else out.unionByName(rows)
    return out


def figure_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Figures whose value differs, with both values; a missing one is NULL."""
    both = figures(before).withColumn("_new", F.lit(False)).unionByName(figures(after).withColumn("_new", F.lit(True)))
    values = both.groupBy(*KEYS).agg(
        F.max(F.when(~F.col("_new"), F.col("value"))).alias("value_before"),
        F.max(F.when(F.col("_new"), F.col("value"))).alias("value_after"),
    )
    same = F.abs(F.col("value_before") - F.col("value_after")) < TOLERANCE
    return values.where(~F.coalesce(same, F.col("value_before").eqNullSafe(F.col("value_after"))))
