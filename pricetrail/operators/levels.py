"""Price levels of places against the national level: lasting shifts and regular cycles.

A level is the median price of a place, product and week divided by the national median. What
follows per place works on one value a week, so its groups are bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.calendar import week_start
from pricetrail.functions.text import normalize_spelling
from pricetrail.workspace import join_groups, python_workers_import_package

LEAST_RUN = 4
PERIODS = range(3, 27)
LEAST_WEEKS = 52
#: Periods that explain this much less than the best one count as equally good.
EQUALLY_GOOD = 1e-9


def weekly_levels(typed: DataFrame, place: list[str]) -> DataFrame:
    """(place, product, week, level), spellings of place and product merged."""
    texts = [normalize_spelling(F.col(c)).alias(c) for c in (*place, "product")]
    rows = typed.select(*texts, week_start(F.col("collected_on")).alias("week"), "sale_price").dropna().where("sale_price > 0")
    local = rows.groupBy(*place, "product", "week").agg(F.median("sale_price").alias("_local"))
    national = rows.groupBy("product", "week").agg(F.median("sale_price").alias("_national"))
    levels = join_groups(local, national, ["product", "week"], "inner", 100_000)
    return levels.select(*place, "product", "week", (F.col("_local") / F.col("_national")).alias("level"))


def best_runs(levels: np.ndarray) -> list[int]:
    """Starts of the runs that describe a series best, and its length.

    The best division has the least sum of squared distances from the means of its runs plus a
    price per run, which follows from the noise between neighbouring weeks.
    """
    n = len(levels)
    noise = float(np.mean(np.diff(levels) ** 2)) / 2 if n > 1 else 0.0
    if n < 2 * LEAST_RUN or noise == 0:
        return [0, n]
    price = 3 * noise * np.log(n)
    centred = levels - levels.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    cost[0] = 0.0
    for end in range(LEAST_RUN, n + 1):
        begin = np.arange(end - LEAST_RUN + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + np.maximum(spread, 0) + price
        start[end] = int(total.argmin())
        cost[end] = total[start[end]]
    edges = [n]
    while edges[-1]:
        edges.append(int(start[edges[-1]]))
    return edges[::-1]


def price_regime_changes(typed: DataFrame) -> DataFrame:
    """Runs of weeks in which a state's price level stayed about the same."""
    python_workers_import_package(typed.sparkSession)

    def runs(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week", ignore_index=True)
        level, week = series["level"].to_numpy(), series["week"]
        edges = best_runs(level)
        out = [
            (series["state"][0], series["product"][0], week[a], week[b - 1], b - a, level[a:b].mean())
            for a, b in zip(edges, edges[1:], strict=False)
        ]
        return pd.DataFrame(out, columns=["state", "product", "from_week", "to_week", "weeks", "avg_level"])

    schema = "state string, product string, from_week date, to_week date, weeks long, avg_level double"
    return weekly_levels(typed, ["state"]).groupBy("state", "product").applyInPandas(runs, schema)


def best_period(weeks: np.ndarray, levels: np.ndarray) -> tuple[int, float]:
    """The period of the sine wave that fits best, and the share of the variance it explains."""
    total = float(((levels - levels.mean()) ** 2).sum())
    explained = []
    for period in PERIODS:
        angle = 2 * np.pi * (weeks % period) / period
        waves = np.column_stack([np.ones(len(weeks)), np.sin(angle), np.cos(angle)])
        fitted = waves @ np.linalg.lstsq(waves, levels, rcond=None)[0]
        explained.append(1 - float(((levels - fitted) ** 2).sum()) / total)
    best = next(i for i, e in enumerate(explained) if e >= max(explained) - EQUALLY_GOOD)
    return PERIODS[best], explained[best]


def price_cycles(typed: DataFrame) -> DataFrame:
    """Per city and product with a year of surveyed weeks, the regular interval that fits best."""
    python_workers_import_package(typed.sparkSession)
    keys = ["state", "city", "product"]

    def cycle(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week", ignore_index=True)
        levels = series["level"].to_numpy()
        if len(levels) < LEAST_WEEKS or (levels == levels[0]).all():
            return pd.DataFrame(columns=[*keys, "weeks", "period_weeks", "explained"])
        weeks = (pd.to_datetime(series["week"]) - pd.Timestamp(0)).dt.days.to_numpy() // 7
        row = (*(series[k][0] for k in keys), len(levels), *best_period(weeks, levels))
        return pd.DataFrame([row], columns=[*keys, "weeks", "period_weeks", "explained"])

    schema = "state string, city string, product string, weeks long, period_weeks int, explained double"
    return weekly_levels(typed, ["state", "city"]).groupBy(*keys).applyInPandas(cycle, schema)
