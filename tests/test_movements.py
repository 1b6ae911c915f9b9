"""Price levels, mergeable station counts and record linkage against independent computations."""

from __future__ import annotations

import datetime as dt
import random
import time
from itertools import combinations

import numpy as np

from pricetrail.operators import estimates, levels, linkage
from pricetrail.plans import jobs
from pricetrail.profile import RAW_COLUMNS
from tests.test_deliveries import raw_lines


def cost(series, edges):
    noise = np.mean(np.diff(series) ** 2) / 2
    return sum(((series[a:b] - series[a:b].mean()) ** 2).sum() + 3 * noise * np.log(len(series)) for a, b in zip(edges, edges[1:], strict=False))


def test_runs_are_the_best_of_all_divisions():
    random = np.random.default_rng(4)
    for n in [8, 9, 13, 18, 18, 18]:
        series = 1 + 0.02 * random.standard_normal(n) + 0.1 * (np.arange(n) > n // 2)
        every = [[0, *cuts, n] for k in range(n // 4) for cuts in combinations(range(4, n - 3), k)]
        allowed = [e for e in every if all(b - a >= 4 for a, b in zip(e, e[1:], strict=False))]
        assert levels.best_runs(series) == min(allowed, key=lambda e: cost(series, e))
    assert levels.best_runs(np.ones(30)) == [0, 30] and levels.best_runs(np.array([1.0, 5.0] * 3)) == [0, 6]


def test_cycle_of_a_planted_wave_with_missing_weeks():
    weeks = np.array(sorted(random.Random(1).sample(range(2500, 2700), 90)))
    period, explained = levels.best_period(weeks, 1 + 0.05 * np.cos(2 * np.pi * (weeks - 3) / 11))
    assert period == 11 and explained > 0.999999


def test_levels_and_cycles_of_whole_tables(spark, sf001):
    runs = jobs.price_regime_changes(spark, sf001).toPandas()
    weekly = levels.weekly_levels(jobs.typed_rows(spark, sf001), ["state"]).toPandas()
    sizes = weekly.groupby(["state", "product"]).size()
    assert (runs.groupby(["state", "product"]).weeks.sum() == sizes).all()
    cycles = jobs.price_cycles(spark, sf001).toPandas()
    assert len(cycles) and cycles.weeks.min() >= 52 and cycles.period_weeks.between(3, 26).all()


def test_stations_of_any_period_are_close(spark, sf001):
    typed = jobs.typed_rows(spark, sf001)
    rows = typed.select("state", "station_id", "collected_on").dropna(subset=["station_id", "collected_on"]).distinct().collect()
    seen = {}
    for r in rows:
        seen.setdefault((r.state, r.collected_on.replace(day=1)), set()).add(r.station_id)
    got = {(r.state, r.from_month, r.to_month): r.stations_est for r in jobs.stations_any_period(spark, sf001).collect()}
    want = {}
    for state in {s for s, _ in seen}:
        months = sorted(m for s, m in seen if s == state)
        for i, first in enumerate(months):
            stations = set()
            for last in months[i:]:
                stations |= seen[state, last]
                want[state, first, last] = len(stations)
    assert set(got) == set(want) and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
    many = spark.range(300_000).selectExpr("'SP' as state", "cast(id as string) as station_id", "date '2020-01-05' as collected_on")
    assert abs(estimates.stations_in_periods(estimates.station_summaries(many)).first().stations_est / 300_000 - 1) < 0.05


def test_misspelled_stations_are_linked(spark):
    chosen = random.Random(8)

    def word(n):
        return "".join(chosen.choices("ABCDEFGHIJLMNOPRSTUV", k=n))

    lines, twins = [], set()
    for i in range(400):  # made-up stations; every tenth has a twin with two typing errors
        station = {
            "station_id": f"{i:04}", "state": "SP", "city": f"CITY {i % 5}", "station_name": f"POSTO {word(7)} {word(6)}",
            "street": f"RUA {word(8)}", "street_number": str(chosen.randrange(1, 900)), "postal_code": f"{chosen.randrange(10**8):08}", "district": word(7),
        }
        lines.append(station)
        if i % 10 == 0:
            name, street = station["station_name"], station["street"]
            lines.append(station | {"station_id": f"9{i:04}", "station_name": name[:8] + name[9:], "street": street[:6] + "X" + street[7:]})
            twins.add((f"{i:04}", f"9{i:04}"))
    stations = raw_lines(spark, lines).select(*RAW_COLUMNS)
    got = {(r.station_id, r.linked_id) for r in linkage.linked_stations(stations).collect()}
    assert got == twins
    assert linkage.linked_stations(stations.limit(0)).count() == 0
