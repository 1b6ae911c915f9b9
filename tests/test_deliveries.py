"""Delivery accounts, outlet series, the pricing screen and SQL panels against independent computations."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from pricetrail.operators import dashboard, deliveries, reports, series
from pricetrail.plans import jobs
from pricetrail.profile import BATCH, RAW_COLUMNS, SOURCE_FILE
from pricetrail.sources import tables
from tests.compare import mismatch, spark_frame


def raw_lines(spark, lines: list[dict]):
    """Made-up survey lines; columns not given are NULL."""
    columns = (SOURCE_FILE, BATCH, *RAW_COLUMNS)
    return spark.createDataFrame([tuple(x.get(c) for c in columns) for x in lines], ", ".join(f"{c} string" for c in columns))


def test_column_profile_counts_new_and_gone_values(spark, odd):
    rows = jobs.bronze_rows(spark, odd)
    got = {(r.batch, r.column): tuple(r)[2:] for r in deliveries.file_column_profile(rows).collect()}
    values = {}
    for r in rows.collect():
        for c in RAW_COLUMNS:
            values.setdefault((r.batch, c), Counter())[r[c]] += 1
    batches = sorted({b for b, _ in values if b is not None})
    expected = {}
    for (batch, column), counts in values.items():
        own, place = set(counts) - {None}, batches.index(batch) if batch in batches else 0
        before = set(values[(batches[place - 1], column)]) - {None} if place else None
        changed = (None, None) if before is None else (len(own - before), len(before - own))
        expected[(batch, column)] = (sum(counts.values()), counts[None], len(own), *changed)
    assert got == expected


def test_standardized_rows_ignore_spelling(spark):
    line = {"batch": "b", "city": "São  Paulo ", "station_id": "12.345/0001-99", "collected_on": "1/2/2021", "sale_price": "4,5", "unit": " "}
    same = line | {"city": "SAO PAULO", "station_id": "12345000199", "collected_on": "2021-02-01", "unit": None}
    impossible = line | {"collected_on": "31/02/2021"}
    got = deliveries.standardized_observations(raw_lines(spark, [line, same, same, impossible])).collect()
    assert sorted((r.city, r.station_id, r.collected_on, r.unit) for r in got if r.collected_on) == [
        ("SAO PAULO", "12345000199", dt.date(2021, 2, 1), None)
    ]
    assert len(got) == 2


def test_a_new_owner_continues_the_series_of_the_outlet(spark, sf0001):
    silver = jobs.to_silver(tables.observations(spark, sf0001))
    alone = silver.select("station_id").where("station_id IS NOT NULL").distinct().selectExpr("station_id", "station_id AS cluster_id")
    merged = series.merged_station_history(silver, alone)
    assert merged.columns[0] == "outlet_id"
    assert mismatch(merged.drop("outlet_id"), spark_frame(series.price_history(silver))) is None

    lines = [{"station_id": s, "product": "GNV", "collected_on": f"0{d}/01/2021", "sale_price": str(d)} for s, d in (("A", 1), ("B", 2), ("B", 3))]
    owners = spark.createDataFrame([("A", "A"), ("B", "A")], "station_id string, cluster_id string")
    rows = series.merged_station_history(jobs.to_silver(raw_lines(spark, lines)), owners).collect()
    assert sorted((r.sale_price, r.prev_sale_price or 0) for r in rows) == [(1.0, 0), (2.0, 1.0), (3.0, 2.0)]


def test_copies_beyond_one_task_are_kept(spark, monkeypatch):
    monkeypatch.setattr(series, "COPIES_PER_TASK", 4)
    lines = [{"station_id": "A", "product": "GNV", "collected_on": d, "sale_price": "2"} for d in ["01/01/2021"] + ["03/01/2021"] * 11]
    rows = series.price_history(jobs.to_silver(raw_lines(spark, lines))).collect()
    assert Counter(r.days_since_prev for r in rows) == {None: 1, 2: 1, 0: 10}


def test_screen_flags_the_market_that_moves_together(spark):
    # Made-up prices: in one city all stations follow one random walk, elsewhere each has its own.
    chance, rows = random.Random(5), []
    for city, together in (("JOINT", True), *((f"FREE {i}", False) for i in range(6))):
        walks = [[chance.gauss(0, 0.03) for _ in range(30)] for _ in range(5)]
        for s in range(5):
            price = 0.0
            for week in range(30):
                price += walks[0 if together else s][week]
                day = dt.date(2021, 1, 4) + dt.timedelta(weeks=week)
                rows.append(("XX", city, "GNV", f"{city}{s}", day, 4 * math.exp(price)))
    typed = spark.createDataFrame(rows, "state string, city string, product string, station_id string, collected_on date, sale_price double")
    flagged = [r.city for r in reports.coordinated_pricing_screen(typed).where("flagged").collect()]
    assert flagged == ["JOINT"]


def test_chart_series_are_in_time_order(spark, sf001):
    weeks = [r.time for r in jobs.panel_time_series(spark, sf001).collect()]
    known = [w for w in weeks if w is not None]
    assert known == sorted(known) and weeks[: len(known)] == known
    by_year = {(r.time, r.brand): r.stations for r in jobs.stations_by_brand_year(spark, sf001).collect()}
    assert all(r.raizen == by_year.get((r.time, "RAIZEN")) for r in jobs.brand_time_series(spark, sf001).collect())


def test_sql_panels_equal_the_panel_jobs(spark, sf0001):
    found = jobs.warehouse_sql(spark, sf0001).checkpoint()
    for name in ("stations_by_brand_year", "stations_by_state", "stations_by_brand", "weekly_avg_price", "distinct_products", "distinct_brands"):
        expected = getattr(jobs, name)(spark, sf0001)
        keys = [c for c in expected.columns if c in ("time", "state", "brand", "product")]
        measure = [c for c in expected.columns if c not in keys]
        got = found.where(found.panel == name).select(*keys, *[found["value"].alias(m) for m in measure])
        assert mismatch(got, spark_frame(expected.select(*keys, *measure))) is None, name
    matrix = {(r.state, r.brand): r.value for r in found.where("panel = 'state_brand_matrix'").collect()}
    assert all(
        (matrix[(r.state, "RAIZEN")], matrix[(r.state, "VIBRA")]) == (r.raizen, r.vibra)
        for r in jobs.state_brand_matrix(spark, sf0001).collect()
    )
    assert dashboard.MATRIX_BRANDS == ("RAIZEN", "BRANCA", "VIBRA")
