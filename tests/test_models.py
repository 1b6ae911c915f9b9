"""Estimates and models: sketches within bounds, samples, clusters against brute force,
held-out accuracy of forecasts and imputation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pricetrail.operators import dashboard, estimates, reports
from pricetrail.operators.silver import typed_observations
from pricetrail.sources import tables


def typed(spark, folder):
    return typed_observations(tables.observations(spark, folder))


def test_distinct_estimates_within_five_percent(spark, sf001):
    rows = typed(spark, sf001)
    exact = {(r.time, r.brand): r.stations for r in dashboard.stations_by_brand_year(rows).collect()}
    est = {(r.time, r.brand): r.stations_est for r in estimates.approx_stations_by_brand_year(rows).collect()}
    assert exact.keys() == est.keys()
    for key, count in exact.items():
        assert abs(est[key] - count) <= 0.05 * count
    exact_m = {(r.year, r.month, r.state): (r.stations, r.observations) for r in reports.stations_active_by_month(rows).collect()}
    est_m = {(r.year, r.month, r.state): (r.stations_est, r.observations)
             for r in estimates.approx_distinct_stations_by_state_month(rows).collect()}
    assert exact_m.keys() == est_m.keys()
    for key, (count, n) in exact_m.items():
        assert abs(est_m[key][0] - count) <= 0.05 * count and est_m[key][1] == n


def test_quantile_ranks_within_one_percent(spark, sf001):
    rows = typed(spark, sf001).where("collected_on IS NOT NULL AND sale_price IS NOT NULL")
    groups = defaultdict(list)
    for r in rows.select(F.trunc("collected_on", "week").alias("w"), "product", "sale_price").collect():
        groups[(r.w, r.product)].append(r.sale_price)
    for r in estimates.approx_weekly_price_quantiles(rows).collect():
        prices = sorted(groups[(r.week, r.product)])
        n = len(prices)
        assert r.n == n
        slack = math.ceil(0.01 * n)
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= slack


def test_audit_sample_takes_min_k_n_rows_per_stratum(spark, sf001):
    raw = tables.observations(spark, sf001)
    sample = estimates.audit_sample(raw, k=20, seed=5)
    valid = raw.where(F.col("state").isin(*__import__("pricetrail.profile", fromlist=["STATES"]).STATES))
    sizes = Counter((r.state, r.product) for r in valid.select("state", "product").collect())
    drawn = Counter((r.state, r.product) for r in sample.select("state", "product").collect())
    from pricetrail.profile import PRODUCTS
    expected = {k: min(20, n) for k, n in sizes.items() if k[1] in PRODUCTS}
    assert dict(drawn) == expected
    assert sample.exceptAll(raw).isEmpty()
    again = estimates.audit_sample(raw, k=20, seed=5)
    assert sample.exceptAll(again).isEmpty() and again.exceptAll(sample).isEmpty()


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def _brute_clusters(rows):
    nodes = {r.station_id for r in rows if r.station_id is not None}
    by_address = defaultdict(set)
    for r in rows:
        if r.station_id is not None and None not in (r.postal_code, r.street_number, r.city):
            by_address[(r.postal_code.replace("-", ""), r.street_number, r.city)].add(r.station_id)
    pairs = [(a, b) for ids in by_address.values() for a in ids for b in ids if a < b]
    return _union_find(pairs, nodes)
