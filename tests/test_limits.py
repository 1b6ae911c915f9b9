"""Values and partitionings that must not change a result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricetrail.functions.stats import exact_mean
from pricetrail.operators.estimates import audit_sample


@pytest.mark.parametrize("values", [[1e12, 3e12], [0.0000004, 0.0000002], [4.59, None, 4.1]])
def test_mean_of_any_price(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "price double")
    known = [v for v in values if v is not None]
    assert rows.agg(exact_mean(F.col("price"))).first()[0] == pytest.approx(sum(known) / len(known), rel=1e-12)


def test_one_seed_gives_one_sample(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/price_observations.parquet")
    first, second = (sorted(map(str, audit_sample(rows.repartition(n)).collect())) for n in (3, 28))
    assert first == second
