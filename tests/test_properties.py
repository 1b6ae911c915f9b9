"""Properties of the gold tables and loads over the survey tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from pricetrail.operators import series
from pricetrail.operators.silver import silver_schema, to_silver
from pricetrail.profile import SERIES_TIE_COLUMNS, STATION_TIE_COLUMNS
from pricetrail.sinks.files import overwrite_partitions
from pricetrail.sources import tables


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_history_equals_a_plain_series_window(spark, sf001):
    silver = to_silver(tables.observations(spark, sf001))
    order = [F.col("collected_on").asc_nulls_first(), F.col("sale_price").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in SERIES_TIE_COLUMNS]
    plain = Window.partitionBy("station_id", "product").orderBy(*order)
    brute = silver.withColumns(
        {"prev_sale_price": F.lag("sale_price").over(plain), "prev_collected_on": F.lag("collected_on").over(plain)}
    ).withColumn("days_since_prev", F.datediff("collected_on", "prev_collected_on"))
    history = series.price_history(silver)
    assert same_rows(history, brute.select(*history.columns))


def test_brand_switches_equal_a_plain_station_window(spark, sf001):
    typed = to_silver(tables.observations(spark, sf001)).where(
        F.col("station_id").isNotNull() & F.col("collected_on").isNotNull()
    )
    ties = [*STATION_TIE_COLUMNS, "product", "sale_price"]
    plain = Window.partitionBy("station_id").orderBy("collected_on", *[F.col(c).asc_nulls_last() for c in ties])
    lagged = typed.withColumns({"_prev": F.lag("brand").over(plain), "_n": F.row_number().over(plain)})
    brute = lagged.where((F.col("_n") > 1) & ~F.col("brand").eqNullSafe(F.col("_prev"))).select(
        "station_id", F.col("collected_on").alias("changed_on"), F.col("_prev").alias("from_brand"),
        F.col("brand").alias("to_brand"),
    )
    assert same_rows(series.brand_switches(typed), brute)


def test_history_keeps_every_row_and_gaps_are_never_negative(spark, sf001):
    silver = to_silver(tables.observations(spark, sf001))
    history = series.price_history(silver)
    assert history.count() == silver.count()
    assert history.where(F.col("days_since_prev") < 0).isEmpty()


def test_results_ignore_input_partitioning(spark, sf001):
    silver = to_silver(tables.observations(spark, sf001))
    shuffled = silver.repartition(7, F.rand(3))
    assert same_rows(series.price_history(silver), series.price_history(shuffled))
    assert same_rows(series.station_dimension(silver), series.station_dimension(shuffled))


def test_one_station_row_per_id(spark, sf001):
    stations = series.station_dimension(to_silver(tables.observations(spark, sf001)))
    assert stations.groupBy("station_id").count().where("count > 1").isEmpty()


def test_silver_rerun_changes_nothing(spark, sf0001, scratch):
    silver = to_silver(tables.observations(spark, sf0001))
    path = f"{scratch}/silver"
    overwrite_partitions(silver, path)
    first = spark.read.schema(silver_schema()).parquet(path).collect()
    overwrite_partitions(silver, path)
    again = spark.read.schema(silver_schema()).parquet(path)
    assert same_rows(spark.createDataFrame(first, silver_schema()), again)
    assert same_rows(again, silver)


def test_large_groups_of_copies_are_expanded_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(series, "COPIES_PER_TASK", 3)
    # Made-up rows: one line delivered ten times, then a later line.
    line = ("SE", "SP", "SANTOS", "POSTO", "001", "RUA", "1", None, "CENTRO", "11000-000", "GASOLINA",
            "04/01/2021", "5,10", None, "R$ / litro", "RAIZEN")
    later = line[:11] + ("06/01/2021", "5,30") + line[13:]
    schema = ", ".join(f"{c} string" for c in
                       ["region", "state", "city", "station_name", "station_id", "street", "street_number",
                        "address_extra", "district", "postal_code", "product", "collected_on", "sale_price",
                        "purchase_price", "unit", "brand"])
    raw = spark.createDataFrame([line] * 10 + [later], schema)
    history = series.price_history(to_silver(raw)).collect()
    assert len(history) == 11
    gaps = Counter((r.prev_sale_price, r.days_since_prev) for r in history)
    assert gaps == Counter({(None, None): 1, (5.1, 0): 9, (5.1, 2): 1})
