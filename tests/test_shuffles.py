"""How much queries over repeated station attributes move between tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators import reports, series
from pricetrail.profile import RAW_COLUMNS


def total(df: DataFrame, node: str, metric: str) -> int:
    """Sum of a metric over the operators of one kind in the plan that ran."""
    df.toArrow()
    found, todo = {}, [df._jdf.queryExecution().executedPlan()]
    while todo:
        at = todo.pop()
        name = at.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            todo.append(at.executedPlan())
        elif name.endswith("QueryStageExec"):
            todo.append(at.plan())
        elif name.startswith("Reused"):
            continue
        else:
            todo += [at.children().apply(i) for i in range(at.children().size())]
            if name == node:
                value = at.metrics().apply(metric)
                found[value.id()] = value.value()
    return sum(found.values())


def surveyed(spark, stations: int = 50, days: int = 200) -> DataFrame:
    """Rows made up for the test: every station each day, with long texts that stay the same."""
    texts = {c: f"rpad(concat('{c} ', station), 100, '.')" for c in RAW_COLUMNS}
    texts |= {"station_id": "cast(station as string)", "collected_on": "date_add(date'2021-01-01', day)", "product": "'ETANOL'"}
    texts |= {"sale_price": "cast(day % 7 as double)", "purchase_price": "cast(null as double)", "unit": "'l'"}
    rows = spark.range(stations * days).selectExpr(f"cast(id % {stations} as int) station", f"cast(id div {stations} as int) day")
    return rows.selectExpr(*[f"{text} as {c}" for c, text in texts.items()])


def test_station_versions_do_not_move_the_attributes_of_every_day(spark):
    rows = surveyed(spark)
    versions = series.station_versions(rows)
    assert total(versions, "ShuffleExchangeExec", "dataSize") < 1000 * rows.count()
    assert versions.count() == 50


def test_brand_switches_do_not_move_the_attributes_of_every_day(spark):
    rows = surveyed(spark)
    assert total(series.brand_switches(rows), "ShuffleExchangeExec", "dataSize") < 1000 * rows.count()


def test_brand_transitions_do_not_move_the_attributes_of_every_day(spark):
    rows = surveyed(spark).withColumn("brand", F.when(F.col("collected_on") < "2021-03-01", "A").otherwise("B"))
    matrix = reports.brand_transition_matrix(series.brand_switches(rows))
    assert total(matrix, "ShuffleExchangeExec", "dataSize") < 1000 * rows.count()
    assert [(r.from_brand, r.to_brand) for r in matrix.collect()] == [("A", "B")]
