"""Physical plans: filters and columns reach the scan, skew-safe windows, one-pass checks."""

from __future__ import annotations

import os
import re
import time

from pricetrail.operators import dashboard, series
from pricetrail.operators.silver import silver_schema, to_silver
from pricetrail.plans import jobs
from pricetrail.sinks.files import overwrite_partitions
from pricetrail.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_product_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(jobs.weekly_avg_price(spark, sf001))
    assert "PushedFilters: [In(product" in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "station_name" not in read_schema and "sale_price" in read_schema


def test_history_reads_twice_and_shuffles_at_most_five_times(spark, sf001):
    history = series.price_history(to_silver(tables.observations(spark, sf001)))
    history.toArrow()
    final = plan(history).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 2
    assert len(re.findall(r"[^d]Exchange hashpartitioning", final)) <= 5
    # Whole rows are ordered within a series' day and price only.
    windows = [line for line in final.splitlines() if " Window [" in line and "street" in line]
    assert windows and all(re.search(r"windowspecdefinition\(_segment#\d+, region", line) for line in windows)


def test_history_joins_without_collecting_segments_on_the_driver(spark, sf001):
    history = series.price_history(to_silver(tables.observations(spark, sf001)))
    assert "Broadcast" not in plan(history)
    history.toArrow()
    assert "Broadcast" not in plan(history)


def test_brand_windows_over_outlets_are_split_by_day(spark, sf001):
    text = plan(series.brand_switches(to_silver(tables.observations(spark, sf001))))
    windows = [line for line in text.splitlines() if " Window [" in line]
    over_outlets = [line for line in windows if "station_name" in line or "street" in line]
    assert over_outlets and all(re.search(r"\[station_id#\d+, collected_on#\d+\]", line) for line in over_outlets)


def test_station_table_limits_each_group_before_the_shuffle(spark, sf001):
    text = plan(series.station_dimension(to_silver(tables.observations(spark, sf001))))
    assert "WindowGroupLimit" in text


def test_date_range_prunes_month_partitions(spark, sf0001, scratch):
    path = f"{scratch}/silver"
    overwrite_partitions(to_silver(tables.observations(spark, sf0001)), path)
    silver = spark.read.schema(silver_schema()).parquet(path)
    text = plan(dashboard.weekly_avg_price_in_range(silver, date_from="2021-01-03", date_to="2021-03-10"))
    assert "PartitionFilters: [" in text and "year" in text.split("PartitionFilters: [")[1].split("]")[0]


def test_shuffle_files_of_a_stored_table_are_deleted(spark, sf0001, scratch):
    def files() -> set[str]:
        folder = spark.sparkContext.getConf().get("spark.local.dir")
        return {f for _, _, names in os.walk(folder) for f in names if f.startswith("shuffle_")}

    before = files()
    overwrite_partitions(jobs.history_rows(spark, sf0001), f"{scratch}/history")
    deadline = time.time() + 10
    while (left := files() - before) and time.time() < deadline:
        time.sleep(0.1)
    assert not left
