"""Archive reading and the whole batch run against independent computations."""

from __future__ import annotations

import csv
import io
import zipfile

import duckdb
import pandas as pd
import pytest
from pricetrail.plans import jobs
from pricetrail.profile import HEADER_TO_COLUMN, RAW_COLUMNS
from tests.compare import mismatch


def parse_archives(folder: str) -> pd.DataFrame:
    """Rows of the first member of every archive, parsed with Python's csv module."""
    archives = pd.read_parquet(f"{folder}/price_archives.parquet")
    rows = []
    for name, content in zip(archives["name"], archives["content"]):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            member = [i for i in archive.infolist() if not i.is_dir()][0]
            text = archive.read(member).decode("utf-8").lstrip("\ufeff")
        lines = [line for line in text.splitlines() if line != ""]
        header = [HEADER_TO_COLUMN.get(n, n) for n in next(csv.reader([lines[0]], delimiter=";"))]
        for values in csv.reader(lines[1:], delimiter=";"):
            record = dict(zip(header, values))
            rows.append([name.removesuffix(".csv")] + [record.get(c) or None for c in RAW_COLUMNS])
    return pd.DataFrame(rows, columns=["batch", *RAW_COLUMNS])


def test_zip_csv_scan_equals_a_python_parse(spark, sf001):
    assert mismatch(jobs.zip_csv_scan(spark, sf001), parse_archives(sf001)) is None


def test_dashboard_refresh_panels_equal_their_queries(spark, sf0001):
    panels = jobs.dashboard_refresh(spark, sf0001)
    weekly = panels.where("panel = 'weekly_avg_price'").selectExpr("time", "label AS product", "value AS avg_price")
    assert mismatch(weekly, jobs.weekly_avg_price(spark, sf0001).toPandas()) is None
    by_state = panels.where("panel = 'stations_by_state'").selectExpr("label AS state", "CAST(value AS BIGINT) AS stations")
    assert mismatch(by_state, jobs.stations_by_state(spark, sf0001).toPandas()) is None
