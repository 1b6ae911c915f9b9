"""Tables brought up to date after one file changed equal tables built from scratch."""

from __future__ import annotations

import os

import pytest

from pricetrail.operators import series
from pricetrail.operators.silver import  to_silver
from pricetrail.plans import jobs
from pricetrail.profile import BATCH, RAW_COLUMNS


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def line(batch, station, day, price):
    """A made-up survey line."""
    return {BATCH: batch, "station_id": station, "product": "GASOLINA", "collected_on": day, "sale_price": price}


FIRST = [line("a", "A", "10/01/2020", "4"), line("a", "A", "10/02/2020", "5"), line("a", "B", "11/01/2020", "6"), line("a", "C", None, "7")]
SECOND = [line("b", "A", "12/02/2020", "8"), line("b", "A", "12/02/2020", "8"), line("b", "A", "12/03/2020", "9"), line("b", "C", None, "3")]
LATER = [line("c", "A", "10/05/2020", "1"), line("c", "B", "10/05/2020", "1"), line("c", "C", "10/05/2020", "2")]
MANIFEST = [("a.csv", 0), ("b.csv", 1), ("c.csv", 2)]


def files_of(folder) -> dict[str, list[str]]:
    return {d: sorted(f for f in names if f.endswith(".parquet")) for d, _, names in os.walk(folder)}


@pytest.mark.parametrize("file_name", ["sh_2019_01.csv", "sh_2021_02.csv"])
def test_history_refresh_of_any_file(spark, sf0001, file_name):
    want = series.price_history(jobs.partition_reload(spark, sf0001, file_name))
    assert same_rows(jobs.history_delta_refresh(spark, sf0001, file_name), want)
