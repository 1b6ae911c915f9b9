"""Typing rules against a plain-Python statement of them, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricetrail.functions.parsing import parse_day_first_date, parse_decimal_comma
from pricetrail.functions.stats import combined_mean, exact_mean, mean_parts


def expected_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    day, month, year = int(text[:2]), int(text[3:5]), int(text[6:])
    try:
        return dt.date(year, month, day) if year >= 1 else None
    except ValueError:
        return None


def expected_price(text):
    if text is None:
        return None
    dotted = text.replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", dotted):
        return None
    return float(dotted)


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
date_like = st.one_of(
    st.builds(lambda d, m, y: f"{d}/{m}/{y}", digits, digits, digits),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", digits, digits, digits),
    st.text(alphabet="0123456789/- ", max_size=12),
    st.none(),
)
price_like = st.one_of(
    st.builds(lambda a, b: f"{a},{b}", digits, digits),
    st.builds(lambda a, b, c: f"{a}.{b},{c}", digits, digits, digits),
    st.text(alphabet="0123456789,.+-e ", max_size=8),
    st.none(),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(date_like, min_size=1, max_size=60))
def test_day_first_dates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_day_first_date(F.col("t")).alias("d")).collect()]
    assert got == [expected_date(t) for t in texts]


@settings(max_examples=20, deadline=None)
@given(st.lists(price_like, min_size=1, max_size=60))
def test_decimal_comma_prices(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_decimal_comma(F.col("t")).alias("p")).collect()]
    assert got == [expected_price(t) for t in texts]


def test_means_built_from_parts_equal_direct_means(spark):
    prices = {"short": [4.0, 4.599, None], "large": [4.0, 1e20], "odd": [4.0, float("nan")], "none": [None]}
    rows = [(k, i % 2, v) for k, values in prices.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "kind string, part int, price double")
    direct = {r.kind: str(r.mean) for r in df.groupBy("kind").agg(exact_mean(F.col("price")).alias("mean")).collect()}
    parts = df.groupBy("kind", "part").agg(mean_parts(F.col("price")).alias("sums"))
    combined = parts.select("kind", combined_mean("sums", Window.partitionBy("kind")).alias("mean"), combined_mean("sums").alias("own"))
    got = combined.collect()
    assert {r.kind: str(r.mean) for r in got} == direct and direct["large"] == "5e+19" and direct["odd"] == "nan"
    assert {r.own for r in got if r.kind == "large"} == {4.0, 1e20}
