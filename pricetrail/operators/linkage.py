"""Station records that mean one outlet although names or addresses are misspelled.

Candidates come from sorted neighbourhoods: the records of a city are sorted in several ways,
and each is compared with the few that follow it, so the work grows with the records and not
with their pairs. Each pair is described by how well its fields agree. How telling an agreement
is follows from the data itself: expectation-maximisation over the counts of all patterns of
agreement splits them into pairs that match and pairs that don't (Fellegi and Sunter, 1969).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.text import digits_only, normalize_spelling

NEIGHBOURS = 10
FIELDS = ("name", "street", "number", "postal", "district")
#: Agreement of a field: missing on a side, different, similar, and the same or nearly so.
MISSING, DIFFERENT, SIMILAR, SAME = -1, 0, 1, 2
ORDERS = (("postal", "number", "name"), ("name", "street"), ("street", "number"))
STEPS = 200


def records(stations: DataFrame) -> DataFrame:
    """The compared fields of each station, spelled alike."""
    texts = {"name": "station_name", "street": "street", "number": "street_number", "district": "district"}
    cleaned = [F.nullif(F.regexp_replace(normalize_spelling(F.col(c)), "[^A-Z0-9]+", " "), F.lit("")).alias(k) for k, c in texts.items()]
    place = [normalize_spelling(F.col(c)).alias(f"_{c}") for c in ("state", "city")]
    postal = F.nullif(digits_only(F.col("postal_code")), F.lit("")).alias("postal")
    return stations.where("station_id is not null").select("station_id", *place, *cleaned, postal)


def neighbours(stations: DataFrame, width: int = NEIGHBOURS) -> DataFrame:
    """Distinct pairs (a, b) of records that stand close in one of the sort orders of their city."""
    record = F.struct("station_id", *FIELDS)
    out = None
    for order in ORDERS:
        in_order = Window.partitionBy("_state", "_city").orderBy(*order, "station_id").rowsBetween(1, width)
        pairs = stations.select(record.alias("a"), F.collect_list(record).over(in_order).alias("_next")).select("a", F.explode("_next").alias("b"))
        out = pairs if out is None else out.unionAll(pairs)
    first = F.col("a.station_id") < F.col("b.station_id")
    ordered = out.select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("a"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("b"))
    return ordered.distinct()


def likeness(a: Column, b: Column) -> Column:
    """1 for equal texts, less by the share of letters to be changed."""
    return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))


def agreement(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    if field in ("number", "postal"):
        level = F.when(a == b, SAME).when(F.levenshtein(a, b) == 1, SIMILAR)
    else:
        level = F.when(likeness(a, b) >= 0.85, SAME).when(likeness(a, b) >= 0.6, SIMILAR)
    return F.when(a.isNull() | b.isNull(), MISSING).otherwise(level.otherwise(DIFFERENT)).alias(field)


def match_probabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that pairs with each pattern of agreement are matches."""
    hits = np.stack([patterns == level for level in (DIFFERENT, SIMILAR, SAME)], axis=2).astype(float)
    matched, other = (np.tile(start, (patterns.shape[1], 1)) for start in ([0.05, 0.15, 0.8], [0.8, 0.15, 0.05]))
    share, odds = 0.05, np.zeros(len(patterns))
    for _ in range(STEPS):
        odds = np.log(share / (1 - share)) + (hits * (np.log(matched) - np.log(other))).sum(axis=(1, 2))
        chance = 1 / (1 + np.exp(-odds))
        weights = [counts * chance, counts * (1 - chance)]
        # One imagined pair of each kind keeps every probability above 0.
        matched, other = ((np.einsum("p,pfl->fl", w, hits) + 1) / (np.einsum("p,pfl->f", w, hits) + 3)[:, None] for w in weights)
        share = (weights[0].sum() + 1) / (counts.sum() + 2)
    return 1 / (1 + np.exp(-odds))


def linked_stations(stations: DataFrame, least: float = 0.9) -> DataFrame:
    """Pairs of station records that are one outlet with a probability of `least` or more."""
    spark = stations.sparkSession
    compared = neighbours(records(stations)).select(
        F.col("a.station_id").alias("station_id"), F.col("b.station_id").alias("linked_id"),
        F.col("a.name").alias("name"), F.col("b.name").alias("linked_name"), F.struct(*map(agreement, FIELDS)).alias("pattern"),
    )
    # At most four levels to the power of the number of fields.
    counted = compared.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).collect()
    schema = f"pattern struct<{','.join(f'{f}: int' for f in FIELDS)}>, probability double"
    found = []
    if counted:
        chances = match_probabilities(np.array([tuple(r.pattern) for r in counted]), np.array([r.n for r in counted], dtype=float))
        found = [(tuple(r.pattern), float(c)) for r, c in zip(counted, chances, strict=True) if c >= least]
    likely = F.broadcast(spark.createDataFrame(found, schema))
    return compared.join(likely, "pattern").select("station_id", "linked_id", "name", "linked_name", "probability")
