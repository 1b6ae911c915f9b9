"""What each quality filter removes, in every order in which the filters can be applied.

A document is described by its mask, one bit per filter that it fails. For each mask there is
one wide integer with a field for every step of every order; the field of the step that removes
such documents is 1. The sum of these integers over a part therefore holds the removals of all
steps at once. Fields are as wide as a long, so no count can run over into the next field.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.groups import map_groups
from pricetrail.workspace import python_workers_import_package

#: short, repetitive, capitals, symbols, copy of an earlier document
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
FIELD_BYTES = 8
ORDERS = ["".join(order) for order in permutations(FILTERS)]
SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> Column:
    """Mask of the filters A to D that a text fails."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals.cast("long") > 2 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failed)), F.lit(0))


def packed_outcomes() -> list[int]:
    """For every mask, the integer whose fields tell which step of each order removes it."""
    out = [0] * (1 << len(FILTERS))
    for mask in range(1, len(out)):
        for i, order in enumerate(ORDERS):
            step = next(s for s, name in enumerate(order) if mask >> FILTERS.index(name) & 1)
            out[mask] += 1 << 8 * FIELD_BYTES * (i * len(FILTERS) + step)
    return out


def unpack(total: int) -> np.ndarray:
    """Removals by order and step."""
    fields = total.to_bytes(len(ORDERS) * len(FILTERS) * FIELD_BYTES, "little")
    return np.frombuffer(fields, dtype="<i8").reshape(len(ORDERS), len(FILTERS))


def mask_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part, mask of text failures and labels, and how many of them are no copies.

    Copies are counted where they are before the first document of each text is looked for, so
    a text with any number of copies is a few rows by then.
    """
    text = F.coalesce("text", F.lit(""))
    features = documents.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        text_failures(text).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    judged = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    kinds = ["part", "mask", "good", "toxic"]
    texts = (
        features.join(judged, "doc_id", "left")
        .na.fill(False, ["good", "toxic"])
        .groupBy("digest", *kinds)
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    )
    in_text = Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), *kinds)
    return (
        texts.withColumn("leads", (F.row_number().over(in_text) == 1).cast("long"))
        .groupBy(*kinds)
        .agg(F.sum("n").alias("n"), F.sum("leads").alias("originals"))
    )


def filter_audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Removals of every filter at every step of all orders, per source.

    A document fails A with under 200 words, B with distinct words under half of its words, C with
    over 2% capitals A-Z, D with any of the characters #$%&*|, and E if a document with a smaller
    doc_id has the same text. Null texts are empty texts, a null source is the part ''. Of repeated
    rows with one doc_id and text, one is the original; rows without a doc_id come last. Where
    labels repeat a doc_id, any quality or toxic of 1 counts. Other columns are ignored. No
    documents give no rows.
    """
    python_workers_import_package(documents.sparkSession)
    packed = packed_outcomes()
    place = np.array([[order.index(name) for name in FILTERS] for order in ORDERS])
    letter = np.argsort(place, axis=1)  # filter at each step
    rows = np.arange(len(ORDERS))[:, None]

    def outcomes(group: pa.Table) -> pa.Table:
        documents, totals = 0, {"all": 0, "good": 0, "toxic": 0}
        for row in group.to_pylist():
            copies = row["n"] - row["originals"]
            total = packed[row["mask"]] * row["originals"] + packed[row["mask"] | COPY] * copies
            documents += row["n"]
            totals["all"] += total
            totals["good"] += total * row["good"]
            totals["toxic"] += total * row["toxic"]
        removed = unpack(totals["all"])
        by_filter = removed[rows, place]
        fails, alone = by_filter.max(axis=0), by_filter.min(axis=0)  # when applied first, and last
        columns = {
            "kept": documents - removed.cumsum(axis=1),
            "removed": removed,
            "redundant": fails[letter] - removed,
            "unique_fails": alone[letter],
            "good_lost": unpack(totals["good"]),
            "toxic_lost": unpack(totals["toxic"]),
            "shapley": by_filter.sum(axis=0)[letter],
        }
        steps = len(FILTERS)
        return pa.table(
            {
                "part": pa.array([group.column("part")[0].as_py()] * removed.size, pa.string()),
                "filter_order": pa.array(np.repeat(ORDERS, steps).tolist(), pa.string()),
                "step": pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(ORDERS))),
                **{name: pa.array(values.ravel().astype(np.int64)) for name, values in columns.items()},
            }
        )

    return map_groups(mask_counts(documents, labels), ["part"], outcomes, SCHEMA)
