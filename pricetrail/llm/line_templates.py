"""Recurring lines, found through a tree of line templates, removed from documents.

Lines are parsed by a tree of fixed depth, as log lines are (He et al., "Drain: An Online Log
Parsing Approach with Fixed Depth Tree", ICWS 2017): first by their number of words, then by
their leading words. Words with a digit are variable fields from the start. Within a leaf, the
rest of a line falls into a few slots; a slot whose content recurs in the leaf is constant, any
other is a variable field. A line belongs to a template when most of its slots are constant.

Names and the like recur too, only less often than the words around them. So each line also
stands for the templates in which its rarest slots are fields: up to two fields of one or two
neighbouring slots. As ordinary sentences may begin alike, such a template has to recur in many
more documents.

Templates that recur across documents are dropped. Each counts once per document, however often
it stands there, and all copies and near copies of a document count as one: they must neither
turn its own lines into boilerplate nor hide the boilerplate that other documents share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.hashfilter import filter_bits, may_hold
from pricetrail.llm.near_duplicates import alike_by_signature
from pricetrail.llm.wordhash import BASE, Words, mix, text_chunks
from pricetrail.workspace import python_workers_import_package, shared_root

SLOTS = 8
FIELD = np.uint64(0x5DEECE66D)


@dataclass(frozen=True)
class Limits:
    """A template is dropped when it occurs in `documents` different documents or more, and at
    least `constant` of its slots are constant; or in `many` documents, and at least
    `framing` of its slots are constant around no more than `fields` fields of up to
    `field_slots` slots. `leading` words choose the leaf."""

    documents: int = 10
    leading: int = 2
    constant: float = 0.8
    many: int = 100
    framing: float = 0.6
    fields: int = 2
    field_slots: int = 2


def _templates(limits: Limits) -> Column:
    """Templates of a line from its recurring slots (place, slot, n): a struct of the constant
    slots and the documents that it needs, for each number of its rarest slots left out."""
    size = F.size("slots")

    def template(least: Column) -> Column:
        kept = F.filter("recurring", lambda s: s.n >= least)
        places = F.concat(F.array(F.lit(-1)), kept.place, F.array(size))
        gaps = F.zip_with(F.slice(places, 2, F.size(kept) + 1), F.slice(places, 1, F.size(kept) + 1), lambda b, a: b - a - 1)
        framed = (F.size(F.filter(gaps, lambda g: g > 0)) <= limits.fields) & (F.array_max(gaps) <= limits.field_slots)
        needed = F.when(F.size(kept) >= limits.constant * size, limits.documents).when(
            framed & (F.size(kept) >= limits.framing * size), limits.many
        )
        return F.struct(F.transform(kept, lambda s: F.struct(s.place, s.slot)).alias("constants"), needed.alias("needed"))

    return F.filter(F.transform(F.array_distinct(F.col("recurring.n")), template), lambda t: t.needed.isNotNull())


def _fold(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One order-dependent hash for each run of values."""
    place = np.arange(len(values)) - np.repeat(starts, counts)
    mixed = mix(values + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    return mix(sums[starts + counts] - sums[starts])


def parse_lines(texts: pa.Array, leading: int) -> dict[str, np.ndarray | pa.Array]:
    """The lines with words of some texts: text number, line number, leaf, and slots."""
    words = Words(texts)
    data, text = words.data, words.text_of_word()
    feeds = np.concatenate([[0], np.cumsum(data == 10)])
    line = feeds[words.starts] - feeds[words.text_bounds[:-1]][text]
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    tokens = np.where(digits[words.ends] > digits[words.starts], FIELD, words.hashes)
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(tokens)))
    leaf = counts.astype(np.uint64)
    for k in range(leading):
        has = counts > k
        leaf = mix(leaf * np.uint64(BASE) + np.where(has, tokens[np.where(has, starts + k, starts)], np.uint64(0)))
    # Slots are runs of neighbouring words; a line of up to SLOTS words has one word in each.
    parts = np.minimum(counts, SLOTS)
    of = np.repeat(np.arange(len(starts)), parts)
    first = np.concatenate([[0], np.cumsum(parts)])
    place = np.arange(len(of)) - first[of]
    begin = starts[of] + place * counts[of] // parts[of]
    end = starts[of] + (place + 1) * counts[of] // parts[of]
    slots = _fold(tokens, begin, end - begin) if len(of) else np.zeros(0, np.uint64)
    return {
        "text": text[starts],
        "line": line[starts],
        "leaf": leaf.view(np.int64),
        "slots": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(slots.view(np.int64))),
    }


def recurring_lines(docs: DataFrame, limits: Limits | None = None) -> DataFrame:
    """(leaf, slots) of every line to drop, one row each; see parse_lines for the two keys."""
    limits, spark = limits or Limits(), docs.sparkSession
    shared_root(spark)
    python_workers_import_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                lines = parse_lines(batch.column("text"), limits.leading)
                own = batch.column("doc_id").take(pa.array(lines["text"]))
                yield pa.record_batch({"leaf": lines["leaf"], "slots": lines["slots"], "doc_id": own})

    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text").where("text is not null")
    distinct = texts.mapInArrow(run, "leaf long, slots array<long>, doc_id long").distinct().checkpoint()
    leaves = distinct.groupBy("leaf").count().where(F.col("count") >= limits.documents).select("leaf")
    copies = alike_by_signature(texts).select("doc_id", F.xxhash64("part").alias("part"))
    own = distinct.join(leaves, "leaf").join(copies, "doc_id", "left")
    busy = own.select("leaf", "slots", F.coalesce("part", "doc_id").alias("document")).distinct().checkpoint()
    known = busy.groupBy("leaf", "slots").agg(F.count(F.lit(1)).alias("docs"))
    slots = known.select("leaf", "slots", "docs", F.posexplode("slots").alias("place", "slot"))
    constant = slots.groupBy("leaf", "place", "slot").agg(F.sum("docs").alias("n")).where(F.col("n") >= limits.documents)
    marked = slots.join(constant, ["leaf", "place", "slot"])
    lines = marked.groupBy("leaf", "slots").agg(
        F.first("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("place", "slot", "n"))).alias("recurring")
    )
    lines = lines.where(F.size("recurring") >= min(limits.constant, limits.framing) * F.size("slots"))
    fixed = lines.select("leaf", "slots", "docs", F.explode(_templates(limits)).alias("t")).select(
        "leaf", "slots", "docs", F.xxhash64("t.constants").alias("template"), "t.needed"
    )
    # The documents of a template's lines are at least as many as its own.
    enough = fixed.groupBy("leaf", "template", "needed").agg(F.sum("docs").alias("n")).where("n >= needed").drop("n")
    fixed = fixed.drop("docs").join(enough, ["leaf", "template", "needed"]).checkpoint()
    members = busy.join(fixed, ["leaf", "slots"])
    each = members.select("leaf", "template", "needed", "document").distinct().groupBy("leaf", "template", "needed").count()
    templates = each.where(F.col("count") >= F.col("needed")).select("leaf", "template")
    return fixed.join(templates, ["leaf", "template"]).select("leaf", "slots").distinct()


def drop_recurring_lines(docs: DataFrame, limits: Limits | None = None) -> DataFrame:
    """`docs` with recurring lines taken out of column `text`; all rows and columns stay.

    A column `n_chars`, if there is one, is set to the new length where a text changed. Lines
    end at line feeds; lines without words stay. A null text stays null, and a text of nothing
    but recurring lines becomes empty. Rows are told apart by a hash of their text, so repeated
    rows and repeated or null ids are treated alike.
    """
    limits = limits or Limits()
    recurring = recurring_lines(docs, limits).checkpoint()
    leaves = filter_bits(recurring.select("leaf").distinct(), "leaf")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                lines = parse_lines(batch.column("text"), limits.leading)
                use = pa.array(np.flatnonzero(may_hold(leaves, lines["leaf"].view(np.uint64))))
                own = pc.take(batch.column("content"), pa.array(lines["text"]).take(use))
                columns = {name: pa.array(lines[name]).take(use) for name in ("leaf", "slots", "line")}
                yield pa.record_batch({"content": own, **columns})

    content = F.unhex(F.sha2("text", 256))
    texts = docs.select("text", content.alias("content")).where("text is not null")
    lines = texts.mapInArrow(run, "content binary, leaf long, slots array<long>, line long")
    dropped = lines.join(recurring, ["leaf", "slots"]).groupBy("content").agg(F.collect_set("line").alias("lines"))
    packed = docs.select(F.struct("*").alias("row"), content.alias("content"))
    joined = packed.join(dropped, "content", "left")
    kept = F.filter(F.split("row.text", "\n", -1), lambda _, i: ~F.array_contains("lines", i.cast("long")))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    out = joined.select("row", "lines", text.alias("text"))
    columns = []
    for name in docs.columns:
        value = F.col("row").getField(name)
        if name == "text":
            value = F.col("text")
        elif name == "n_chars":
            value = F.when(F.col("lines").isNull(), value).otherwise(F.char_length("text")).cast(docs.schema[name].dataType)
        columns.append(value.alias(name))
    return out.select(*columns)
