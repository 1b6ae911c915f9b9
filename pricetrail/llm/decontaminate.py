"""Documents that hold benchmark items, also with other numbers, names or units.

Texts are brought into a template form: numbers, names inside a sentence and units become
typed placeholders, other words lose their case and end marks. Windows of template words are
joined by hash with those of the benchmark. Matches are then grouped by alignment of item and
document, and an alignment counts only if every value of the item is replaced by one and the
same value throughout. A document is contaminated by an item when enough of the item's
windows are found.

Items of hardly anything but numbers, names and units have no template to tell them by, nor
have those shorter than a window. They are found word for word, by windows of their unchanged
words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.hashfilter import filter_bits, may_hold
from pricetrail.llm.wordhash import BASE, Words, mix, text_chunks
from pricetrail.workspace import python_workers_import_package, shared_root

WINDOW_WORDS = 5
#: Ordinary words a window needs; the others may be placeholders.
ORDINARY_WORDS = 3
#: Sizes of items too short for a window, found as a whole. One or two words are no sign of a benchmark.
SHORT_ITEMS = (3, 4)
SHARE = 0.5
UNITS = (
    "%", "$", "€", "£", "mm", "cm", "m", "km", "inches", "feet", "miles", "mg", "g", "kg", "pounds", "ml", "l", "litres", "gallons",
    "seconds", "minutes", "hours", "days", "weeks", "months", "years", "cents", "dollars", "euros", "percent", "degrees",
)
#: Keeps windows of unchanged words apart from those of templates.
UNCHANGED = np.uint64(0x5BD1E9955BD1E995)
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def template_windows(texts: pa.Array, units: np.ndarray, short: tuple[int, ...] = (), whole: bool = False) -> dict[str, np.ndarray]:
    """All windows of some texts: text number, position in the text, hash, and slot values.

    `values` has a column per word of the window: the hash of what a placeholder stands for,
    or 0 for an ordinary word. Windows of templates come first, then, marked `unchanged`, all
    windows once more with the words as they are, and those of the sizes in `short`; if `whole`,
    only where they are the whole text.
    """
    words = Words(texts)
    n, text, data = len(words.hashes), words.text_of_word(), words.data
    bare, empty = words.bare(), np.zeros(0, dtype=bool)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    first = data[words.starts]
    second = data[np.minimum(words.starts + 1, max(len(data) - 1, 0))] if n else first
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (second < 0x9F)
    last = data[words.ends - 1] if n else first
    feeds = np.concatenate([[0], np.cumsum(data == 10)])[words.starts]
    opens = np.ones(n, dtype=bool) if n else empty
    opens[1:] = np.isin(last[:-1], [33, 46, 58, 63]) | (text[1:] != text[:-1]) | (feeds[1:] != feeds[:-1])
    kind = np.where(capital & ~opens, NAME, np.uint64(0))
    kind = np.where(np.isin(bare, units), UNIT, kind)
    kind = np.where(digits[words.ends] > digits[words.starts], NUMBER, kind)
    slot = kind > 0
    tokens, values = np.where(slot, kind, bare), np.where(slot, bare, np.uint64(0))
    at = np.arange(max(n - WINDOW_WORDS + 1, 0))
    at = at[text[at] == text[at + WINDOW_WORDS - 1]]
    every, ordinary = at, np.concatenate([[0], np.cumsum(~slot)])
    at = at[ordinary[at + WINDOW_WORDS] - ordinary[at] >= ORDINARY_WORDS]
    columns = values[at[:, None] + np.arange(WINDOW_WORDS)] if len(at) else np.zeros((0, WINDOW_WORDS), np.uint64)
    places, hashes = [at, every], [_hashed(tokens, at), _hashed(bare, every) ^ UNCHANGED]
    for size in short:
        some = np.arange(max(n - size + 1, 0))
        some = some[text[some] == text[some + size - 1]]
        if whole:
            some = some[np.diff(words.offsets)[text[some]] == size]
        places.append(some)
        hashes.append(_hashed(bare, some, size) ^ UNCHANGED ^ np.uint64(size))
    every = np.concatenate(places)
    return {
        "text": text[every],
        "position": every - words.offsets[:-1][text[every]],
        "window": np.concatenate(hashes),
        "values": np.concatenate([columns, np.zeros((len(every) - len(at), WINDOW_WORDS), np.uint64)]),
        "unchanged": np.arange(len(every)) >= len(at),
    }


def _hashed(tokens: np.ndarray, at: np.ndarray, size: int = WINDOW_WORDS) -> np.ndarray:
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + tokens[at + k]
    return mix(total)


def _unit_hashes() -> np.ndarray:
    return np.sort(Words(pa.array([" ".join(UNITS)])).hashes)


def _windows(texts: DataFrame, key: str, kind: str, bits: np.ndarray | None = None, short: tuple[int, ...] = SHORT_ITEMS) -> DataFrame:
    """(key, position, window, values) of column `text`.

    With a filter, all windows in it; without, those to find a text by: of unchanged words only
    where it has no others.
    """
    units = _unit_hashes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                found = template_windows(batch.column("text"), units, short, whole=bits is None)
                if bits is None:
                    keep = np.flatnonzero(~found["unchanged"] | ~np.isin(found["text"], found["text"][~found["unchanged"]]))
                else:
                    keep = np.flatnonzero(may_hold(bits, found["window"]))
                values = found["values"][keep].view(np.int64)
                cuts = pa.array(np.arange(len(values) + 1) * WINDOW_WORDS, pa.int32())
                yield pa.record_batch(
                    {
                        key: batch.column(key).take(pa.array(found["text"][keep])),
                        "position": found["position"][keep],
                        "window": found["window"][keep].view(np.int64),
                        "values": pa.ListArray.from_arrays(cuts, pa.array(values.ravel())),
                    }
                )

    return texts.select(key, "text").mapInArrow(run, f"{key} {kind}, position long, window long, values array<long>")


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """One row per text of `docs` and item of `benchmark` (item_id, text) found in it.

    content (SHA-256 of the text), item_id, share of the item's windows found, and same_values:
    whether the item stands there with its own numbers, names and units. Null and empty texts,
    and items of one or two words, match nothing; items of three or four are found word for word.
    """
    spark = docs.sparkSession
    shared_root(spark)
    python_workers_import_package(spark)
    items = benchmark.select("item_id", "text").where("item_id is not null").distinct()
    words = F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    short = tuple(r[0] for r in items.select(words).where(words.isin(*SHORT_ITEMS)).distinct().collect())
    items = _windows(items, "item_id", benchmark.schema["item_id"].dataType.simpleString()).checkpoint()
    sizes = items.groupBy("item_id").agg(F.count_distinct("window").alias("size"))
    texts = docs.select("text", content_address().alias("content")).where("text is not null")
    found = _windows(texts, "content", "binary", filter_bits(items.select("window").distinct(), "window"), short)
    item_side = items.select("item_id", "window", F.col("position").alias("item_position"), F.col("values").alias("item_values"))
    matched = found.join(item_side, "window").withColumn("shift", F.col("position") - F.col("item_position"))
    pairs = F.filter(F.arrays_zip("item_values", "values"), lambda p: p["item_values"] != 0)
    aligned = matched.groupBy("content", "item_id", "shift").agg(
        F.collect_set("window").alias("windows"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")
    )
    originals = F.array_distinct(F.transform("pairs", lambda p: p["item_values"]))
    changed = F.exists("pairs", lambda p: p["item_values"] != p["values"])
    consistent = aligned.where(F.size(originals) == F.size("pairs")).select("content", "item_id", "windows", changed.alias("changed"))
    each = consistent.groupBy("content", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("windows")))).alias("found"), (~F.bool_or("changed")).alias("same_values")
    )
    return (
        each.join(sizes, "item_id")
        .where(F.col("found") >= share * F.col("size"))
        .select("content", "item_id", (F.col("found") / F.col("size")).alias("share"), "same_values")
    )


def content_address(text="text"):
    return F.unhex(F.sha2(text, 256))


def contamination_report(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """doc_id, item_id, share and same_values for every document that holds a benchmark item.

    Repeated rows give repeated results; see contaminated_texts for the rest.
    """
    hits = contaminated_texts(docs, benchmark, share)
    return docs.select("doc_id", content_address().alias("content")).join(hits, "content").drop("content")


def clean_documents(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, with all their columns."""
    hits = contaminated_texts(docs, benchmark, share).select(F.col("content").alias("_content")).distinct()
    return docs.join(hits, content_address(docs["text"]) == hits["_content"], "left_anti")
