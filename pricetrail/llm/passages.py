"""Passages that repeat across documents, found by compact windows.

A text is a sequence of word shingles. For one hash function, each shingle is the smallest of
all subsequences between its neighbours with smaller hashes: one compact window (left, centre,
right), a node of the Cartesian tree over the hashes, stands for all of them. Only windows long
enough for a passage matter, about two per passage length (Wang et al., "Near-Duplicate Text
Search at Scale", SIGMOD 2023). Two texts with a common passage have windows with the same
centre in it.

A centre alone may be a common phrase. A passage reaches far from its centre on one side at
least, so a window is filed under its centre together with the shingle a fixed way to the left,
and to the right. Windows filed alike are candidates; they are confirmed shingle by shingle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.hashfilter import filter_bits, may_hold
from pricetrail.llm.wordhash import BASE, Words, mix, text_chunks
from pricetrail.workspace import python_workers_import_package, shared_root

PASSAGE_WORDS, SHINGLE_WORDS = 50, 5
LENGTH = PASSAGE_WORDS - SHINGLE_WORDS + 1
REACH = LENGTH // 2 - 1
#: Of two passages of LENGTH shingles, those that must be common for a Jaccard similarity of 0.75.
COMMON = -(-2 * LENGTH * 3 // 7)
#: Shingles from one of a key to the other, and those that a passage may reach beyond them on a side.
CORE = REACH + 1
OUTSIDE = LENGTH - CORE
HASHES = 3
#: Windows of a key from which on it is split, and into how many parts.
BUSY, SALTS = 1_000, 16
#: Unlike windows under a key from which on they are looked up by their shingles.
FEW = 8
NULL_ID = -(2**63)


def compact_windows(hashes: np.ndarray) -> list[tuple[int, int, int]]:
    """(left, centre, right), both ends included, of all compact windows of LENGTH or more."""
    out, open_ranges = [], [(0, len(hashes))]
    while open_ranges:
        start, stop = open_ranges.pop()
        if stop - start >= LENGTH:
            centre = start + int(hashes[start:stop].argmin())
            out.append((start, centre, stop - 1))
            open_ranges += [(start, centre), (centre + 1, stop)]
    return out


def filed_windows(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text number, key and core of all filed windows; the shingles of all texts, and where each text begins.

    The core is the range between the two shingles of the key, given by its first place in the
    array of shingles: every passage that the window is filed for holds it.
    """
    shingles, offsets = Words(texts).shingles(SHINGLE_WORDS)
    keys, cores = [], []
    for k in range(HASHES):
        ranks = mix(shingles + np.uint64((k + 1) * BASE % 2**64))
        long = [(a, b) for a, b in zip(offsets, offsets[1:], strict=False) if b - a >= LENGTH]
        found = [np.array(compact_windows(ranks[a:b]), dtype=np.int64) + a for a, b in long]
        left, centre, right = (np.concatenate(found) if found else np.zeros((0, 3), np.int64)).T
        for side in (-REACH, REACH):
            use = centre[(centre + side >= left) & (centre + side <= right)]
            keys.append(mix(shingles[use] * np.uint64(BASE) + shingles[use + side] + np.uint64(side > 0)))
            cores.append(np.minimum(use, use + side))
    keys, cores = np.concatenate(keys), np.concatenate(cores)
    # Hash functions often agree on a window; it is filed once.
    _, once = np.unique(mix(keys + cores.astype(np.uint64)), return_index=True)
    keys, cores = keys[once], cores[once]
    return np.searchsorted(offsets, cores, side="right") - 1, keys, cores, shingles, offsets


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_chunks(whole, "text"):
            text, keys, *_ = filed_windows(batch.column("text"))
            yield pa.record_batch({"key": keys.view(np.int64), "doc_id": batch.column("doc_id").take(pa.array(text))})


def _surroundings(bits: np.ndarray, busy: np.ndarray):
    """Windows whose key may be shared, each with 16 bits of every shingle that a passage may reach.

    Those of a busy key get one of several salts, others -1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                text, keys, cores, shingles, offsets = filed_windows(batch.column("text"))
                use = may_hold(bits, keys)
                text, keys, cores = text[use], keys[use], cores[use]
                docs = batch.column("doc_id").take(pa.array(text))
                salt = mix(docs.to_numpy().view(np.uint64)) % np.uint64(SALTS)
                low = shingles.astype("<u2")
                start = np.maximum(cores - OUTSIDE, offsets[text])
                stop = np.minimum(cores + CORE + OUTSIDE, offsets[text + 1])
                around = [low[a:b].tobytes() for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
                yield pa.record_batch(
                    {
                        "key": keys.view(np.int64),
                        "salt": np.where(may_hold(busy, keys), salt.astype(np.int8), np.int8(-1)),
                        "doc_id": docs,
                        "start": start - offsets[text],
                        "core": (cores - start).astype(np.int8),
                        "around": pa.array(around, pa.binary()),
                    }
                )

    return run


#: Marks the values of one window at a time; all False between calls.
_MARKS = np.zeros(2**16, dtype=bool)


def _held_by(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """np.isin for short arrays of 16-bit values, without sorting them."""
    _MARKS[others] = True
    held = _MARKS[values]
    _MARKS[others] = False
    return held


def common_passage(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, int] | None:
    """Ranges (start, stop in a; start, stop in b) of shingles that a and b nearly share."""
    if len(a) < LENGTH or len(b) < LENGTH:
        return None
    if len(a) == len(b) and (a == b).all():
        return 0, len(a), 0, len(b)
    ranges = []
    for x, y in ((a, b), (b, a)):
        held = _held_by(x, y)
        if np.count_nonzero(held) < COMMON:
            return None
        sums = np.concatenate([[0], np.cumsum(held)])
        good = np.flatnonzero(sums[LENGTH:] - sums[:-LENGTH] >= COMMON)
        if not len(good):
            return None
        ranges += [int(good[0]), int(good[-1]) + LENGTH]
    return tuple(ranges)


class Leaders:
    """Windows under one key, found again by their shingles.

    Once there are many, a window is compared only with those that share enough shingles outside
    the core. So a common phrase shorter than a passage, which gives many documents the same key
    and nothing else, costs little per window.
    """

    def __init__(self) -> None:
        self.all: list[tuple] = []
        self._holding: dict[int, list[int]] = {}
        self._always: list[int] = []

    def add(self, doc: int, values: np.ndarray, core: int, start: int) -> tuple:
        """Remembers a window with the ranges found to repeat and the places where its document has it."""
        self.all.append((doc, values, core, set(), [start]))
        if len(self.all) == FEW:
            for number in range(FEW):
                self._enter(number)
        elif len(self.all) > FEW:
            self._enter(len(self.all) - 1)
        return self.all[-1]

    def _enter(self, number: int) -> None:
        outside = _outside(*self.all[number][1:3])
        if outside is None:
            self._always.append(number)
        for value in set(outside or ()):
            self._holding.setdefault(value, []).append(number)

    def near(self, values: np.ndarray, core: int) -> list[tuple]:
        """The windows that may share a passage with this one, in the order in which they came."""
        outside = _outside(values, core) if len(self.all) >= FEW else None
        if outside is None:
            return self.all
        counts = Counter(chain.from_iterable(self._holding.get(v, ()) for v in outside))
        enough = [number for number, n in counts.items() if n >= COMMON - CORE]
        return [self.all[number] for number in sorted(enough + self._always)]


def _outside(values: np.ndarray, core: int) -> list[int] | None:
    """The shingles before and after the core; None if one of them is in the core as well."""
    outside = np.concatenate([values[:core], values[core + CORE :]])
    return None if _held_by(outside, values[core : core + CORE]).any() else outside.tolist()


def _compared(keys: list[str]):
    """Compares the windows filed alike in one pass over sorted rows.

    Windows that match no earlier document are leaders; all later windows are compared with them.
    One that matches no leader may still match one of the rest, so it is compared with those too.
    A copy of another document's window needs no more than that one. Returns both sides of each
    match. Where the key is salted, all different windows follow with other_id null, to be
    compared with those of the other salts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = None
        for batch in batches:
            out = []
            columns = (batch.column(c).to_pylist() for c in (*keys, "doc_id", "start", "core", "around"))
            for *own, doc, start, core, around in zip(*columns, strict=True):
                if own != key:
                    key, leaders, others, seen = own, Leaders(), Leaders(), {}
                x = np.frombuffer(around, "<u2")
                same = seen.get(around)
                if same and same[0] != doc:
                    out += [(own[0], *match, None, None) for match in _matches([same], doc, start, x)]
                    continue
                if len(own) > 1 and own[1] >= 0:
                    out.append((own[0], doc, start, None, None, core, around))
                if same:
                    same[-1].append(start)
                matches = _matches(leaders.near(x, core), doc, start, x)
                place = others if matches else leaders
                matches = matches or _matches(others.near(x, core), doc, start, x)
                out += [(own[0], *match, None, None) for match in matches]
                if not same:
                    seen[around] = place.add(doc, x, core, start)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), MATCH.types, strict=True)], schema=MATCH)

    return run


def _matches(windows: list[tuple], doc: int, start: int, x: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Both sides (doc_id, start, stop, other_id) of a window's matches with those of other documents."""
    out = []
    for other, values, _, ranges, starts in windows:
        if other != doc and (shared := common_passage(values, x)):
            a, b, c, d = shared
            out.append((doc, start + c, start + d, other))
            if (a, b) not in ranges:
                ranges.add((a, b))
                out += [(other, there + a, there + b, doc) for there in starts]
    return out


MATCH = pa.schema(
    {"key": pa.int64(), "doc_id": pa.int64(), "start": pa.int64(), "stop": pa.int64(), "other_id": pa.int64(), "core": pa.int8(), "around": pa.binary()}
)
MATCH_DDL = "key long, doc_id long, start long, stop long, other_id long, core byte, around binary"


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins overlapping ranges of a document; rows are sorted by document and start."""
    names, current = ("doc_id", "start", "stop", "other_id"), None
    for batch in batches:
        out = []
        for doc, start, stop, other in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
            if current and current[0] == doc and start <= current[2]:
                current = [doc, current[1], max(stop, current[2]), min(other, current[3])]
            else:
                if current:
                    out.append(current)
                current = [doc, start, stop, other]
        yield _ranges(out)
    if current:
        yield _ranges([current])


def _ranges(rows: list[list[int]]) -> pa.RecordBatch:
    doc, start, stop, other = np.array(rows, dtype=np.int64).reshape(-1, 4).T
    return pa.record_batch({"doc_id": doc, "start_word": start, "end_word": stop + SHINGLE_WORDS - 1, "other_doc_id": other})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more of `docs` (doc_id, text) that other documents repeat.

    doc_id, start_word and end_word (exclusive, words of the text from 0), and other_doc_id, the
    smallest id found to share a part of the passage. Passages match when 50 words of each have
    word shingles of a Jaccard similarity of about 0.75 or more. Each document of a group of
    copies has its row; copies are compared with the first of the group, not with each other. Rows of
    one doc_id do not match each other, null ids count as one document. Shorter and null texts
    have no passages.
    """
    spark = docs.sparkSession
    shared_root(spark)
    python_workers_import_package(spark)
    source = docs.select(F.coalesce("doc_id", F.lit(NULL_ID)).alias("doc_id"), "text")
    filed = source.mapInArrow(_keys, "key long, doc_id long")
    filled = filed.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count(F.lit(1)).alias("n"))
    shared = filled.where("a != b").select("key", "n").checkpoint()
    busy = filter_bits(shared.where(F.col("n") > BUSY), "key")
    windows = source.mapInArrow(_surroundings(filter_bits(shared, "key"), busy), "key long, salt byte, doc_id long, start long, core byte, around binary")
    # A key of very many documents is split; the different windows of its parts then meet.
    parts = windows.repartition("key", "salt").sortWithinPartitions("key", "salt", "doc_id", "start")
    near = parts.mapInArrow(_compared(["key", "salt"]), MATCH_DDL).checkpoint()
    leaders = near.where("other_id is null").select("key", "doc_id", "start", "core", "around")
    leaders = leaders.repartition("key").sortWithinPartitions("key", "doc_id", "start")
    far = leaders.mapInArrow(_compared(["key"]), MATCH_DDL)
    found = near.union(far).where("other_id is not null").groupBy("doc_id", "start", "stop").agg(F.min("other_id").alias("other_id"))
    ranges = found.repartition("doc_id").sortWithinPartitions("doc_id", "start")
    merged = ranges.mapInArrow(_merged, "doc_id long, start_word long, end_word long, other_doc_id long")
    return merged.withColumns({c: F.nullif(c, F.lit(NULL_ID)) for c in ("doc_id", "other_doc_id")})
