"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

1. Every text becomes the set of its word shingles; equal sets share one fingerprint and
   are handled once from there on, however many copies there are.
2. MinHash signatures are cut into bands. Sets that agree in a band are candidates.
3. In each band bucket all members are first compared with one of them, a linear number of
   pairs. Buckets still holding several components afterwards are compared in full, in
   blocks, except for members already known to be connected.
4. Comparing signatures goes batch by batch: after each batch a pair is dropped when the
   posterior probability that it reaches the threshold is below the chosen miss
   probability (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
   Similarity Search", VLDB 2012). Survivors are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.components import components
from pricetrail.llm.groups import in_blocks, map_groups
from pricetrail.llm.hashfilter import filter_bits, may_hold
from pricetrail.llm.wordhash import Words, mix, text_chunks
from pricetrail.workspace import python_workers_import_package, shared_root

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, BAND_ROWS = 28, 4
HASHES = BANDS * BAND_ROWS
BATCH = 28
MISS = 1e-5
BLOCK_ROWS = 2_000

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
FACTORS, SHIFTS = (_SEEDS[:HASHES] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), _SEEDS[HASHES:].astype(np.uint32)


@lru_cache(maxsize=8)
def matches_needed(percent: int, miss: float) -> tuple[int, ...]:
    """Fewest agreeing hashes with which a pair stays, after each batch of compared hashes.

    With a uniform prior, the posterior of the similarity after k of m agreements is a
    Beta density; a pair stays while its mass at or above the threshold is at least `miss`.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for m in range(BATCH, HASHES + 1, BATCH):
        for k in range(m + 1):
            log = k * np.log(s) + (m - k) * np.log1p(-s)
            weight = np.exp(log - log.max())
            if weight[s >= percent / 100].sum() >= miss * weight.sum():
                break
        needed.append(k)
    return tuple(needed)


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash signatures, one row per set; every set must have a shingle."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(offsets) - 1, HASHES), dtype=np.uint32)
    for j in range(HASHES):
        out[:, j] = np.minimum.reduceat(x * FACTORS[j] + SHIFTS[j], offsets[:-1])
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for j in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, j::BAND_ROWS])
    return key


def distinct_sets(texts: pa.Array) -> list[np.ndarray]:
    shingles, offsets = Words(texts).shingles(SHINGLE_WORDS)
    return [np.unique(shingles[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]


def fingerprint(shingles: np.ndarray) -> bytes:
    """128 bits that depend on the set alone."""
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)], np.uint64).tobytes()


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_chunks(whole, "text"):
            sets = distinct_sets(batch.column("text"))
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            short, bands = [None] * len(sets), [None] * len(sets)
            if len(full):
                offsets = np.concatenate([[0], np.cumsum(sizes[full])])
                signature = signatures(np.concatenate([sets[i] for i in full]), offsets)
                low, keys = signature.astype(np.uint8), band_keys(signature).view(np.int64)
                for row, i in enumerate(full.tolist()):
                    short[i], bands[i] = low[row].tobytes(), keys[row]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "content": batch.column("content"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "node": pa.array([fingerprint(s) if len(s) else None for s in sets], pa.binary()),
                    "signature": pa.array(short, pa.binary()),
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                }
            )


def _full_sets(wanted: np.ndarray):
    """The sets whose fingerprint may be wanted, each once in a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                found = {fingerprint(s): s for s in distinct_sets(batch.column("text")) if len(s)}
                marks = np.array([marks_of(node) for node in found], dtype=np.uint64)
                kept = [n for n, use in zip(found, may_hold(wanted, marks), strict=True) if use]
                yield pa.record_batch(
                    {"node": pa.array(kept, pa.binary()), "shingles": pa.array([found[n].tobytes() for n in kept], pa.binary())}
                )

    return run


def marks_of(node: bytes) -> int:
    """64 bits of a fingerprint, by which a filter knows it."""
    return int.from_bytes(node[:8], "big")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def similar_signatures(a: np.ndarray, b: np.ndarray, percent: int, miss: float) -> np.ndarray:
    """Positions of the row pairs (a[i], b[i]) that stay after every batch of hashes."""
    alive, agreed = np.arange(len(a)), np.zeros(len(a), dtype=np.int32)
    for at, needed in zip(range(0, HASHES, BATCH), matches_needed(percent, miss), strict=True):
        agreed = agreed + (a[alive, at : at + BATCH] == b[alive, at : at + BATCH]).sum(axis=1)
        stay = agreed >= needed
        alive, agreed = alive[stay], agreed[stay]
    return alive


def _attach(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    for side in ("u", "v"):
        pairs = pairs.join(table.select(F.col("node").alias(side), F.col(value).alias(f"{value}_{side}")), side)
    return pairs


def alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets of distinct hashes reach the Jaccard threshold."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate([x, y]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("shingles_u"), batch.column("shingles_v"), strict=True)
            keep = [alike(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent) for a, b in pairs]
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return _attach(pairs, sets, "shingles").select("u", "v", "shingles_u", "shingles_v").mapInArrow(run, "u binary, v binary")


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int, miss: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                stay = similar_signatures(_matrix(batch.column("signature_u")), _matrix(batch.column("signature_v")), percent, miss)
                yield batch.select(["u", "v"]).take(pa.array(stay))

    return _attach(pairs, sketches, "signature").select("u", "v", "signature_u", "signature_v").mapInArrow(run, "u binary, v binary")


def _compare_blocks(percent: int, miss: float):
    """Links between different components within a block of one band bucket.

    A pair sharing several bands is only compared in the first of them, and one link
    between two components is enough.
    """

    def work(group: pa.Table) -> pa.Table | None:
        group = group.combine_chunks()
        labels, part = np.unique(np.array(group["part"].to_pylist(), dtype=object), return_inverse=True)
        if len(labels) < 2:
            return None
        bucket, apart = group["bucket"][0].as_py(), group["_low"][0] != group["_high"][0]
        block, matrix = group["_block"].to_numpy(), _matrix(group["signature"])
        bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]]
        largest, rows, links = np.bincount(part).argmax(), np.arange(len(part)), []
        joined = part.copy()
        for i in np.flatnonzero(part != largest):
            # Two members of the largest component are connected already.
            others = (joined != joined[i]) & ((part == largest) | (rows > i))
            if apart:
                others &= block != block[i]
            others = np.flatnonzero(others)
            same = bands[others] == bands[i]
            others = others[bands[i][same.argmax(axis=1)] == bucket]
            near = similar_signatures(np.broadcast_to(matrix[i], (len(others), HASHES)), matrix[others], percent, miss)
            for j in others[near].tolist():
                if joined[i] != joined[j] and alike(sets[i], sets[j], percent):
                    joined[joined == joined[j]] = joined[i]
                    links.append((i, j))
        u, v = [i for i, _ in links], [j for _, j in links]
        return pa.table({"u": group["node"].take(pa.array(u, pa.int64())), "v": group["node"].take(pa.array(v, pa.int64()))})

    return work


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def _content(text):
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _candidates(source: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Profiles of all rows, distinct sets, their shared buckets, and pairs of each set with the hubs of its buckets."""
    profiles = source.withColumn("content", _content("text")).mapInArrow(
        _profiles, "doc_id long, content binary, n_shingles long, node binary, signature binary, bands array<long>"
    ).checkpoint()
    nodes = profiles.where("node is not null").dropDuplicates(["node"])
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    order = F.xxhash64("node", "bucket")
    hubs = members.groupBy("bucket").agg(F.min_by("node", order).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = members.join(hubs.drop("n"), "bucket").checkpoint()
    stars = _ordered(shared.where("node != hub").select(F.col("node").alias("u"), F.col("hub").alias("v")))
    return profiles, nodes, shared, stars


def alike_by_signature(docs: DataFrame, percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """(doc_id, part) of the `docs` (doc_id, text) that have copies or near copies by signature.

    `part` is equal for texts connected by links. Full sets are not compared, which costs less
    than `grouped` and also links some pairs a little below the threshold.
    """
    shared_root(docs.sparkSession)
    python_workers_import_package(docs.sparkSession)
    profiles, nodes, _, stars = _candidates(docs.select("doc_id", "text"))
    parts = components(_plausible(stars, nodes.select("node", "signature"), percent, miss).checkpoint())
    return profiles.select("doc_id", "node").join(parts, "node").select("doc_id", F.col("component").alias("part")).distinct()


def grouped(docs: DataFrame, percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """Per row of `docs`: doc_id, content (SHA-256 of the text), n_shingles, and part.

    `part` is equal for texts connected by links, and null for texts without words.
    """
    spark = docs.sparkSession
    shared_root(spark)
    python_workers_import_package(spark)
    source = docs.select("doc_id", "text")
    profiles, nodes, shared, stars = _candidates(source)

    # Sets are made again from the texts where they are; texts do not travel.
    wanted = shared.select("node").distinct()
    mark = F.conv(F.hex(F.substring("node", 1, 8)), 16, -10).cast("long").alias("mark")
    found = source.select("text").mapInArrow(_full_sets(filter_bits(wanted.select(mark).distinct(), "mark")), "node binary, shingles binary")
    sets = found.dropDuplicates(["node"]).join(wanted, "node", "left_semi").checkpoint()
    sketches = nodes.select("node", "signature")

    links = _confirmed(_plausible(stars, sketches, percent, miss), sets, percent).checkpoint()
    parts = components(links)

    labelled = shared.select("node", "bucket").join(parts, "node", "left")
    labelled = labelled.select("bucket", "node", F.coalesce("component", "node").alias("part"))
    several = labelled.groupBy("bucket").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a != b").select("bucket")
    # Signatures and sets are many times larger than the rest, so they join last.
    blocks = in_blocks(labelled.join(several, "bucket"), ["bucket"], "node", BLOCK_ROWS)
    blocks = blocks.join(nodes.select("node", "signature", "bands").join(sets, "node"), "node")
    rest = map_groups(blocks, ["bucket", "_low", "_high"], _compare_blocks(percent, miss), "u binary, v binary").checkpoint()
    # Links between whole components join them; the first links stay as they are.
    final = parts if rest.isEmpty() else components(parts.select(F.col("node").alias("u"), F.col("component").alias("v")).union(rest))

    labelled = profiles.select("doc_id", "content", "n_shingles", "node").join(final, "node", "left")
    return labelled.select("doc_id", "content", "n_shingles", F.coalesce("component", "node").alias("part"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Texts are linked when their sets of 5-word shingles have a Jaccard similarity of at
    least `percent` / 100; component_id is the smallest doc_id reachable over links. A null
    text, or one without words, has no shingles and is its own component. Repeated rows give
    repeated results. A null doc_id never names a component unless all members have none.
    Rows with one doc_id and different texts are separate documents. Other columns are ignored.
    """
    rows = grouped(docs, percent, miss)
    smallest = rows.where("part is not null").groupBy(F.col("part").alias("_part")).agg(F.min("doc_id").alias("_least"))
    component = F.coalesce("_least", "doc_id")
    return rows.join(smallest, F.col("part") == F.col("_part"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of `docs` for each group of near copies, with all its columns.

    It is the row with the group's smallest doc_id, and of several such rows the one with the
    smallest text hash. Texts without words are copies of nothing and stay. Rows that repeat
    another in id and text are dropped.
    """
    rows = grouped(docs)
    alone = rows.where("part is null").select("doc_id", "content").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "content")).alias("first")
    chosen = rows.where("part is not null").groupBy("part").agg(first).select("first.doc_id", "first.content").union(alone)
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("content").alias("_content"))
    same = docs["doc_id"].eqNullSafe(chosen["_id"]) & (_content(docs["text"]) == chosen["_content"])
    return docs.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text"])
