"""Near-duplicate vectors by the directions nearest to them.

Directions come from random product codes: a vector is cut in two halves, and every pair of a
codeword for the first and one for the second half is a direction. Each vector is filed under
the few directions of each code that it scores highest on; the pairs need not be tried one by
one, since the scores of the halves add up (Becker et al., "New directions in nearest neighbor
searching with applications to lattice sieving", SODA 2016). Vectors that share a direction are
compared in double precision. Codes are independent, so each further one divides the share of
links that are missed; as many are used as a stated bound needs.

Equal vectors are handled once, with their number of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.components import components
from pricetrail.llm.groups import in_blocks, map_groups
from pricetrail.workspace import python_workers_import_package, shared_root

COSINE = 0.93
#: Directions of each code that a vector is filed under, and vectors a direction collects on
#: average where the code is large enough.
LIST_SIZE, BUCKET_SIZE = 8, 96
#: Share of the links just at the least cosine that may be missed; closer ones are missed less.
MISSED = 0.001
TRIAL_PAIRS = 8_000
LEAST_CODEWORDS, MOST_CODEWORDS = 16, 4096
BLOCK_ROWS = 1_000


@lru_cache(maxsize=16)
def code(dimension: int, codewords: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Codewords for both halves of a vector turned at random; each number has a turn of its own."""
    random = np.random.default_rng((dimension, codewords, number))
    turn, _ = np.linalg.qr(random.standard_normal((dimension, dimension)))
    half = dimension // 2
    first, second = random.standard_normal((half, codewords)), random.standard_normal((dimension - half, codewords))
    return turn[:, :half] @ first, turn[:, half:] @ second


def _highest(scores: np.ndarray) -> np.ndarray:
    return np.argpartition(-scores, LIST_SIZE - 1, axis=1)[:, :LIST_SIZE]


def directions(unit: np.ndarray, codewords: int, codes: int) -> np.ndarray:
    """A row for each unit vector: the numbers of its best directions in all codes."""
    out = []
    for number in range(codes):
        first, second = code(unit.shape[1], codewords, number)
        a, b = unit @ first, unit @ second
        i, j = _highest(a), _highest(b)
        sums = np.take_along_axis(a, i, 1)[:, :, None] + np.take_along_axis(b, j, 1)[:, None, :]
        best = _highest(sums.reshape(len(unit), -1))
        pairs = np.take_along_axis(i, best // LIST_SIZE, 1) * codewords + np.take_along_axis(j, best % LIST_SIZE, 1)
        out.append(pairs + number * codewords**2)
    return np.concatenate(out, axis=1)


def pairs_at(cosine: float, dimension: int, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors, and for each another one at just this cosine."""
    x, y = np.random.default_rng(seed).standard_normal((2, n, dimension))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    return x, cosine * x + (1 - cosine**2) ** 0.5 * y


def missed(x: np.ndarray, y: np.ndarray, codewords: int, codes: int) -> int:
    """How many of the pairs share no direction."""
    count = 0
    for at in range(0, len(x), 500):
        a, b = (directions(v[at : at + 500], codewords, codes) for v in (x, y))
        count += int((~(a[:, :, None] == b[:, None, :]).any(axis=(1, 2))).sum())
    return count


def codes_needed(dimension: int, codewords: int, cosine: float) -> int:
    """Codes after which at most MISSED of the links at `cosine` share no direction."""
    if dimension < 2 or cosine >= 1:
        return 1
    # Three more than counted: what a trial without any miss still leaves possible.
    one = (missed(*pairs_at(max(cosine, 0.0), dimension, TRIAL_PAIRS), codewords, 1) + 3) / TRIAL_PAIRS
    return int(np.ceil(np.log(MISSED) / np.log(min(one, 0.99))))


def _unit(packed: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, packed = [], []
        for label, values in zip(batch.column("label").to_pylist(), batch.column("embedding"), strict=True):
            good = label is not None and values.is_valid and len(values.values) and not values.values.null_count
            x = values.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0 if good else np.zeros(1)
            good = good and np.isfinite(x).all() and x.any()
            packed.append(x.tobytes() if good else None)
            nodes.append(hashlib.blake2b(f"{label}:".encode() + packed[-1], digest_size=16).digest() if good else None)
        yield pa.record_batch(
            {"vec_id": batch.column("vec_id"), "part": batch.column("label"), "node": pa.array(nodes, pa.binary()), "vector": pa.array(packed, pa.binary())}
        )


def _listed(codewords: int, codes: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector").to_pylist()], dtype=np.int64)
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                for at in range(0, rows.num_rows, 1_000):
                    some = rows.slice(at, 1_000)
                    unit = _unit(some.column("vector").to_pylist())
                    lists = directions(unit, codewords, codes[unit.shape[1]])
                    cuts = pa.array(np.arange(len(lists) + 1) * lists.shape[1], pa.int32())
                    yield pa.record_batch(
                        {
                            **{c: some.column(c) for c in ("part", "node", "copies", "vector")},
                            "size": pa.array(np.full(some.num_rows, size)),
                            "directions": pa.ListArray.from_arrays(cuts, pa.array(lists.ravel(), pa.int64())),
                        }
                    )

    return run


def _compare(cosine: float):
    """Links within a block: per vector the number found here first, and links that connect them."""

    def work(group: pa.Table) -> pa.Table | None:
        group = group.combine_chunks()
        if group.num_rows < 2:
            return None
        direction, block = group["direction"][0].as_py(), group["_block"].to_numpy()
        x, node = _unit(group["vector"].to_pylist()), group["node"].to_pylist()
        close = x @ x.T >= cosine
        np.fill_diagonal(close, False)
        if group["_low"][0] != group["_high"][0]:
            close &= block[:, None] != block
        some = np.flatnonzero(close.any(axis=1))
        if not len(some):
            return None
        close, node, copies = close[np.ix_(some, some)], [node[i] for i in some], group["copies"].to_numpy()[some]
        # A pair that shares several directions counts in the first of them.
        counted = close & ~_share_earlier([group["directions"][i].values.to_numpy() for i in some.tolist()], direction)
        relative = np.arange(len(some))
        while True:
            least = np.minimum(relative, np.where(close, relative, len(some)).min(axis=1))
            if (least == relative).all():
                break
            relative = least
        links, others = counted @ copies, [node[i] for i in relative]
        return pa.table({"node": pa.array(node, pa.binary()), "links": pa.array(links, pa.int64()), "other": pa.array(others, pa.binary())})

    return work


def _share_earlier(lists: list[np.ndarray], direction: int, width: int = 1_024) -> np.ndarray:
    """Whether each two of the lists share a direction before the given one."""
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    every = np.concatenate(lists)
    rows, every = rows[every < direction], every[every < direction]
    numbers, columns = np.unique(every, return_inverse=True)
    out = np.zeros((len(lists), len(lists)), dtype=bool)
    for at in range(0, len(numbers), width):
        use = (columns >= at) & (columns < at + width)
        has = np.zeros((len(lists), width), dtype=np.float32)
        has[rows[use], columns[use] - at] = 1
        out |= has @ has.T > 0
    return out


def vector_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per row of `vectors` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors of one label are linked when their cosine is at least `cosine`; n_links counts the
    other rows linked directly, component_id is the smallest vec_id reachable. Rows whose label
    or vector is null, or whose vector is empty, zero, or holds a null or non-finite number,
    link with nothing, nor do vectors of different length. Repeated rows are copies of each other.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    python_workers_import_package(spark)
    source = vectors.select("vec_id", "embedding", F.col("label").cast("string").alias("label"))
    rows = source.mapInArrow(_nodes, "vec_id long, part string, node binary, vector binary").checkpoint()
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("part").alias("part"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies")
    )
    groups = nodes.groupBy("part", (F.length("vector") / 8).cast("int").alias("dimension")).count()
    sizes = {r.dimension: r.largest for r in groups.groupBy("dimension").agg(F.max("count").alias("largest")).collect()}
    largest = max(sizes.values(), default=1)
    codewords = int(np.clip((largest * LIST_SIZE / BUCKET_SIZE) ** 0.5, LEAST_CODEWORDS, MOST_CODEWORDS))
    # Vectors without another of their length have nothing to link with.
    codes = {d: codes_needed(d, codewords, cosine) if n > 1 else 1 for d, n in sizes.items()}
    listed = nodes.select("part", "node", "copies", "vector").mapInArrow(
        _listed(codewords, codes), "part string, node binary, copies long, vector binary, size long, directions array<long>"
    )
    keys = ["part", "size", "direction"]
    blocks = in_blocks(listed.withColumn("direction", F.explode("directions")), keys, "node", BLOCK_ROWS)
    found = map_groups(blocks, [*keys, "_low", "_high"], _compare(cosine), "node binary, links long, other binary").checkpoint()
    parts = components(found.select(F.col("node").alias("u"), F.col("other").alias("v")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    each = nodes.select("node", "copies").join(links, "node", "left").join(parts, "node", "left")
    each = each.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("group"))
    labelled = rows.select("vec_id", "node").join(each, "node", "left")
    least = labelled.where("group is not null").groupBy(F.col("group").alias("_group")).agg(F.min("vec_id").alias("_least"))
    component = F.coalesce("_least", "vec_id")
    return labelled.join(least, F.col("group") == F.col("_group"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
