"""Document quality from overlapping heuristic labellers.

Two faults are judged apart, junk text and abuse. For each, simple labellers vote on every
document: fault, no fault, or no opinion. Expectation-maximisation over the counts of vote
patterns estimates how often each labeller is right, without trusting any of them, and gives
each pattern a posterior probability. The posteriors are the labels on which a hashed linear
scorer is trained; it judges all documents, also by words that no labeller knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.wordhash import BASE, Words, text_chunks
from pricetrail.workspace import python_workers_import_package

#: Names that people are called, words of contempt, and phrases that send someone away or threaten; in lower case.
NAMES = ("clown", "idiot", "loser", "moron", "scum", "trash")
CONTEMPT = ("disgusting", "pathetic", "stupid", "worthless")
ATTACKS = ("drop dead", "get lost", "hate you", "hurt you", "kill you", "shut up")
#: Characters that running text rarely holds.
SYMBOLS = "!#$%&*+<=>@[]^_`{|}~"
TRAINING_DOCUMENTS = 20_000
FEATURE_BITS = 20
PREFIX_BYTES = (4, 5, 6)
#: Votes: 0 no fault, 1 fault, 2 no opinion. People's opinions, from the table of labels, are one more labeller of each fault.
JUNK_VOTES, ABUSE_VOTES = ("shouting", "symbols", "repetition", "sentences"), ("names", "contempt", "attacks")
ABSTAIN = 2
VOTE_SCHEMA = ", ".join(f"{v} byte" for v in (*JUNK_VOTES, *ABUSE_VOTES))


@dataclass(frozen=True)
class Scorer:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        out[self.features] = self.weights
        return out


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word and the one after it."""
    return hashes[:-1] * np.uint64(BASE) + hashes[1:]


def _abuse_hashes() -> dict[str, np.ndarray]:
    hashes = lambda text: Words(pa.array([text])).hashes
    attacks = np.concatenate([_pairs(hashes(phrase)) for phrase in ATTACKS])
    return {"names": hashes(" ".join(NAMES)), "contempt": hashes(" ".join(CONTEMPT)), "attacks": attacks}


def text_votes(texts: pa.Array, abuse: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """One vote per text from each labeller that looks at the text.

    Texts of fewer than five words get no opinion on junk. The labeller of attacks has an
    opinion only where it finds one: most abuse does without them.
    """
    words = Words(texts)
    n, text, data = np.diff(words.offsets), words.text_of_word(), words.data
    share = lambda flags: np.bincount(text[flags], minlength=len(n)) / np.maximum(n, 1)
    bare = words.bare()

    def inside(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[words.ends] - sums[words.starts]

    after_c3 = np.concatenate([[False], data[:-1] == 0xC3]) if len(data) else np.zeros(0, bool)
    upper = ((data >= 65) & (data <= 90)) | (after_c3 & (data < 0x9F))
    repeated = np.zeros(len(words.hashes), dtype=bool)
    repeated[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    marks = np.isin(data[words.ends - 1], [44, 46]) if len(text) else np.zeros(0, bool)
    holds = lambda found: np.bincount(text[np.flatnonzero(found)], minlength=len(n)) > 0
    attacks = np.isin(_pairs(bare), abuse["attacks"]) & (text[1:] == text[:-1])
    votes = {
        "shouting": share(inside(upper) >= 2) > 0.3,
        "symbols": share(inside(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8))) > 0) > 0.15,
        "repetition": share(repeated) > 0.15,
        "sentences": share(marks) < 0.04,
        "names": holds(np.isin(bare, abuse["names"])),
        "contempt": holds(np.isin(bare, abuse["contempt"])),
        "attacks": np.where(holds(attacks), 1, ABSTAIN),
    }
    return {k: np.where(n >= 5, v, ABSTAIN).astype(np.int8) if k in JUNK_VOTES else v.astype(np.int8) for k, v in votes.items()}


def hashed_features(texts: pa.Array, abuse: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) pairs: words, beginnings of words, and the votes on the text."""
    words = Words(texts)
    text, length = words.text_of_word(), words.ends - words.starts
    rows, hashes = [text], [words.bare()]
    for i, size in enumerate(PREFIX_BYTES, start=1):
        long = length > size
        rows.append(text[long])
        hashes.append(words.parts(words.starts[long], words.starts[long] + size) + np.uint64(i << 60))
    features = [(h >> np.uint64(8)).astype(np.int64) & ((1 << FEATURE_BITS) - 1) for h in hashes]
    for i, votes in enumerate(text_votes(texts, abuse).values()):
        rows.append(np.flatnonzero(votes == 1))
        features.append(np.full(len(rows[-1]), i))
    return np.concatenate(rows), np.concatenate(features)


def label_model(patterns: np.ndarray, counts: np.ndarray, trusted: int, rounds: int = 200) -> np.ndarray:
    """Posterior probability of a fault for each vote pattern (rows; one column per labeller).

    A labeller has one rate of each vote for faulty and one for sound documents. Rates start
    from a majority vote and have a weak prior by which labellers are right more often than not.
    The labeller in column `trusted`, a person, is taken to be right in 9,999 of 10,000 cases, so its opinion nearly always decides.
    """
    if not len(patterns):
        return np.zeros(0)
    votes = np.stack([(patterns == v) for v in (0, 1)], axis=2).astype(float)
    fault = np.where(votes[:, :, 1].sum(axis=1) > 0, 0.8, 0.05)
    prior = np.tile(np.array([[8.0, 2.0], [2.0, 8.0]])[:, None, :], (1, patterns.shape[1], 1))
    for _ in range(rounds):
        weight = np.stack([(1 - fault) * counts, fault * counts])
        rates = np.einsum("cp,plv->clv", weight, votes) + prior
        rates /= rates.sum(axis=2, keepdims=True)
        rates[:, trusted] = [[0.9999, 0.0001], [0.0001, 0.9999]]
        share = (weight[1].sum() + 1) / (counts.sum() + 10)
        log = np.einsum("plv,clv->pc", votes, np.log(rates)) + np.log([1 - share, share])
        before, fault = fault, 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
        if np.abs(fault - before).max() < 1e-6:
            break
    return fault


def _parts(packed: pa.ChunkedArray, docs: int = 500) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document number, feature) pairs of a few documents at a time, to bound memory."""
    for at in range(0, len(packed), docs):
        some = packed.slice(at, docs).to_pylist()
        yield np.repeat(np.arange(at, at + len(some), dtype=np.int32), [len(x) // 4 for x in some]), np.frombuffer(b"".join(some), "<i4")


def _sums(values: np.ndarray, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the values at the places, `counts[i]` of which belong to i."""
    out, some = np.zeros(len(counts)), counts > 0
    if len(places):
        out[some] = np.add.reduceat(values.take(places), (np.cumsum(counts) - counts)[some])
    return out


def train_scorer(packed: pa.ChunkedArray, target: np.ndarray, rounds: int = 400) -> Scorer:
    """Logistic regression on the features that tell the classes apart.

    `packed` has the distinct features of each document as 32-bit integers, `target` its
    probability of a fault. Features whose rates differ by fewer than five standard errors get
    no weight, so the many neutral words of a long text do not add up.
    """
    size, n = 1 << FEATURE_BITS, len(target)
    total, with_fault = np.zeros(size), np.zeros(size)
    for rows, features in _parts(packed):
        total += np.bincount(features, minlength=size)
        with_fault += np.bincount(features, weights=target[rows], minlength=size)
    base = min(max(target.mean() if n else 0.0, 1e-4), 1 - 1e-4)
    z = (with_fault - total * base) / np.sqrt(np.maximum(total, 1) * base * (1 - base))
    kept = np.flatnonzero((np.abs(z) > 5) & (total >= 3))
    place = np.full(size, -1, dtype=np.int32)
    place[kept] = np.arange(len(kept))
    used = [(rows[use], place[features[use]]) for rows, features in _parts(packed) for use in [place[features] >= 0]]
    rows, columns = (np.concatenate([np.zeros(0, np.int32), *x]) for x in (zip(*used, strict=True) if used else ((), ())))
    del used
    count = np.bincount(columns, minlength=len(kept))
    norm = np.sqrt(np.maximum(count, 1))
    # Both orders of the pairs, so that each sum runs over neighbours.
    of_row, of_column = np.bincount(rows, minlength=n), rows[np.argsort(columns, kind="stable")]
    weights, bias = np.zeros(len(kept)), float(np.log(base / (1 - base)))
    momentum, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, rounds + 1):
        score = bias + _sums(weights, columns, of_row)
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - target
        slope = np.append(_sums(error, of_column, count) / norm + 0.05 * weights, error.sum() / max(n, 1) ** 0.5)
        momentum, square = 0.9 * momentum + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = 0.05 * (momentum / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return Scorer(kept, weights.astype(np.float32), float(bias))


def _vote_rows(docs: DataFrame) -> DataFrame:
    abuse = _abuse_hashes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                yield pa.record_batch({"doc_id": batch.column("doc_id"), **text_votes(batch.column("text"), abuse)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + VOTE_SCHEMA)


def fit(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> dict[str, Scorer]:
    """Scorers for "junk" and "abuse".

    `labels` (doc_id, quality, toxic) holds the opinions of people, where there are any; they
    are one labeller among the others. Vote patterns are counted over all documents. The
    scorers are trained on at most `sample` labelled documents, chosen by a hash of their id, or
    on as many others where no document has a label. Repeated labels of a document count as their
    maximum fault. Without any documents, nothing is ever a fault.
    """
    spark = docs.sparkSession
    python_workers_import_package(spark)
    opinions = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(
        (1 - F.min("quality")).cast("byte").alias("junk_person"), F.max("toxic").cast("byte").alias("abuse_person")
    )
    people = [F.coalesce(c, F.lit(ABSTAIN)).cast("byte").alias(c) for c in ("junk_person", "abuse_person")]
    votes = _vote_rows(docs).join(opinions, F.col("doc_id") == F.col("_id"), "left")
    columns = {"junk": [*JUNK_VOTES, "junk_person"], "abuse": [*ABUSE_VOTES, "abuse_person"]}
    every = columns["junk"] + columns["abuse"]
    counted = votes.select(*[c for c in every if "person" not in c], *people).groupBy(*every).count().toPandas()

    # A bounded sample: its features go to the driver.
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    labelled = ids.join(opinions, F.col("doc_id") == F.col("_id"))
    if labelled.isEmpty():
        labelled = ids.join(opinions, F.col("doc_id") == F.col("_id"), "left")
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(F.col("doc_id").alias("_id"), *people)
    training = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    abuse = _abuse_hashes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                rows, features = hashed_features(batch.column("text"), abuse)
                pairs = np.unique(rows * (1 << FEATURE_BITS) + features)
                cuts = np.searchsorted(pairs, np.arange(batch.num_rows + 1) << FEATURE_BITS)
                found = (pairs & ((1 << FEATURE_BITS) - 1)).astype("<i4")
                out = dict(text_votes(batch.column("text"), abuse))
                out |= {c: batch.column(c) for c in ("junk_person", "abuse_person")}
                packed = [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.record_batch({**out, "features": pa.array(packed, pa.binary())})

    schema = VOTE_SCHEMA + ", junk_person byte, abuse_person byte, features binary"
    rows = training.select("text", "junk_person", "abuse_person").mapInArrow(run, schema).toArrow()
    packed, rows = rows.column("features"), rows.drop_columns("features")
    scorers = {}
    for fault, names in columns.items():
        patterns = counted.groupby(names, as_index=False)["count"].sum()
        trusted = names.index(f"{fault}_person")
        posterior = label_model(patterns[names].to_numpy(), patterns["count"].to_numpy(dtype=float), trusted)
        known = dict(zip(map(tuple, patterns[names].to_numpy().tolist()), posterior.tolist(), strict=True))
        own = zip(*(rows.column(c).to_pylist() for c in names), strict=True)
        scorers[fault] = train_scorer(packed, np.array([known[v] for v in own]))
    del packed
    pa.default_memory_pool().release_unused()
    return scorers


def _scores(texts: pa.Array, scorers: dict[str, tuple[np.ndarray, float]], abuse: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    rows, features = hashed_features(texts, abuse)
    out = {}
    for fault, (weights, bias) in scorers.items():
        use = weights[features] != 0
        pairs = np.unique(rows[use] * (1 << FEATURE_BITS) + features[use])
        value = weights[pairs & ((1 << FEATURE_BITS) - 1)]
        out[fault] = bias + np.bincount(pairs >> FEATURE_BITS, weights=value, minlength=len(texts))
    return out


def good_documents(docs: DataFrame, scorers: dict[str, Scorer], with_scores: bool = False) -> DataFrame:
    """The rows of `docs` that no scorer rejects, unchanged.

    With `with_scores`, the columns are doc_id, junk_score and abuse_score (log odds of the
    fault, at most 0 here) and kept (true). Null and empty texts have no words to object to:
    they are judged by the share of faults alone, which keeps them.
    """
    abuse = _abuse_hashes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = {k: (s.dense(), s.bias) for k, s in scorers.items()}
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                scores = _scores(batch.column("text"), ready, abuse)
                good = pa.array(np.all([s <= 0 for s in scores.values()], axis=0))
                if with_scores:
                    batch = pa.record_batch(
                        {"doc_id": batch.column("doc_id"), **{f"{k}_score": s for k, s in scores.items()}, "kept": good}
                    )
                yield batch.filter(good)

    if with_scores:
        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, junk_score double, abuse_score double, kept boolean")
    return docs.mapInArrow(run, docs.schema)
