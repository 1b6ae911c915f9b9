"""Groups the spelling variants of words that differ by one letter.

The words are compiled into a minimal acceptor, which is composed with a transducer that makes
exactly one edit and with the acceptor again: what the composition accepts are the pairs of
words one edit apart. The work is cut by initial state. Two such words agree in the first half
of the shorter one, or in its second half; words that agree in a half start in the state that
the half leads to, and need no other words. Second halves are handled by reading backwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.workspace import python_workers_import_package, shared_root

LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A word is a variant of a near word that is this many times as frequent.
TIMES_AS_FREQUENT = 10
#: One in so many occurrences of words loses a letter, as a typing error would.
ERROR_EVERY = 31
LETTERS = r"[A-Za-zÀ-ÿ]"


def with_typing_errors(doc_id: Column, word: Column) -> Column:
    """The word, without one letter where a hash of document and word says so."""
    place = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
    cut = (place % F.char_length(word)).cast("int")
    return F.when(
        place % ERROR_EVERY == 0, F.concat(F.substring(word, F.lit(1), cut), F.substring(word, cut + 2, F.char_length(word)))
    ).otherwise(word)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n) of all words long and frequent enough."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{LEAST_LETTERS},}}"), F.lit(0))
    words = documents.select("doc_id", F.explode(runs).alias("run")).select(
        with_typing_errors(F.col("doc_id"), F.translate("run", ascii_uppercase, ascii_lowercase)).alias("word")
    )
    counts = words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


class Acceptor:
    """Minimal acyclic acceptor of sorted, distinct words.

    `edges[state]` maps a letter to the next state and to the number of words of the state that
    come before those with this letter, so the sum of these numbers along a word is its place in
    the sorted list.
    """

    def __init__(self, words: list[str]):
        self.edges: list[dict[str, tuple[int, int]]] = []
        self.ends: list[bool] = []
        self._sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        path: list[dict[str, int]] = [{}]
        ends, before = [False], ""
        for word in words:
            shared = 0
            while shared < len(before) and shared < len(word) and before[shared] == word[shared]:
                shared += 1
            self._close(path, ends, before, shared)
            path += [{} for _ in range(len(word) - shared)]
            ends += [False] * (len(word) - shared)
            ends[-1] = True
            before = word
        self._close(path, ends, before, 0)
        self.start = self._state(path[0], ends[0])

    def _close(self, path: list[dict[str, int]], ends: list[bool], word: str, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(path.pop(), ends.pop())
            path[-1][word[len(path) - 1]] = state

    def _state(self, following: dict[str, int], end: bool) -> int:
        key = (end, *following.items())
        if key not in self._known:
            size, edges = int(end), {}
            for letter, state in following.items():
                edges[letter] = (state, size)
                size += self._sizes[state]
            self._known[key] = len(self.edges)
            self.edges.append(edges)
            self.ends.append(end)
            self._sizes.append(size)
        return self._known[key]


def one_edit_apart(words: Acceptor) -> Iterator[tuple[int, int]]:
    """Places of all pairs of words that differ by one replaced or one added letter.

    Both sides read the same letters up to the first difference, where the edit is made. An added
    letter must differ from the letter that the other side reads next, so each pair comes once.
    """
    same = [(words.start, 0)]
    while same:
        state, place = same.pop()
        edges = list(words.edges[state].items())
        same += [(following, place + skipped) for _, (following, skipped) in edges]
        for i, (letter, (left, skipped)) in enumerate(edges):
            for _, (right, also) in edges[i + 1 :]:
                yield from _same_rest(words, left, right, place + skipped, place + also)
            yield from _same_rest(words, state, left, place, place + skipped, but=letter)


def _same_rest(words: Acceptor, left: int, right: int, at: int, to: int, but: str = "") -> Iterator[tuple[int, int]]:
    """Pairs of words that go on alike from two states; `but` is no first letter."""
    open_pairs = [(left, right, at, to, but)]
    while open_pairs:
        left, right, at, to, but = open_pairs.pop()
        if words.ends[left] and words.ends[right]:
            yield at, to
        others = words.edges[right]
        for letter, (following, skipped) in words.edges[left].items():
            if letter != but and letter in others:
                also, more = others[letter]
                open_pairs.append((following, also, at + skipped, to + more, ""))


def _near_in_group(rows: list[tuple], forward: bool, shorter: int) -> Iterator[tuple[tuple, tuple]]:
    """Pairs of (word, n) rows one edit apart, all of which agree in a half of `shorter` letters."""
    half = shorter // 2
    if forward:
        tails = sorted((row[0][half:], row) for row in rows)
    else:
        tails = sorted((row[0][: len(row[0]) - (shorter - half)][::-1], row) for row in rows)
    for i, j in one_edit_apart(Acceptor([tail for tail, _ in tails])):
        a, b = tails[i][1], tails[j][1]
        if min(len(a[0]), len(b[0])) != shorter:
            continue  # two words of the longer length meet in a group of their own
        if forward or a[0][:half] != b[0][:half]:  # those that agree in both halves come forward only
            yield a, b


def _in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n) for both directions of every pair of words one edit apart.

    A task holds one group at a time: words of two lengths that share a half.
    """
    sides = []
    for shorter in (F.char_length("word"), F.char_length("word") - 1):  # with longer words, and with shorter ones
        half = F.floor(shorter / 2).cast("int")
        first = F.substring("word", F.lit(1), half)
        last = F.substring(F.col("word"), F.char_length("word") - (shorter - half) + 1, shorter - half)
        for forward, shared in ((True, first), (False, last)):
            sides.append(F.struct(F.lit(forward).alias("forward"), shorter.alias("shorter"), shared.alias("half")))
    keys = ["forward", "shorter", "half"]
    rows = (
        counts.select("word", "n", F.explode(F.array(*sides)).alias("side"))
        .where(F.col("side.shorter") >= LEAST_LETTERS)
        .select("side.*", "word", "n")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (forward, shorter, _), group in groupby(_in_groups(batches), key=itemgetter(0, 1, 2)):
            members = [row[3:] for row in group]
            if len(members) > 1:
                for a, b in _near_in_group(members, forward, shorter):
                    out += [(a[0], *b), (b[0], *a)]
                    if len(out) >= 20_000:
                        yield _batch(out)
                        out = []
        if out:
            yield _batch(out)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "word string, near string, near_n long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"word": pa.string(), "near": pa.string(), "near_n": pa.int64()}
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def with_roots(words: DataFrame) -> DataFrame:
    """Adds root: where following `form` from word to word ends.

    Every round doubles the steps made; as a form is ten times as frequent, a few rounds do.
    """
    steps = words.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        moved = steps.join(onward, steps.root == onward._word, "left")
        if moved.where("_root is not null").isEmpty():
            break
        steps = moved.select("word", F.coalesce("_root", "root").alias("root")).checkpoint()
    return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every frequent word of the texts with the more frequent word that it is a spelling of.

    Words are maximal runs of Latin letters with A-Z lower-cased, 7 letters long or more and found
    at least twice, after typing errors are planted in about 3% of all occurrences. `form` is the
    most frequent word one letter away, if it is ten times as frequent; `root` is the end of the
    chain of forms, the word itself without one. Null and empty texts have no words, a null doc_id
    counts as an empty one, repeated rows count each time, other columns are ignored.
    """
    spark = documents.sparkSession
    python_workers_import_package(spark)
    shared_root(spark)
    counts = word_counts(documents).checkpoint()
    rows = near_words(counts).select("word", F.lit(None).cast("long").alias("n"), "near", "near_n")
    own = counts.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near", "near_n"))).alias("best")
    words = own.union(rows).groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best)
    is_variant = F.col("best.near_n") >= TIMES_AS_FREQUENT * F.col("n")
    words = words.select(
        "word",
        F.when(is_variant, F.col("best.near")).alias("form"),
        "n",
        "n_near",
        F.when(is_variant, F.col("best.near_n")).alias("form_n"),
    ).checkpoint()
    return with_roots(words).select("word", "form", "root", "n", "n_near", "form_n")
