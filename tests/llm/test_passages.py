"""Passages with changed words, and a common phrase that is no passage, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from pricetrail.llm import passages


def words(chosen, n):
    return ["".join(chosen.choices("abcdefghij", k=6)) for _ in range(n)]


def test_passages_with_a_changed_word_are_found(spark):
    chosen, rows = random.Random(4), []
    for i in range(600):
        passage = words(chosen, 60)
        changed = list(passage)
        changed[chosen.randrange(60)] = "changed"
        for k, text in enumerate((passage, changed)):
            rows.append((2 * i + k, " ".join(words(chosen, 30) + text + words(chosen, 30))))
    found = {r.doc_id for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) >= 0.97 * len(rows)


def windows(texts):
    text, keys, cores, shingles, offsets = passages.filed_windows(pa.array(texts))
    start = cores - passages.OUTSIDE
    low = shingles.astype("<u2")
    return [(k, d, low[max(s, 0) : c + passages.CORE + passages.OUTSIDE], c - max(s, 0)) for k, d, s, c in zip(keys.tolist(), text.tolist(), start.tolist(), cores.tolist(), strict=True)]


def test_a_common_phrase_costs_few_comparisons():
    chosen = random.Random(6)
    phrase = words(chosen, 40)
    found = windows([" ".join(words(chosen, 60) + phrase + words(chosen, 60)) for _ in range(400)])
    counts = {}
    for key, *_ in found:
        counts[key] = counts.get(key, 0) + 1
    busiest = max(counts, key=counts.get)
    assert counts[busiest] > 300
    leaders, compared = passages.Leaders(), 0
    for key, doc, values, core in found:
        if key == busiest:
            near = leaders.near(values, core)
            compared += len(near)
            assert not any(passages.common_passage(other[1], values) for other in leaders.all)
            leaders.add(doc, values, core, (core, values.tobytes()))
    assert compared < 0.1 * counts[busiest] ** 2 / 2


def test_lookup_finds_every_similar_window():
    chosen = random.Random(7)
    passage = words(chosen, 120)
    texts = [" ".join(w if chosen.random() > 0.01 else "x" for w in passage) for _ in range(80)]
    by_key = {}
    for key, doc, values, core in windows(texts):
        leaders = by_key.setdefault(key, passages.Leaders())
        like = [other for other in leaders.all if passages.common_passage(other[1], values)]
        near = leaders.near(values, core)
        assert all(any(other is n for n in near) for other in like)
        leaders.add(doc, values, core, (core, values.tobytes()))


def test_a_window_is_matched_with_one_that_is_no_leader():
    first = np.arange(passages.LENGTH, dtype="<u2")
    second, third = first.copy(), first.copy()
    second[:6] += 1000
    third[:6] += 1000
    third[-6:] += 1000
    assert passages.common_passage(first, second) and passages.common_passage(second, third)
    assert not passages.common_passage(first, third)
    rows = [{"key": 1, "doc_id": i, "start": 0, "core": 10, "around": w.tobytes()} for i, w in enumerate((first, second, third))]
    found = pa.Table.from_batches(passages._compared(["key"])(iter([pa.RecordBatch.from_pylist(rows)]))).to_pylist()
    assert {(m["doc_id"], m["other_id"]) for m in found} == {(0, 1), (1, 0), (1, 2), (2, 1)}
