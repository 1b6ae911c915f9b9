"""Counts over whole corpora against brute-force versions, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from pricetrail.llm import filter_audit, spelling, token_counts

ODD = [(None, "a b"), (900, None), (901, ""), (902, " \n "), (903, "one"), (903, "one"), (904, "x" * 300_000)]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["'s", "'ll", "'ve", "'", "re", "the", " ", "  ", "\n", "\t", " ", "é", "日本", "١", "12", "!", "--", "<|endoftext|>", "<|endo", "😀", "ing", "\x00", "'S"]


def odd_strings(n: int) -> list[str]:
    chosen = random.Random(5)
    return ["".join(chosen.choices(PARTS, k=chosen.randrange(14))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(TOKENIZER)


def test_token_counts_equal_the_library(spark, tokenizer):
    rows = ODD + list(enumerate(odd_strings(3000)))
    clashing = [(i, t, -1, "x") for i, t in rows]
    got = token_counts.token_counts(spark.createDataFrame(clashing, "doc_id long, text string, n_tokens long, n_bytes string"), TOKENIZER)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    sizes = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert Counter(map(tuple, got.collect())) == Counter((*r, r[2] > 512) for r in sizes)


def test_slices_do_not_change_token_counts(monkeypatch, tokenizer):
    texts = [*odd_strings(400), "ab" * 400, " " * 200, "don't" * 90]
    want = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    monkeypatch.setattr(token_counts, "SLICE_BYTES", 61)
    monkeypatch.setattr(token_counts, "MOST_STATES", 50)
    assert token_counts.TokenCounter(TOKENIZER).count(pa.array(texts)).tolist() == want


def near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_all_pairs(spark):
    chosen = random.Random(2)
    stems = ["".join(chosen.choices("abé", k=chosen.randrange(7, 10))) for _ in range(60)]
    rows = [(i, " ".join(s.upper() if k % 3 else s for k, s in enumerate(chosen.choices(stems, range(60), k=200)))) for i in range(60)]
    rows += [(1000 + i, "aaaaaaaa aaaaaaab1aaaaaaaaa") for i in range(40)] + ODD + [(950, "y" * 40_000 + " " + "y" * 40_001)] * 2
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            place = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            at = place % len(word) if place % 31 == 0 else len(word)
            counts[word[:at] + word[at + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    around = {w: [v for v in counts if v != w and abs(len(v) - len(w)) < 2 and near(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(around[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n, len(around[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form.values())
    got = spelling.spelling_variants(spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, word string, n string"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, got.collect())) == want and got.count() == len(want)


def test_filter_audit_equals_applying_the_filters(spark):
    chosen = random.Random(3)
    texts = [" ".join(chosen.choices(chosen.choice(["abcdefg", [f"w{k}" for k in range(300)]]), k=chosen.choice([20, 250]))) for _ in range(12)]
    texts += [None, "", "A" * 50, "a $ b", texts[0] + " &", "z" * 300_000]
    rows = [(i, chosen.choice(texts), chosen.choice([None, "", "web", "wiki"])) for i in range(150)]
    labels = [(i, chosen.choice([0, 1, None]), chosen.choice([0, 1])) for i in range(0, 150, 2)] + [(None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    first, failed = {}, {}
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)]
        tests += [bool(re.search("[#$%&*|]", text)), first.setdefault(text, i) != i]
        failed[i] = {name for name, fails in zip("ABCDE", tests, strict=True) if fails}
    want = set()
    for part in {s or "" for _, _, s in rows}:
        ids = {i for i, _, s in rows if (s or "") == part}
        steps, sums = [], Counter()
        for order in permutations("ABCDE"):
            kept = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in kept if name in failed[i]}
                kept -= gone
                sums[name] += len(gone)
                redundant = sum(name in failed[i] for i in ids) - len(gone)
                alone = sum(failed[i] == {name} for i in ids)
                steps.append((part, "".join(order), step, len(kept), len(gone), redundant, alone, len(gone & good), len(gone & toxic)))
        want |= {(*s, sums[s[1][s[2] - 1]]) for s in steps}
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, source string, mask string, good string")
    got = filter_audit.filter_audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert got.count() == len(want) and set(map(tuple, got.collect())) == want


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert token_counts.token_counts(none, TOKENIZER).count() == 0
    assert spelling.spelling_variants(none).count() == 0
    assert filter_audit.filter_audit(none, labels).count() == 0
