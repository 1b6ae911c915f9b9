"""Hashes of words and word shingles, computed for many texts at a time.

Words are the maximal runs of characters other than space and the ASCII controls 9 to 13,
with A-Z lower-cased. All work is on the UTF-8 buffer of an Arrow batch, so a text costs a
few vector operations instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
WORD = 0xD6E8FEB86659FD93
_BYTE = np.arange(256, dtype=np.uint8)
IS_WORD = ~np.isin(_BYTE, [9, 10, 11, 12, 13, 32])
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint64) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_TABLES: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES.get("up", ())) < n:
        size = max(n, 2 * CHUNK_BYTES)
        tables = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
        if size > 4 * CHUNK_BYTES:  # one very long text: not kept
            return tables
        _TABLES["up"], _TABLES["down"] = tables
    return _TABLES["up"], _TABLES["down"]


def text_chunks(batch: pa.RecordBatch, column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each piece holds about `max_bytes` of text, or one longer text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > max_bytes:
            yield batch.slice(start, i - start)
            total, start = 0, i
        total += size
    yield batch.slice(start)


class Words:
    """The words of some texts.

    `hashes` has one 64-bit hash per word, `starts` and `ends` their byte ranges in `data`,
    and text i owns the words `offsets[i]:offsets[i + 1]`. A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, bounds, data = texts.buffers()
        at = np.frombuffer(bounds, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[at[0] : at[-1]]
        self.text_bounds = at = at - at[0]
        size = len(self.data)
        inside = IS_WORD[self.data]
        edge = np.zeros(size + 1, dtype=bool)
        edge[at] = True
        before = np.concatenate([[False], inside[:-1]]) if size else inside
        after = np.concatenate([inside[1:], [False]]) if size else inside
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.offsets = np.searchsorted(self.starts, at)
        up, self._down = _power_tables(size + 1)
        self._sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(LOWER[self.data] * up[:size], out=self._sums[1:])
        self.hashes = self.parts(self.starts, self.ends)

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal bytes (A-Z as a-z) give equal hashes at any place."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + np.uint64(WORD))

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def bare(self) -> np.ndarray:
        """Hashes of the words without up to three ASCII marks at their end."""
        ends = self.ends.copy()
        for _ in range(3 if len(ends) else 0):
            last = self.data[ends - 1]
            part = ((last | 32) >= 97) & ((last | 32) <= 122) | (last >= 128) | ((last >= 48) & (last <= 57))
            ends = np.where(part | (ends - self.starts <= 1), ends, ends - 1)
        return self.parts(self.starts, ends)

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of k words, and their offsets by text, repeats included.

        A text of 1 to k - 1 words has one shingle, its whole sequence.
        """
        n = np.diff(self.offsets)
        counts = np.where(n >= k, n - k + 1, (n > 0).astype(n.dtype))
        offsets = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(offsets[-1], dtype=np.uint64)
        text = np.repeat(np.arange(len(n)), counts)
        first = self.offsets[:-1][text] + np.arange(len(out)) - offsets[:-1][text]
        full = (n >= k)[text]
        at = first[full]
        total = np.zeros(len(at), dtype=np.uint64)
        for j in range(k):
            total = total * np.uint64(BASE) + self.hashes[at + j]
        out[full] = mix(total)
        for i in np.flatnonzero((n > 0) & (n < k)):
            value = int(n[i])
            for h in self.hashes[self.offsets[i] : self.offsets[i + 1]].tolist():
                value = (value * BASE + h) & (2**64 - 1)
            out[offsets[i]] = mix(np.array([value], dtype=np.uint64))[0]
        return out, offsets
