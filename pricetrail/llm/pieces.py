"""SentencePiece ids with seeded merge dropout, and their exact decoding.

A merge-type (BPE) model joins neighbouring symbols, best score first. With dropout, some of
the merges are skipped at random, which gives other, equally valid segmentations (Provilkov et
al., "BPE-Dropout: Simple and Effective Subword Regularization", ACL 2020). What is skipped
depends on the seed, the document and the place of the word in it, so each occurrence of a word
varies by itself, and the same seed gives the same ids on any cluster. Workers remember the
outcome of a word by the merges skipped in it, which holds for all documents.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricetrail.llm.wordhash import BASE, mix, text_chunks
from pricetrail.workspace import python_workers_import_package

DROPOUT = 0.1
CACHE_WORDS = 600_000
SPACE = "▁"
#: Stands for a SPACE character of the text itself; as a lone surrogate it cannot be in a text.
MARK = "\ud800"
NORMAL, BYTE = 1, 6
#: More merges than a word can have.
NEVER = 2**40


def merges_between(dropout: float) -> np.ndarray:
    """How many merges are done before the next skipped one, for each value of 16 random bits."""
    if not 0 < dropout < 1:
        return np.full(2**16, NEVER if dropout <= 0 else 0)
    return (np.log((np.arange(2**16) + 0.5) / 2**16) / np.log1p(-dropout)).astype(np.int64)


class PieceCoder:
    """Encodes and decodes with the pieces of a merge-type model that has byte pieces.

    With `dropout` 0 the ids are those of the sentencepiece library, except that the mark
    U+2581 in a text is kept as itself instead of becoming a space.
    """

    def __init__(self, path: str, dropout: float = DROPOUT, seed: int = 0):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.seed, self.between = seed, merges_between(dropout)
        self.steps = self.between.tolist()
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.costs = {p.piece: -p.score for p in model.pieces if p.type == NORMAL}
        self.bytes = [0] * 256
        self.text = []
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.bytes[int(p.piece, 16) if p.piece.startswith("0x") else int(p.piece[1:-1], 16)] = i
                self.text.append(bytes([int(p.piece[1:-1], 16)]))
            else:
                self.text.append(p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"")
        #: By number of spaces: for a word, and for a word with its skipped merges, the number of merges tried and the ids.
        self.known: dict[int, dict[str | tuple, tuple[int, bytes]]] = {}

    def skips(self, draw: int) -> Iterator[int]:
        """The numbers of the merges to skip, in order, for 64 random bits."""
        at = -1
        while True:
            for shift in (0, 16, 32, 48):
                at += 1 + self.steps[draw >> shift & 0xFFFF]
                yield at
            draw = int(mix(np.array([draw], np.uint64) + np.uint64(BASE))[0])

    def segment(self, spaces: int, word: str, draw: int) -> tuple[list[int], int, tuple[int, ...]]:
        """Ids of a word behind some spaces, how many merges were tried, and which were skipped."""
        # A mark that the text itself holds must not pass for a space.
        symbols = [SPACE] * spaces + [c if c != SPACE else MARK for c in word]
        n, costs = len(symbols), self.costs
        skips, tried, skipped = self.skips(draw), 0, []
        skip = next(skips)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(costs[p], i, i + 1, p) for i in range(n - 1) if (p := symbols[i] + symbols[i + 1]) in costs]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            if symbols[left] is None or right >= n or symbols[right] is None or after[left] != right or symbols[left] + symbols[right] != piece:
                continue
            tried += 1
            if tried > skip:
                skipped.append(skip)
                skip = next(skips)
                continue
            symbols[left], symbols[right] = piece, None
            follow = after[left] = after[right]
            if follow < n:
                before[follow] = left
                if (p := piece + symbols[follow]) in costs:
                    heapq.heappush(agenda, (costs[p], left, follow, p))
            if (previous := before[left]) >= 0 and (p := symbols[previous] + piece) in costs:
                heapq.heappush(agenda, (costs[p], previous, left, p))
        out = []
        for symbol in symbols:
            if symbol in self.ids:
                out.append(self.ids[symbol])
            elif symbol is not None:
                out += [self.bytes[b] for b in (symbol if symbol != MARK else SPACE).encode()]
        return out, tried, tuple(skipped)

    def _words(self, words: list[str], spaces: int, draws: Iterator[tuple[int, int]]) -> bytes:
        known, out = self.known.setdefault(spaces, {}), []
        for word, (first, draw) in zip(words, draws, strict=False):
            whole = known.get(word)
            out.append(whole[1] if whole and first >= whole[0] else self._varied(known, spaces, word, draw))
        return b"".join(out)

    def _varied(self, known: dict, spaces: int, word: str, draw: int) -> bytes:
        """Ids of a word with the merges skipped that `draw` says."""
        key = (word,)
        for skip in self.skips(draw):
            found = known.get(key if len(key) > 1 else word)
            if found and skip >= found[0]:
                return found[1]
            if len(key) > 3:
                break
            key += (skip,)
        ids, tried, skipped = self.segment(spaces, word, draw)
        packed = np.array(ids, dtype="<i4").tobytes()
        if len(skipped) <= 3:
            known[(word, *skipped) if skipped else word] = tried, packed
        return packed

    def encode(self, text: str, document: int | None = 0) -> np.ndarray:
        """Ids of a whole text; an empty text has none."""
        if not text:
            return np.zeros(0, dtype="<i4")
        if sum(map(len, self.known.values())) > CACHE_WORDS:
            self.known = {}
        key = int.from_bytes(hashlib.blake2b(f"{self.seed}/{document}".encode(), digest_size=8).digest(), "little")
        places = np.arange(text.count(" ") + text.count("\n") + 3, dtype=np.uint64)
        random = mix(places * np.uint64(BASE) + np.uint64(key))
        draws = zip(self.between[random & np.uint64(0xFFFF)].tolist(), random.tolist(), strict=True)
        out = []
        # No piece holds a line feed, so lines are apart; the text begins with an extra space.
        for i, line in enumerate((" " + text).split("\n")):
            if i:
                out.append(np.int32(self.bytes[10]).tobytes())
            first, *rest = line.split(" ")
            out.append(self._words([first], 0, draws) if first else b"")
            if "" not in rest:
                out.append(self._words(rest, 1, draws))
                continue
            spaces = 0
            for word in rest:
                spaces += 1
                if word:
                    out.append(self._words([word], spaces, draws) if spaces < 8 else self._once(spaces, word, draws))
                    spaces = 0
            if spaces:
                out.append(self._once(spaces, "", draws))
        return np.frombuffer(b"".join(out), dtype="<i4")

    def _once(self, spaces: int, word: str, draws: Iterator[tuple[int, int]]) -> bytes:
        return np.array(self.segment(spaces, word, next(draws)[1])[0], dtype="<i4").tobytes()

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode()[1:]


_CODERS: dict[tuple, PieceCoder] = {}


def piece_coder(path: str, dropout: float, seed: int) -> PieceCoder:
    key = path, dropout, seed
    if key not in _CODERS:
        _CODERS[key] = PieceCoder(path, dropout, seed)
    return _CODERS[key]


def encode_pieces(docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_pieces, piece_ids, and exact.

    `exact` says that decoding the ids gave back the very text. A null text counts as empty
    and has no ids. Repeated rows give repeated results; other columns are ignored. Another
    `seed`, as for another pass of training, gives other segmentations.
    """
    python_workers_import_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model_file, dropout, seed)
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                ids = [coder.encode(t, d) for t, d in zip(texts, batch.column("doc_id").to_pylist(), strict=True)]
                sizes = np.array([len(x) for x in ids])
                cuts = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id"),
                        "n_pieces": pa.array(sizes, pa.int64()),
                        "piece_ids": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate(ids))),
                        "exact": pa.array([coder.decode(x) == t for x, t in zip(ids, texts, strict=True)]),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_pieces long, piece_ids array<int>, exact boolean")
