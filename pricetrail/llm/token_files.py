"""Token ids of a corpus in bit-packed binary files.

Each id takes the fewest bits that hold the vocabulary. A file holds, in this order:

    packed ids      blocks of BLOCK ids, least significant bit first, each block from a new byte
    block offsets   one little-endian unsigned 64-bit byte offset per block
    document ids    one signed 64-bit integer per document (the smallest one stands for null)
    document ends   one unsigned 64-bit integer per document: ids up to its end
    trailer         TRAILER: bits, ids, documents, blocks, magic

Any range of ids is read by unpacking only the blocks it touches.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.wordhash import text_chunks
from pricetrail.workspace import python_workers_import_package, run_folder

BLOCK = 1 << 16
TRAILER = struct.Struct("<QQQQ8s")
MAGIC = b"IDBITS01"
NULL_ID = -(2**63)
FILE_BYTES, LEAST_BYTES = 256 << 20, 8 << 20
CACHE_WORDS = 1_000_000
LINE_WORDS = 64
PUNCTUATION = ".,;:!?%$&*#|"
READ_IDS = 1 << 20


def pack(ids: np.ndarray, bits: int) -> bytes:
    parts = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return parts[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(parts, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits % 8 == 0:
        parts = np.zeros((count, 4), dtype=np.uint8)
        parts[:, : bits // 8] = np.frombuffer(data, np.uint8).reshape(count, bits // 8)
        return parts.view("<u4").ravel()
    flags = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    whole = np.zeros((count, 32), dtype=np.uint8)
    whole[:, :bits] = flags
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


class TokenWriter:
    """Writes one file; documents arrive in order, and memory holds one block and the index."""

    def __init__(self, out, bits: int):
        self.out, self.bits, self.at, self.n_ids = out, bits, 0, 0
        self.waiting, self.n_waiting = [], 0
        self.blocks, self.doc_ids, self.ends = [], [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        self.doc_ids.append(NULL_ID if doc_id is None else doc_id)
        self.ends.append(self.n_ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            ready = np.concatenate(self.waiting)
            cut = len(ready) // BLOCK * BLOCK
            for start in range(0, cut, BLOCK):
                self._block(ready[start : start + BLOCK])
            self.waiting, self.n_waiting = [ready[cut:]], len(ready) - cut

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.blocks.append(self.at)
        self.at += len(data)
        self.out.write(data)

    def finish(self) -> None:
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        for values, kind in ((self.blocks, "<u8"), (self.doc_ids, "<i8"), (self.ends, "<u8")):
            self.out.write(np.array(values, dtype=kind).tobytes())
        self.out.write(TRAILER.pack(self.bits, self.n_ids, len(self.doc_ids), len(self.blocks), MAGIC))


class TokenFile:
    """Random access to one file; `source` is a seekable binary file."""

    def __init__(self, source):
        self.source = source
        source.seek(0, 2)
        size = source.tell()
        source.seek(size - TRAILER.size)
        self.bits, self.n_ids, docs, blocks, magic = TRAILER.unpack(source.read(TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.index_at = size - TRAILER.size - 8 * (2 * docs + blocks)
        source.seek(self.index_at)
        self.blocks = np.frombuffer(source.read(8 * blocks), "<u8")
        self.doc_ids = np.frombuffer(source.read(8 * docs), "<i8")
        self.ends = np.frombuffer(source.read(8 * docs), "<u8").astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids start to stop - 1 of the file."""
        if stop <= start:
            return np.zeros(0, dtype="<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK
        edges = [*self.blocks[first : last + 1].tolist(), int(self.blocks[last + 1]) if last + 1 < len(self.blocks) else self.index_at]
        self.source.seek(edges[0])
        data = self.source.read(edges[-1] - edges[0])
        parts = [
            unpack(data[edges[k] - edges[0] : edges[k + 1] - edges[0]], self.bits, min(BLOCK, self.n_ids - (first + k) * BLOCK))
            for k in range(last - first + 1)
        ]
        return np.concatenate(parts)[start - first * BLOCK : stop - first * BLOCK]


class WordEncoder:
    """Encodes whole texts word by word, remembering the ids of words it has seen.

    Valid for tokenizers that split off white space and separate letters from punctuation
    before merging, and that mark the last token of each such piece with `</w>`.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.pieces = Tokenizer.from_file(path), {"": b""}, {"": b""}
        size = self.tokenizer.get_vocab_size()
        self.bits = max(1, (size - 1).bit_length())
        self.last = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        words = set().union(*split)
        if len(self.known) > CACHE_WORDS:
            self.known, self.pieces = {"": b""}, {"": b""}
        self._learn(words.difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), dtype="<u4") for w in split]

    def _learn(self, words: set[str]) -> None:
        cut, letters, others = {}, set(), set()
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if stem.isascii():
                plain = stem.isalpha()
            else:
                plain = stem.isalpha() and stem.lower().isalpha()
            if plain:
                tail = word[len(stem) :]
                stem = stem.lower() if stem.isascii() else stem
                letters.add(stem)
                others.add(tail)
                cut[word] = stem, tail
            else:
                others.add(word)
                cut[word] = word, ""
        self._encode_letters(list(letters.difference(self.pieces)))
        self._encode_each(list(others.difference(self.pieces)))
        for word, (stem, tail) in cut.items():
            self.known[word] = self.pieces[stem] + self.pieces[tail]

    def _encode_letters(self, words: list[str]) -> None:
        """Many words per call; each is one piece, so its ids end with a marked token."""
        lines = [words[i : i + LINE_WORDS] for i in range(0, len(words), LINE_WORDS)]
        encoded = self.tokenizer.encode_batch_fast([" ".join(line) for line in lines], add_special_tokens=False)
        for line, result in zip(lines, encoded, strict=True):
            ids = np.array(result.ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
            if len(ends) != len(line):
                self._encode_each(line)
                continue
            data = ids.tobytes()
            self.pieces.update(zip(line, map(data.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))

    def _encode_each(self, words: list[str]) -> None:
        for word, encoded in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            self.pieces[word] = np.array(encoded.ids, dtype="<u4").tobytes()


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> list[tuple[str, int]]:
    """Writes all texts of `docs` (doc_id, text) in doc_id order; returns (file, ids) in order.

    `end_id` follows every document. A null text is an empty one; rows with equal doc_id
    follow each other, ordered by text hash; null doc_ids come first. `folder` is a URI that
    every executor can write to. A repeated task rewrites its own file with equal contents.
    """
    python_workers_import_package(docs.sparkSession)
    source = docs.select("doc_id", "text")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(1, -(-size // FILE_BYTES), min(-(-size // LEAST_BYTES), 4 * docs.sparkSession.sparkContext.defaultParallelism))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, first = word_encoder(tokenizer_file), None, None
        store, root = arrow_fs.FileSystem.from_uri(folder)
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                doc_ids = batch.column("doc_id").to_pylist()
                if writer is None:
                    store.create_dir(root, recursive=True)
                    first, draft = doc_ids[0], f"{root}/.{uuid.uuid4().hex}"
                    out = store.open_output_stream(draft)
                    writer = TokenWriter(out, encoder.bits)
                for doc_id, ids in zip(doc_ids, encoder.encode(batch.column("text").to_pylist()), strict=True):
                    writer.add(doc_id, np.append(ids, np.uint32(end_id)))
        if writer:
            writer.finish()
            out.close()
            name = f"{task_number():06d}.ids"
            store.move(draft, f"{root}/{name}")
            yield pa.record_batch({"part": [task_number()], "file": [name], "n_ids": [writer.n_ids]})

    order = F.xxhash64("text")
    placed = source.repartitionByRange(files, "doc_id", order).sortWithinPartitions("doc_id", order)
    written = placed.select("doc_id", "text").mapInArrow(run, "part long, file string, n_ids long").collect()
    return [(r.file, r.n_ids) for r in sorted(written)]


def task_number() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def read_tokens(docs_session, folder: str, files: list[tuple[str, int]]) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it; `ids_crc32` is the checksum of its
    ids as little-endian unsigned 32-bit integers.
    """
    starts = np.concatenate([[0], np.cumsum([n for _, n in files], dtype=np.int64)]).tolist()
    rows = [(name, start) for (name, _), start in zip(files, starts, strict=False)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = arrow_fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(batch.column(c).to_pylist() for c in ("file", "start")), strict=True):
                with store.open_input_file(f"{root}/{name}") as source:
                    yield from _documents(TokenFile(source), start)

    table = docs_session.createDataFrame(rows, "file string, start long")
    return table.repartition(max(1, len(rows))).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
    begins = np.concatenate([[0], file.ends[:-1]])
    at = 0
    while at < len(begins):
        stop = max(at + 1, int(np.searchsorted(file.ends, begins[at] + READ_IDS, side="right")))
        ids = file.ids(int(begins[at]), int(file.ends[stop - 1]))
        cuts = zip((begins[at:stop] - begins[at]).tolist(), (file.ends[at:stop] - begins[at]).tolist(), strict=True)
        yield pa.record_batch(
            {
                "doc_id": pa.array(file.doc_ids[at:stop], mask=file.doc_ids[at:stop] == NULL_ID),
                "start": begins[at:stop] + start,
                "n_tokens": file.ends[at:stop] - begins[at:stop],
                "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in cuts], pa.int64()),
            }
        )
        at = stop


def store_tokens(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Writes the corpus below the shared folder and returns what the files hold (see read_tokens)."""
    folder = run_folder(docs.sparkSession, "token-files")
    return read_tokens(docs.sparkSession, folder, write_tokens(docs, tokenizer_file, folder, end_id))
