"""Token counts of a byte-level BPE tokenizer, by finite-state transducers compiled from its file.

Two deterministic machines stand in for the tokenizer. The first reads kinds of characters and
marks where a text is split into pieces. It has eight states, so whatever a run of characters
does to them is one of a few state maps; the maps of all characters are composed by a prefix
scan over chunks, many texts at a time. The second reads the bytes of a piece, and each of its
transitions tells how many tokens the byte adds or takes away. Its states are compiled when a
text first needs them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.wordhash import BASE, mix, text_chunks
from pricetrail.workspace import python_workers_import_package

TOKEN_LIMIT = 512
SLICE_BYTES = 1 << 20
CHUNK = 64
#: Compiled states kept before the machine starts anew, and remembered pieces (as a power of two).
MOST_STATES, KNOWN_PIECES = 400_000, 20

# States of the splitter: the last piece is closed, or ends in letters, digits, marks or spaces; it is one space
# that the next piece takes in; or it is a contraction that lacks one or two letters.
CLOSED, LETTERS, DIGITS, MARKS, SPACES, LEAD, ONE_MORE, TWO_MORE = range(8)
# Kinds of characters. An apostrophe is a SHORT or LONG one before a contraction of one or two letters. White space
# is INNER before more of it or the end, else SPACE or BREAK. Those of special tokens are KEPT together.
LETTER, DIGIT, MARK, INNER, SPACE, BREAK, SHORT, LONG, KEPT = range(9)
KINDS, UNKNOWN = 9, 255
OPENS = [LETTERS, DIGITS, MARKS, SPACES, LEAD, CLOSED, ONE_MORE, TWO_MORE]
CONTRACTIONS = {"s": "", "t": "", "m": "", "d": "", "r": "e", "v": "e", "l": "l"}


def _step(state: int, kind: int) -> tuple[int, bool]:
    """State after a character, and whether a piece starts at it."""
    if kind == KEPT:
        return state, False
    if kind == LETTER and state in (ONE_MORE, TWO_MORE):
        return (CLOSED if state == ONE_MORE else ONE_MORE), False
    if kind in (SHORT, LONG) and state in (MARKS, LEAD):
        return MARKS, False
    if kind in (LETTER, DIGIT, MARK, INNER) and state == OPENS[kind]:
        return state, False
    if kind in (LETTER, DIGIT, MARK) and state == LEAD:
        return OPENS[kind], False
    return OPENS[kind], True


class Splitter:
    """The state maps of all runs of characters, numbered, and how they compose.

    An input is a kind of character, plus KINDS where a text starts.
    """

    def __init__(self) -> None:
        states, inputs = range(8), range(2 * KINDS)
        single = [tuple(_step(q if i < KINDS else CLOSED, i % KINDS)[0] for q in states) for i in inputs]
        maps = list(dict.fromkeys([tuple(states), *single]))
        for one in maps:  # grows while new compositions turn up
            maps += [m for m in dict.fromkeys(tuple(s[q] for q in one) for s in single) if m not in maps]
        number = {m: i for i, m in enumerate(maps)}
        self.size = len(maps)
        self.of_input = np.array([number[m] for m in single], dtype=np.intp)
        self.compose = np.array([number[tuple(b[q] for q in a)] for a in maps for b in maps], dtype=np.intp)
        self.maps = np.array(maps, dtype=np.uint8)
        self.starts = np.array([[i >= KINDS or _step(q, i)[1] for i in inputs] for q in states])

    def prefixes(self, maps: np.ndarray) -> np.ndarray:
        """The composition of all maps up to each place."""
        if len(maps) <= 1:
            return maps
        chunks = np.zeros(-(-len(maps) // CHUNK) * CHUNK, dtype=np.intp)
        chunks[: len(maps)] = maps
        chunks = np.ascontiguousarray(chunks.reshape(-1, CHUNK).T)
        for k in range(1, CHUNK):
            chunks[k] = self.compose[chunks[k - 1] * self.size + chunks[k]]
        if chunks.shape[1] > 1:
            before = self.prefixes(chunks[-1])[:-1]
            chunks[:, 1:] = self.compose[before * self.size + chunks[:, 1:]]
        return chunks.T.ravel()[: len(maps)]

    def piece_starts(self, inputs: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """Flags of the characters that start a piece, and the state after the last one."""
        after = self.maps[self.prefixes(self.of_input[inputs]), state]
        before = np.concatenate([[state], after[:-1]])
        return self.starts[before, inputs], int(after[-1])


class PieceCounter:
    """Tokens of a piece, by a transducer over its bytes.

    A piece read so far is described by its ends that can still grow into a token. For each the
    state holds the token before it and how many tokens the text has up to there, counted from
    the present number. The last token after one more byte is the only one that fits the token
    before it: the two do not merge into each other when the merges are applied in order.
    """

    def __init__(self, tokenizer: dict):
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as their own character
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        model = tokenizer["model"]
        spelled = {token: bytes(byte_of[c] for c in token) for token in model["vocab"]}
        self._ranks: dict[tuple[bytes, bytes], int] = {}
        self._parts: dict[bytes, tuple[bytes, bytes, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (spelled[t] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            if left + right in self._parts:
                raise ValueError("two merges make the same token")
            self._ranks[left, right] = rank
            self._parts[left + right] = left, right, rank
        self._tokens = {bytes([b]) for b in byte_of.values()} | set(self._parts)
        self._beginnings = {token[:n] for token in self._tokens for n in range(1, len(token))}
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        self._clear()

    def _clear(self) -> None:
        self._states: dict[tuple, int] = {}
        self._described: list[tuple] = []
        self._steps: dict[int, tuple[int, int]] = {}
        self.start = self.state_of(((b"", None, 0),))

    def state_of(self, description: tuple) -> int:
        state = self._states.setdefault(description, len(self._described))
        if state == len(self._described):
            self._described.append(description)
        return state

    def read(self, data: bytes, description: tuple | None = None) -> tuple[int, tuple]:
        """Tokens that the bytes add, and the description to go on from."""
        state, total = self.start if description is None else self.state_of(description), 0
        for byte in data:
            known = self._steps.get(state << 8 | byte)
            if known is None:
                if len(self._described) > MOST_STATES:
                    description = self._described[state]
                    self._clear()
                    state = self.state_of(description)
                known = self._steps[state << 8 | byte] = self._compile(state, byte)
            state, added = known
            total += added
        return total, self._described[state]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        grown = [(end + bytes([byte]), before, count) for end, before, count in self._described[state]]
        last, count = next(
            (end, count + 1)
            for end, before, count in grown
            if end in self._tokens and (before is None or self._stay_apart(before, end))
        )
        rest = [(end, before, n - count) for end, before, n in grown if end in self._beginnings]
        return self.state_of((*rest, (b"", last, 0))), count

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether two neighbouring tokens come out of the merges as they are."""
        if (left, right) not in self._fits:
            if len(self._fits) > 4 * MOST_STATES:
                self._fits.clear()
            self._fits[left, right] = self._no_merge_between(left, right)
        return self._fits[left, right]

    def _no_merge_between(self, left: bytes, right: bytes) -> bool:
        never = len(self._ranks)
        # The tokens that stood at the seam while both sides were built, latest first, and when each was merged away.
        at_left, at_right = [(left, never)], [(right, never)]
        while at_left[-1][0] in self._parts:
            _, inner, rank = self._parts[at_left[-1][0]]
            at_left.append((inner, rank))
        while at_right[-1][0] in self._parts:
            inner, _, rank = self._parts[at_right[-1][0]]
            at_right.append((inner, rank))
        while at_left and at_right:
            (a, a_until), (b, b_until) = at_left[-1], at_right[-1]
            rank = self._ranks.get((a, b), never)
            if rank < a_until and rank <= b_until:  # of equal merges the leftmost comes first
                return False
            (at_left if a_until <= b_until else at_right).pop()
        return True


class TokenCounter:
    """Counts the tokens of many texts; remembers the counts of pieces seen lately."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, split = content["model"], content["pre_tokenizer"] or {}
        added = content.get("added_tokens") or []
        byte_level = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        plain_model = model["type"] == "BPE" and not any(
            model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        )
        plain_added = not any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added)
        if not (byte_level and plain_model and plain_added) or content["normalizer"]:
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        self.specials = [t["content"].encode() for t in added]
        self._split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.splitter, self.pieces = Splitter(), PieceCounter(content)
        self._kinds = np.full(0x110000, UNKNOWN, dtype=np.uint8)
        self._powers = np.cumprod(np.full(SLICE_BYTES + 1, BASE, dtype=np.uint64))
        self._known = np.zeros(1 << KNOWN_PIECES, dtype=np.uint64)
        self._counts = np.zeros(1 << KNOWN_PIECES, dtype=np.int64)

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        """LETTER, DIGIT, MARK or INNER (any white space), as the tokenizer itself takes a character."""
        kinds = self._kinds[points]
        if (kinds == UNKNOWN).any():
            for point in np.unique(points[kinds == UNKNOWN]).tolist():
                joins = [len(self._split(like + chr(point))) == 1 for like in "a1!"]
                self._kinds[point] = joins.index(True) if any(joins) else INNER
            kinds = self._kinds[points]
        return kinds

    def _inputs(self, points: np.ndarray, fresh: np.ndarray, kept: np.ndarray) -> np.ndarray:
        """Inputs of the splitter for all characters but the last two, which are only looked at.

        `fresh` marks the first characters of texts, `kept` those of special tokens.
        """
        kinds = self._kinds_of(points)
        joined = ~fresh[1:]
        white = kinds == INNER
        ends_white = white[:-1] & joined & ~white[1:]
        kinds[:-1][ends_white] = np.where(points[:-1][ends_white] == ord(" "), SPACE, BREAK)
        for at in np.flatnonzero(points[:-2] == ord("'")).tolist():
            second = CONTRACTIONS.get(chr(points[at + 1])) if joined[at] else None
            if second == "":
                kinds[at] = SHORT
            elif second and joined[at + 1] and points[at + 2] == ord(second):
                kinds[at] = LONG
        kinds[kept] = np.where(fresh[kept], MARK, KEPT)
        return (kinds + np.uint8(KINDS) * fresh)[:-2]

    def _special_places(self, data: bytes, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Byte ranges of special tokens, leftmost first and the longest of those that start together."""
        places, at = [], 0
        while self.specials:
            found = [(data.find(s, at), -len(s)) for s in self.specials]
            start, size = min((f for f in found if f[0] >= 0), default=(-1, 0))
            if start < 0:
                break
            at = start - size
            if np.searchsorted(bounds, start, "right") == np.searchsorted(bounds, at, "left"):
                places.append((start, at))
            else:  # not within one text
                at = start + 1
        return places

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text; null texts have none.

        The texts are read as one stream in slices of bounded size. A piece that a slice leaves
        open is gone on with in the next one.
        """
        values = [(t or "").encode() for t in texts.to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int64)
        data = b"".join(values)
        del values
        totals = np.zeros(len(texts), dtype=np.int64)
        specials = self._special_places(data, bounds)
        edges = np.unique(np.concatenate([bounds, np.array(specials, dtype=np.int64).ravel()]))
        inside = np.array(specials, dtype=np.int64).ravel()
        special_starts = {start for start, _ in specials}
        state, going_on, text, at = CLOSED, None, 0, 0
        while at < len(data):
            stop = _character_start(data, min(at + SLICE_BYTES, len(data)))
            ahead = stop
            for _ in range(2):
                ahead = _character_start(data, min(ahead + 4, len(data))) if ahead < len(data) else ahead
            points = np.frombuffer(data[at:ahead].decode().encode("utf-32-le"), dtype=np.uint32)
            sizes = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
            places = at + np.cumsum(sizes) - sizes
            here = int(np.searchsorted(places, stop))
            points = np.append(points[: here + 2], np.zeros(max(0, here + 2 - len(points)), dtype=np.uint32))
            places = np.append(places[: here + 2], np.full(len(points) - len(places[: here + 2]), len(data)))
            fresh = np.isin(places, edges)
            kept = np.searchsorted(inside, places, "right") % 2 == 1
            starts, state = self.splitter.piece_starts(self._inputs(points, fresh, kept), state)
            starts = places[:-2][starts]
            first = int(starts[0]) if len(starts) else stop
            if going_on is not None and first > at:
                added, going_on = self.pieces.read(data[at:first], going_on)
                totals[text] += added
            if len(starts):
                owners = np.searchsorted(bounds, starts, "right") - 1
                if len(starts) > 1:
                    counts = self._piece_counts(data, starts, special_starts)
                    totals += np.bincount(owners[:-1], counts, len(totals)).astype(np.int64)
                text, last = int(owners[-1]), int(starts[-1])
                if last in special_starts:
                    added, going_on = 1, None
                else:
                    added, going_on = self.pieces.read(data[last:stop])
                totals[text] += added
            at = stop
        return totals

    def _piece_counts(self, data: bytes, starts: np.ndarray, specials: set[int]) -> np.ndarray:
        """Tokens of the pieces between neighbouring starts."""
        raw = np.frombuffer(data, dtype=np.uint8, offset=int(starts[0]), count=int(starts[-1] - starts[0]))
        sizes = np.diff(starts)
        offsets = starts[:-1] - starts[0]
        place = np.arange(len(raw)) - np.repeat(offsets, sizes)
        hashes = mix(np.add.reduceat((raw.astype(np.uint64) + np.uint64(1)) * self._powers[place], offsets))
        slots = (hashes & np.uint64((1 << KNOWN_PIECES) - 1)).astype(np.intp)
        counts = self._counts[slots]
        missing = np.flatnonzero(self._known[slots] != hashes)
        if len(missing):
            distinct, which, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            found = np.empty(len(distinct), dtype=np.int64)
            for i, piece in enumerate(missing[which].tolist()):
                start = int(starts[piece])
                found[i] = 1 if start in specials else self.pieces.read(data[start : int(starts[piece + 1])])[0]
            counts[missing] = found[back]
            slots = slots[missing[which]]
            self._known[slots], self._counts[slots] = distinct, found
        return counts


def _character_start(data: bytes, at: int) -> int:
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The compiled tokenizer of this Python process."""
    return TokenCounter(path)


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than 512 tokens.

    `tokenizer` is the path of a plain byte-level BPE file (tokenizer.json), present on every
    executor. Counts equal those of the tokenizers library without added special tokens; the
    string of a special token within a text is one token. Null texts count as empty, with 0
    bytes and tokens; rows keep their doc_id, null and repeated ones too; other columns are
    ignored. Texts of any length are read in slices of 1 MB.
    """
    python_workers_import_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in batches:
            for part in text_chunks(batch, "text", SLICE_BYTES):
                counts = pa.array(counter.count(part.column("text")))
                ids, sizes = part.column("doc_id"), part.column("n_bytes")
                yield pa.record_batch([ids, sizes, counts], names=["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
