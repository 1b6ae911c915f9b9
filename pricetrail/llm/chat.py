"""Chat turns formatted by a template, with a loss flag on every piece of text.

A finite-state machine over roles checks the order of turns. The template says how a turn
is opened and closed and which roles are trained on. Control strings inside a turn's own
text are escaped, so the formatted text can always be taken apart again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.workspace import python_workers_import_package, run_folder


@dataclass(frozen=True)
class Template:
    """`follows` maps a role, or "" at the start, to the roles that may come next."""

    open_turn: str = "<|turn|>"
    open_text: str = "<|says|>"
    close_turn: str = "<|done|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )

    def _control(self) -> re.Pattern:
        strings = (self.open_turn, self.open_text, self.close_turn, *self.reserved)
        return re.compile(r"\\|" + "|".join(re.escape(s) for s in strings))

    def escape(self, text: str) -> str:
        """Doubles backslashes and puts one behind the first character of a control string."""
        # An escaped string may leave the rest of an overlapping one whole, hence the look-ahead.
        control = self._control()
        out, at = [], 0
        while match := control.search(text, at):
            first = match.start() + 1
            out += [text[at:first], "\\"]
            at = first
        return "".join(out) + text[at:]

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[dict]:
        pieces = ((self.open_turn + self.escape(role) + self.open_text, False), (self.escape(text), role in self.trained))
        return [{"text": t, "loss": loss} for t, loss in (*pieces, (self.close_turn, False))]

    def parse(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        role, _, text = formatted.removeprefix(self.open_turn).partition(self.open_text)
        return self.unescape(role), self.unescape(text.removesuffix(self.close_turn))


def format_chats(turns: DataFrame, template: Template) -> DataFrame:
    """Per row of `turns` (conv_id, turn, role, text): conv_id, position, segments, in_order.

    Rows of a conversation are taken by turn, then role and text. Null roles and texts are
    empty; null conv_ids form one conversation, and null turns come first. `in_order` is false
    where the role may not follow the one before it. Rows stream through sorted partitions,
    so a conversation of any length needs no more memory than a batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, role, position = None, "", -1
        for batch in batches:
            out = {"conv_id": [], "position": [], "segments": [], "in_order": []}
            for row in batch.to_pylist():
                if position < 0 or row["conv_id"] != conv:
                    conv, role, position = row["conv_id"], "", -1
                position += 1
                before, role = role, row["role"] or ""
                out["conv_id"].append(conv)
                out["position"].append(position)
                out["segments"].append(template.segments(role, row["text"] or ""))
                out["in_order"].append(role in template.follows.get(before, ()))
            yield pa.RecordBatch.from_pydict(out, schema=SEGMENTS)

    python_workers_import_package(turns.sparkSession)
    rows = turns.select("conv_id", "turn", "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(run, "conv_id long, position long, segments array<struct<text string, loss boolean>>, in_order boolean")


SEGMENTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "position": pa.int64(),
        "segments": pa.list_(pa.struct({"text": pa.string(), "loss": pa.bool_()})),
        "in_order": pa.bool_(),
    }
)


def chat_digests(formatted: DataFrame, template: Template) -> DataFrame:
    """What the formatted conversations say, one row each.

    conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn), loss_chars
    and loss_sha256 (of all unescaped text under the loss flag), formatted_chars, in_order.
    """

    def row(conv, n, turns, chars, loss, length, good) -> dict:
        return dict(zip(DIGESTS.names, (conv, n, turns.hexdigest(), chars, loss.hexdigest(), length, good), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done = []
            for turn in batch.to_pylist():
                if state is None or turn["position"] == 0:
                    if state:
                        done.append(row(*state))
                    state = [turn["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                text = "".join(s["text"] for s in turn["segments"])
                trained = template.unescape("".join(s["text"] for s in turn["segments"] if s["loss"]))
                state[1] += 1
                state[2].update("{}\n{}\n".format(*template.parse(text)).encode())
                state[3] += len(trained)
                state[4].update(trained.encode())
                state[5] += len(text)
                state[6] &= turn["in_order"]
            yield pa.RecordBatch.from_pylist(done, schema=DIGESTS)
        if state:
            yield pa.RecordBatch.from_pylist([row(*state)], schema=DIGESTS)

    rows = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return rows.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean",
    )


DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "in_order": pa.bool_(),
    }
)


def store_chats(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Writes the formatted turns below the shared folder and returns digests read back from there."""
    template, spark = template or Template(), turns.sparkSession
    folder = run_folder(spark, "chats")
    format_chats(turns, template).withColumn("n_chars", F.expr("aggregate(segments, 0L, (n, s) -> n + char_length(s.text))")).write.parquet(folder)
    return chat_digests(spark.read.parquet(folder).drop("n_chars"), template)
