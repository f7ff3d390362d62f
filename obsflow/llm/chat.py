r"""Chat formatting that is checked by reading every rendered turn back.

A turn is written as ``<turn "role">``, a line break, its text, a line break and ``</turn>`` with
another line break; a null role is written ``null``.  The two control strings ``<turn `` and
``</turn>`` may also occur in texts.  The parser drops one backslash before a control string, or
before backslashes that lead up to one.  A text that is not read back as it was is escaped, by one
such backslash each, until it is; all others are written as they are.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPED = re.compile(r"\\(\\*(?:<turn |</turn>))")
CONTROL = re.compile(r"(\\*(?:<turn |</turn>))")
HEAD = re.compile(r'<turn (null|"(?:[^"\\]|\\.)*")>\n')
UNESCAPED = re.compile(r"(?<!\\)(?:<turn |</turn>)")
END = "\n</turn>\n"


class NotATurn(ValueError):
    """The text does not follow the grammar."""


def parse(text: str, at: int = 0) -> Iterator[tuple[str | None, str, int, int]]:
    """(role, text, first and last place of the rendered text) of each turn in ``text``."""
    while at < len(text):
        head = HEAD.match(text, at)
        close = UNESCAPED.search(text, head.end()) if head else None
        if close is None or close.start() == head.end() or not text.startswith(END, close.start() - 1):
            raise NotATurn(text[at:at + 80])
        start, end = head.end(), close.start() - 1
        yield json.loads(head[1]), ESCAPED.sub(r"\1", text[start:end]), start, end
        at = end + len(END)


def render(role: str | None, text: str) -> str:
    """The turn in the template, escaped as far as it takes to be read back unchanged."""
    body = text
    for _ in range(3):
        turn = f"<turn {json.dumps(role)}>\n{body}\n</turn>\n"
        try:
            if [(r, t) for r, t, _, _ in parse(turn)] == [(role, text)]:
                return turn
        except NotATurn:
            pass
        body = CONTROL.sub(r"\\\1", body)
    raise NotATurn(text[:80])


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """conv_id, turn and ``formatted`` of every row; a conversation is its turns' texts joined in order.

    Null texts are empty.  Rendering needs no other row, so nothing is shuffled.
    """
    def format_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [render(r, t or "") for r, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(out, pa.string())], schema.names)

    chosen = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                          F.col(text).alias("text"))
    schema = chosen.select("conv_id", "turn", F.col("text").alias("formatted")).schema
    return chosen.mapInArrow(format_batch, schema)


class _Digest:
    """Running digests of one conversation, so that no conversation is ever held as a whole."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, trained: str) -> None:
        self.chars += len(formatted)
        for role, text, _, _ in parse(formatted):
            self.turns += 1
            self.all.update(f"{role or ''}\n{text}\n".encode())
            if role == trained:
                self.loss_chars += len(text)
                self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def digest_conversations(formatted: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Read formatted turns back; one row per conversation with its turns and what lies under the loss.

    Rows of a conversation are read in order of turn, then text, and pass by one at a time, so a very
    long conversation takes time but no memory.  Rows without an id are one conversation.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.record_batch([pa.array([x], t) for x, t in zip((last, *state.row()), types)], names)

        types, last, state = None, None, None
        for batch in batches:
            types = types or [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or key != last:
                    if state is not None:
                        yield row()
                    last, state = key, _Digest()
                state.add(text, trained_role)
        if state is not None:
            yield row()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    key = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").select("conv_id", "formatted")
            .mapInArrow(digest, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                "formatted_chars long"))
