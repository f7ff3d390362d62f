r"""SentencePiece encoding and decoding by shortest paths through a weighted transducer.

``Transducer`` compiles a model file: the normaliser (spaces become ``▁``, one in front of the text),
the pieces as a letter tree, and the byte fallback for characters without a piece.  Composed with an
input it is a lattice of pieces between character positions, and the encoding is the path of least
weight in the tropical semiring (weights add along a path, the minimum is taken over paths).

In unigram models a piece weighs its negative score.  Byte-pair models choose by the order of merges
instead: there a step from one piece to the next costs nothing if merging the two pieces' characters
gives these two pieces again, and infinitely much otherwise.  A path is the model's own encoding
exactly if all its steps are free.  Every prefix has just one such path, so the first free path found
to the end is the shortest, and one last piece per position is enough to find it.
"""

from __future__ import annotations

import math
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from obsflow.llm.words import text_slices, tidy

SPACE = "▁"
NORMAL, BYTE, UNUSED = 1, 6, 5
UNIGRAM, BPE = 1, 2
#: Segments whose encoding a worker remembers before it starts anew, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 500_000, 64
#: Weight of a byte sequence in unigram models, beyond that of any piece.
FALLBACK_WEIGHT = 1e4


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of the fields of a serialised protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value
    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield number, message[at:at + size]
        at += size


class Transducer:
    """A compiled SentencePiece model; ``model`` is the content of its file.

    Models with a character map in their normaliser or with user-defined pieces are refused.
    """

    def __init__(self, model: bytes):
        top = list(_fields(model))
        self.strings: list[str] = []
        self.output: list[bytes] = []
        self.weight: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        for number, value in top:
            if number != 1:
                continue
            piece = dict(_fields(value))
            text, kind, score = piece[1].decode(), piece.get(3, NORMAL), struct.unpack("<f", piece.get(2, bytes(4)))[0]
            out = b""
            if kind == BYTE:
                self.byte_ids[int(text[1:-1], 16)] = len(self.strings)
                out = bytes([int(text[1:-1], 16)])
            elif kind == NORMAL:
                self.ids[text], self.weight[text] = len(self.strings), -score
                out = text.replace(SPACE, " ").encode()
            elif kind == 4:
                raise ValueError("user-defined pieces are not supported")
            self.strings.append(text)
            self.output.append(out)
        trainer = dict(_fields(next((v for n, v in top if n == 2), b"")))
        normaliser = dict(_fields(next((v for n, v in top if n == 3), b"")))
        if normaliser.get(2) or normaliser.get(4, 1) or len(self.byte_ids) != 256:
            raise ValueError("only models with the identity normaliser and byte fallback are supported")
        self.prefix = SPACE if normaliser.get(3, 1) else ""
        self.merges = trainer.get(3, UNIGRAM) == BPE
        self.tree: dict = {}
        for text in self.ids:
            node = self.tree
            for c in text:
                node = node.setdefault(c, {})
            node[""] = text
        self.segments = self._segment_pattern()
        self.free: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def _segment_pattern(self) -> re.Pattern:
        """Segments that no piece reaches across, so that each can be encoded, and remembered, alone.

        Texts fall apart before spaces, and between letters and other characters.  Characters that
        some piece joins to the other kind (such as a raised two before a full stop) change sides.
        """
        if any(re.search(f"[^{SPACE}]{SPACE}", text) for text in self.ids):
            return re.compile("(?s).+")
        joined: set[str] = set()
        while True:
            listed = re.escape("".join(sorted(joined)))
            letter, other = f"[^\\W\\d_{listed}]", f"(?:[^\\w{SPACE}]|[\\d_{listed}])"
            mixed = re.compile(f"(?<={other})({letter})|({letter})(?={other})")
            found = {c for text in self.ids for pair in mixed.findall(text) for c in pair if c}
            if not found:
                return re.compile(f"{SPACE}+(?:{letter}+|{other}+)?|{letter}+|{other}+")
            joined |= found

    def _merged(self, text: str) -> list[str]:
        """Characters of a short text merged in the order of the model's scores, leftmost first."""
        parts = list(text)
        while True:
            options = [(self.weight.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            weight, i = min(options, default=(math.inf, 0))
            if weight == math.inf:
                return parts
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _is_free(self, before: str, piece: str) -> bool:
        if len(self.free) > REMEMBERED:
            self.free.clear()
        free = self.free[before, piece] = self._merged(before + piece) == ([before, piece] if before else [piece])
        return free

    def _arcs(self, text: str, start: int) -> list[str]:
        """What leads on from a position: its pieces by length, or a character without a piece."""
        node, end, size, arcs = self.tree, start, len(text), []
        while end < size:
            node = node.get(text[end])
            if node is None:
                break
            end += 1
            if "" in node:
                arcs.append(node[""])
        return arcs if text[start] in self.ids else [text[start], *arcs]

    def shortest_path(self, text: str) -> list[str]:
        """Pieces, and characters without a piece, along the path of least weight through ``text``."""
        last = self._free_path(text) if self.merges else self._lightest_path(text)
        path, at = [], len(text)
        while at:
            path.append(last[at])
            at -= len(last[at])
        return path[::-1]

    def _free_path(self, text: str) -> dict[int, str]:
        """Last pieces at the positions reached by free steps, longest pieces first, up to the end.

        Only one free path leads to any position, so none is visited twice.
        """
        last, size, free = {0: ""}, len(text), self.free
        open_steps = [(0, "", piece) for piece in self._arcs(text, 0)]
        while size not in last:
            start, before, piece = open_steps.pop()
            known = free.get((before, piece))
            if known or known is None and self._is_free(before, piece):
                end = start + len(piece)
                last[end] = piece
                if end < size:
                    open_steps += [(end, piece, following) for following in self._arcs(text, end)]
        return last

    def _lightest_path(self, text: str) -> list[str]:
        """Last piece of the lightest path to every position."""
        cost = [0.0] + [math.inf] * len(text)
        last = [""] * (len(text) + 1)
        for start in range(len(text)):
            for piece in self._arcs(text, start) if cost[start] < math.inf else ():
                end, total = start + len(piece), cost[start] + self.weight.get(piece, FALLBACK_WEIGHT)
                if total < cost[end]:
                    cost[end], last[end] = total, piece
        return last

    def _segment_ids(self, segment: str) -> bytes:
        ids: list[int] = []
        for piece in self.shortest_path(segment):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        packed = array("i", ids).tobytes()
        if len(segment) <= REMEMBERED_CHARS:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known[segment] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        known, find = self.known.get, self._segment_ids
        return np.frombuffer(b"".join([known(s) or find(s) for s in self.segments.findall(
            self.prefix + text.replace(" ", SPACE))]), np.int32)

    def forget(self) -> None:
        """Drop what is remembered of the texts so far."""
        self.free.clear()
        self.known.clear()

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_COMPILED: dict[bytes, Transducer] = {}


def compiled(model: bytes) -> Transducer:
    """The transducer of ``model``; a worker keeps the latest one for later tasks."""
    if model not in _COMPILED:
        _COMPILED.clear()
        _COMPILED[model] = Transducer(model)
    return _COMPILED[model]


def _per_text(docs: DataFrame, source: str, into: str, kind, model: bytes, convert) -> DataFrame:
    """``docs`` with column ``into`` made from ``source`` by ``convert(transducer, array)``."""
    fields = [f for f in docs.schema.fields if f.name.lower() != into.lower()]
    schema = StructType([*fields, StructField(into, kind)])
    names = docs.columns
    kept = [names.index(f.name) for f in fields]
    at = names.index(source)

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        for batch in batches:
            for row, part in _parts(batch.column(at)):
                yield pa.record_batch([*(batch.column(k).slice(row, len(part)) for k in kept), convert(transducer, part)], schema.names)
        transducer.forget()

    return docs.mapInArrow(run, schema)


def _parts(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) pairs of about 4 MB."""
    if pa.types.is_list(column.type):
        rows = max(1, len(column) * (1 << 20) // max(len(column.values), 1))
        yield from ((k, column.slice(k, rows)) for k in range(0, len(column), rows))
    else:
        yield from ((row, column.slice(row, len(part))) for row, part in text_slices(column))


def encode(docs: DataFrame, model: bytes, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of whole texts in ``into``, in place of a column of that name.

    A null text has null ids, an empty one none.
    """
    def convert(transducer: Transducer, texts: pa.Array) -> pa.Array:
        found = [transducer.encode(t) for t in (x or "" for x in texts.to_pylist())]
        ends = np.cumsum([0] + [len(f) for f in found]).astype(np.int32)
        missing = texts.is_null()
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)), mask=missing if missing.true_count else None)

    return _per_text(docs, text, into, ArrayType(IntegerType()), model, convert)


def decode(encoded: DataFrame, model: bytes, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the texts of its piece ids in ``into``; null ids have a null text.

    Encoding loses one thing: the character U+2581 itself comes back as a space.
    """
    def convert(transducer: Transducer, lists: pa.Array) -> pa.Array:
        ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
        return pa.array([transducer.decode(ids[a:b].tolist()) if known else None
                         for a, b, known in zip(ends, ends[1:], lists.is_valid().to_pylist())], pa.string())

    return _per_text(encoded, ids, into, StringType(), model, convert)
