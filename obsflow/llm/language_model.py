"""Interpolated modified Kneser-Ney bigram model, counted by Spark and read through memory maps.

``train`` counts word pairs in Spark and leaves sorted arrays of hashes and counts in a folder that
all executors can open; ``score`` maps those files into memory, so a worker holds only the pages it
touches and the model may be larger than memory.  The folder is made below ``spark.checkpoint.dir``,
which must therefore be a mounted path here (``file:`` or no scheme).

Words are set apart by ASCII white space, with A-Z lower-cased; every text ends with an end token.
Two words or pairs whose 64-bit hashes are equal count as one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.session import new_run_dir
from obsflow.llm.words import SPACED, join_hashes, mix, split_words, text_slices

START, END = mix(np.arange(1, 3, dtype=np.uint64))
#: Text bytes for each part of the model, and pairs that a task gathers before it passes them on.
PART_BYTES, HELD_PAIRS = 8 << 20, 1_000_000
#: Least share of the texts in which frequent words are looked for; a part's worth of text is read anyway.
SAMPLE = 0.001
#: Odd step of the golden ratio: its multiples lie far apart among all hashes.
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Parts of a table that a worker keeps mapped, as systems limit the number of mappings of a process.
MAPPED_PARTS = 4096
BLOCKS = "part int, first binary, second binary, n binary, m binary"


class Model(NamedTuple):
    """Where the arrays lie, how many bits of a hash tell their part, and the sums over all of them.

    pairs_by_count and words_by_contexts hold how many pairs occur (and words follow) 1, 2, 3, 4 times.
    frequent holds the sorted hashes of words whose pairs lie in several parts, and spread in how many.
    files names the arrays there are, so that a lost one is an error and not taken for an empty part.
    """

    folder: str
    bits: int
    tokens: int
    words: int
    pairs: int
    pairs_by_count: tuple[int, ...]
    words_by_contexts: tuple[int, ...]
    frequent: np.ndarray
    spread: np.ndarray
    files: frozenset[str]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each token, hash of the one before, and place of each text's end token."""
    words = split_words(texts, SPACED)
    end = np.cumsum(np.bincount(words.doc, minlength=len(texts))) + np.arange(len(texts))
    token = np.full(len(words.hashes) + len(texts), END)
    token[np.arange(len(words.hashes)) + words.doc] = words.hashes
    before = np.concatenate([[START], token[:-1]])
    before[end[:-1] + 1] = START
    return token, before, end


def _summed(first: np.ndarray, second: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct pairs with the sums of their counts."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])[:len(first)])
    return first[new], second[new], *(np.add.reduceat(c[order], new) if len(new) else c for c in counts)


def _part(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)


def _dealt_by(frequent: np.ndarray, spread: np.ndarray, before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Hash that tells each pair's part: the first word's, or for a frequent one also by the second word."""
    if not len(frequent):
        return before
    at = np.minimum(np.searchsorted(frequent, before), len(frequent) - 1)
    rows = np.flatnonzero(frequent[at] == before)
    out = before.copy()
    out[rows] += join_hashes(before[rows], token[rows]) % spread[at[rows]] * STEP
    return out


def _frequent_words(docs: DataFrame, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words with about a part's worth of pairs or more, and over how many parts to spread each.

    They are estimated from a sample, which only decides where pairs are counted, not what is counted.
    """
    share = min(1.0, max(SAMPLE, 2 * PART_BYTES / max(size, 1)))
    part_pairs = PART_BYTES // 8

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                words, n = np.unique(_tokens(part)[1], return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    found = (docs.select(text).sample(share, 1).mapInArrow(count, "word long, n long").groupBy("word")
             .agg(F.sum("n").alias("n")).where(F.col("n") > part_pairs * share).collect())
    words = np.array([r.word for r in found], np.int64).view(np.uint64)
    spread = np.array([r.n / share // part_pairs + 1 for r in found], np.uint64)
    order = np.argsort(words)
    return words[order], spread[order]


def _blocks(part: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The columns first, second, n and m, which may be empty, as one row per part of the model."""
    order = np.argsort(part, kind="stable")
    part, (first, second, n, m) = part[order], (x[order] if len(x) else x for x in columns)
    edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    if len(part):
        yield pa.record_batch([pa.array(part[edges[:-1]], pa.int32()), *(
            pa.array([x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()) for x in (first, second, n, m))],
            ["part", "first", "second", "n", "m"])


def _unpacked(block: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(block[name].to_pylist()), kind)
            for name, kind in (("first", np.uint64), ("second", np.uint64), ("n", np.int64), ("m", np.int64))]


def _save(folder: str, table: str, part: int, **columns: np.ndarray) -> None:
    """Each file appears whole under its final name, so a repeated task changes nothing."""
    for name, values in columns.items():
        path = os.path.join(folder, f"{table}-{part}-{name}.npy")
        made = f"{path}.{uuid.uuid4().hex}"
        with open(made, "wb") as file:
            np.save(file, values)
        os.replace(made, path)


def _by_size(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def train(docs: DataFrame, text: str = "text") -> Model:
    """Learn from all texts of ``docs``; null texts count as empty.

    Pairs are dealt by their first word, so its totals are complete in one part.  Those of a frequent
    word are spread over several parts, so that no part grows with the input, and its totals are added
    up from theirs.  Each part's sums per second word are then dealt by that word.  Only one row of sums
    per part reaches the driver.
    """
    target = urlparse(new_run_dir(docs.sparkSession, "language-model"))
    if target.scheme not in ("", "file"):
        raise ValueError("the model is memory-mapped: spark.checkpoint.dir must be a mounted folder")
    folder = target.path
    os.makedirs(folder, exist_ok=True)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = max(2, (size // PART_BYTES).bit_length())
    frequent, spread = _frequent_words(docs, text, size)

    def dealt(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        before, token, n = _summed(*(np.concatenate(x) for x in zip(*held)))
        yield from _blocks(_part(_dealt_by(frequent, spread, before, token), bits), before, token, n, n[:0])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                token, before, _ = _tokens(part)
                held.append(_summed(before, token, np.ones(len(token), np.int64)))
                if sum(len(h[0]) for h in held) > HELD_PAIRS:
                    yield from dealt(held)
                    held = []
        if held:
            yield from dealt(held)

    def save_contexts(table: str, part: int, context: np.ndarray, totals: np.ndarray) -> None:
        if len(context):
            _save(folder, table, part, key=context, n=totals[0], **{
                f"n{k}": totals[k].astype(np.uint32 if totals[k].max() < 2**32 else np.uint64) for k in (1, 2, 3)})

    def write_pairs(block: pa.Table) -> pa.Table:
        part = block["part"][0].as_py()
        before, token, n, _ = _unpacked(block)
        before, token, n = _summed(before, token, n)
        key = join_hashes(before, token)
        order = np.argsort(key)
        _save(folder, "pairs", part, key=key[order], n=n[order].astype(np.uint32 if n.max() < 2**32 else np.uint64))
        new = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        context, totals = before[new], np.stack([np.add.reduceat(n, new), *(
            np.add.reduceat((n == k) if k < 3 else (n >= k), new, dtype=np.int64) for k in (1, 2, 3))])
        partial = np.isin(context, frequent)
        save_contexts("contexts", part, context[~partial], totals[:, ~partial])
        word, _, n_word, contexts = _summed(token, np.zeros_like(token), n, np.ones(len(n), np.int64))
        sums = pa.record_batch([pa.array([-1], pa.int32()), *(pa.array([x], pa.binary()) for x in (
            context[partial].tobytes(), b"", np.array([n.sum(), len(n), *_by_size(n)]).tobytes(),
            totals[:, partial].T.tobytes()))], ["part", "first", "second", "n", "m"])
        return pa.Table.from_batches([sums, *_blocks(_part(word, bits), word, word[:0], n_word, contexts)])

    def write_words(block: pa.Table) -> pa.Table:
        part = block["part"][0].as_py()
        word, _, n, contexts = _unpacked(block)
        if part < 0:
            sums = [0, *n.reshape(-1, 6).sum(axis=0)]
            context, _, *totals = _summed(word, np.zeros_like(word), *contexts.reshape(-1, 4).T)
            save_contexts("frequent", 0, context, np.stack(totals))
        else:
            word, _, n, contexts = _summed(word, np.zeros_like(word), n, contexts)
            _save(folder, "words", part, key=word, n=n, contexts=contexts)
            sums = [1, len(word), 0, *_by_size(contexts)]
        return pa.table({"sums": pa.array([[int(x) for x in sums]], pa.list_(pa.int64()))})

    rows = (docs.select(text).mapInArrow(count, BLOCKS).groupBy("part").applyInArrow(write_pairs, BLOCKS)
            .groupBy("part").applyInArrow(write_words, "sums array<long>").collect())
    tokens, pairs, *by_count = next((r.sums[1:] for r in rows if r.sums[0] == 0), [0] * 6)
    words, _, *by_contexts = np.sum([[0] * 6, *(r.sums[1:] for r in rows if r.sums[0] == 1)], axis=0).tolist()
    return Model(folder, bits, tokens, words, pairs, tuple(by_count), tuple(by_contexts), frequent, spread,
                 _written(folder, words=words, pairs=pairs))


def _written(folder: str, **rows: int) -> frozenset[str]:
    """Names of the arrays in ``folder``; raises unless the tables hold as many rows as were written."""
    files = frozenset(name for name in os.listdir(folder) if name.endswith(".npy"))
    for table, n in rows.items():
        keys = [name for name in files if name.startswith(f"{table}-") and name.endswith("-key.npy")]
        found = sum(len(np.load(os.path.join(folder, name), mmap_mode="r")) for name in keys)
        if found != n:
            raise RuntimeError(f"{folder} holds {found} of {n} {table}; spark.checkpoint.dir must be shared by all executors")
    return files


def _mapped(path: str) -> np.ndarray:
    """The array of a .npy file, mapped into memory; the file is closed, so a model of many files can be read at once."""
    with pa.memory_map(path) as file:
        np.lib.format.read_magic(file)
        _, _, kind = np.lib.format.read_array_header_1_0(file)
        return np.frombuffer(file.read_buffer(), kind)


class _Table:
    """Columns of one table of the model, found by hash; parts are mapped when first touched."""

    def __init__(self, model: Model, name: str, columns: tuple[str, ...]):
        self.model, self.name, self.columns, self.parts = model, name, columns, {}

    def _load(self, part: int) -> list[np.ndarray]:
        if part not in self.parts:
            if len(self.parts) >= MAPPED_PARTS:
                self.parts.clear()
            names = [f"{self.name}-{part}-{c}.npy" for c in ("key", *self.columns)]
            self.parts[part] = ([_mapped(os.path.join(self.model.folder, n)) for n in names]
                                if names[0] in self.model.files else [])
        return self.parts[part]

    def find(self, dealt_by: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
        """Each column's values for ``keys``, 0 where a key is unknown."""
        out = [np.zeros(len(keys), np.int64) for _ in self.columns]
        part = _part(dealt_by, self.model.bits)
        order = np.lexsort((keys, part))
        edges = np.append(np.flatnonzero(np.diff(part[order], prepend=-1)), len(order))
        for a, b in zip(edges[:-1], edges[1:]):
            if known := self._load(int(part[order[a]])):
                rows = order[a:b]
                at = np.minimum(np.searchsorted(known[0], keys[rows]), len(known[0]) - 1)
                hit = known[0][at] == keys[rows]
                for column, values in zip(out, known[1:]):
                    column[rows[hit]] = values[at[hit]]
        return out


def _discounts(by_size: tuple[int, ...]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, by the estimates of Chen and Goodman."""
    one, two, three, four = (max(x, 1) for x in by_size)
    y = one / (one + 2 * two)
    return np.clip([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], 0, [0, 1, 2, 3])


def _log10_probabilities(model: Model, tables: dict[str, _Table], token: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 P(token | before) of each token, and how often it occurs in the training texts."""
    n_word, contexts = tables["words"].find(token, token)
    [n_pair] = tables["pairs"].find(_dealt_by(model.frequent, model.spread, before, token), join_hashes(before, token))
    n_before, *kinds = (a + b for a, b in zip(tables["contexts"].find(before, before),
                                              tables["frequent"].find(np.zeros_like(before), before)))
    low, high = _discounts(model.words_by_contexts), _discounts(model.pairs_by_count)
    one, two = model.words_by_contexts[:2]
    spared = (low[1] * one + low[2] * two + low[3] * (model.words - one - two)) / model.pairs if model.pairs else 1.0
    p = spared / (model.words + 1) + (contexts - low[np.minimum(contexts, 3)]) / max(model.pairs, 1)
    seen = n_before > 0
    total = np.maximum(n_before, 1)
    rest = sum(d * k for d, k in zip(high[1:], kinds)) / total
    return np.log10(np.where(seen, (n_pair - high[np.minimum(n_pair, 3)]) / total + rest * p, p)), n_word


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_tokens (end included), n_known, unigram_score and score.

    score is the log10 probability of the whole text, so the perplexity is 10 ** (-score / n_tokens).
    unigram_score is that of a unigram model with 0.1 added to every count.  Null texts are empty.
    """
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {"words": _Table(model, "words", ("n", "contexts")), "pairs": _Table(model, "pairs", ("n",)),
                  **{name: _Table(model, name, ("n", "n1", "n2", "n3")) for name in ("contexts", "frequent")}}
        for batch in batches:
            for row, part in text_slices(batch.column(1)):
                token, before, end = _tokens(part)
                scores, n = _log10_probabilities(model, tables, token, before)
                plain = np.log10((n + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
                start = np.concatenate([[0], end[:-1] + 1])
                yield pa.record_batch([
                    batch.column(0).slice(row, len(part)), pa.array(end + 1 - start),
                    *(pa.array(np.add.reduceat(x, start)) for x in ((n > 0).astype(np.int64), plain, scores))],
                    ["id", "n_tokens", "n_known", "unigram_score", "score"])

    key = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        score_batches, f"id {key}, n_tokens long, n_known long, unigram_score double, score double")
