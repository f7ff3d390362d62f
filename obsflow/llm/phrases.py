"""Finding benchmark phrases in documents with a stored positional inverted index.

``build_index`` cuts the documents into segments and stores, for each, every word's postings: the
ascending positions at which it occurs.  ``find_phrases`` looks a set of items up in every segment.
For each phrase it starts from the word with the fewest postings there, shifts the other words'
postings by their place in the phrase, and intersects them from the rarest on, so a phrase costs
little more than its rarest word.  Segments never meet, so neither step shuffles anything.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StringType, StructField, StructType

from obsflow.llm.storage import select_ids, stored
from obsflow.llm.words import ALPHANUMERIC, split_words, text_slices, tidy

#: Bytes of text in a segment of several documents.
SEGMENT_BYTES = 2 << 20
#: Bytes of item texts that are looked up in one pass over the index.
BLOCK_BYTES = 16 << 20


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment: its documents' ids and first positions, and the postings of every word.

    Rows with null or empty texts are in the index without words; repeated ids stay separate rows.
    Store the index before searching it: segments get new names whenever they are built anew.
    """
    @tidy
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in text_slices(batch.column(1), SEGMENT_BYTES):
                words = split_words(part, ALPHANUMERIC)
                first = np.searchsorted(words.doc, np.arange(len(part) + 1))
                order = np.argsort(words.hashes, kind="stable")
                ranked = words.hashes[order]
                start = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else order
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), batch.column(0).slice(row, len(part)))
                packed = [first.astype(np.int64), ranked[start], np.append(start, len(ranked)).astype(np.int64),
                          order.astype(np.int32)]
                yield pa.record_batch([pa.array([uuid.uuid4().hex]), ids,
                                       *(pa.array([x.tobytes()], pa.binary()) for x in packed)], schema.names)

    schema = StructType([StructField("segment", StringType()), StructField("ids", ArrayType(docs.schema[doc_id].dataType)),
                         *(StructField(x, BinaryType()) for x in ("first", "words", "starts", "postings"))])
    return docs.select(doc_id, text).mapInArrow(index, schema)


class _Phrases:
    """Windows of a block of items: word hashes in one matrix per length, and each row's item."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        self.ids = item_ids
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        groups: dict[int, list] = {}
        for row, part in text_slices(texts):
            words = split_words(part, ALPHANUMERIC)
            first = np.searchsorted(words.doc, np.arange(len(part) + 1))
            for d in range(len(part)):
                own = words.hashes[first[d]:first[d + 1]]
                if len(own):
                    rows = np.lib.stride_tricks.sliding_window_view(own, min(window, len(own)))
                    groups.setdefault(rows.shape[1], []).append((rows, np.full(len(rows), row + d)))
        for length, found in groups.items():
            self.by_length[length] = (np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found]))


class _Segment:
    """One stored segment, with its postings as arrays."""

    def __init__(self, first: bytes, words: bytes, starts: bytes, postings: bytes):
        self.first = np.frombuffer(first, np.int64)
        self.words = np.frombuffer(words, np.uint64)
        self.starts = np.frombuffer(starts, np.int64)
        self.postings = np.frombuffer(postings, np.int32)

    def doc_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, position, side="right") - 1

    def find(self, phrases: np.ndarray, near: int | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(row of ``phrases``, starts, ends) of its occurrences within single documents.

        With ``near``, all places where every word lies within so many words of the rarest one.
        """
        at = np.minimum(np.searchsorted(self.words, phrases), max(len(self.words) - 1, 0))
        present = np.flatnonzero((self.words[at] == phrases).all(axis=1)) if len(self.words) else []
        count = self.starts[at + 1] - self.starts[at] if len(self.words) else at
        for row in present:
            order = np.argsort(count[row], kind="stable")
            low = high = None
            for k in order:
                listed = self.postings[self.starts[at[row, k]]:self.starts[at[row, k] + 1]].astype(np.int64)
                if low is None:
                    pivot = listed if near is not None else listed - k
                    low, high = pivot, pivot if near is not None else pivot + phrases.shape[1] - 1
                    continue
                if near is None:
                    to = np.minimum(np.searchsorted(listed, pivot + k), len(listed) - 1)
                    fits = listed[to] == pivot + k
                else:
                    # Only postings of the pivot's own document count, however close the next document's are.
                    doc, to = self.doc_of(pivot), np.searchsorted(listed, pivot)
                    left, right = listed[np.maximum(to - 1, 0)], listed[np.minimum(to, len(listed) - 1)]
                    before = np.where((to > 0) & (left >= self.first[doc]), pivot - left, near + 1)
                    after = np.where((to < len(listed)) & (right < self.first[doc + 1]), right - pivot, near + 1)
                    closest = np.where(before <= after, left, right)
                    fits = np.minimum(before, after) <= near
                    low, high = np.minimum(low, closest), np.maximum(high, closest)
                pivot, low, high = pivot[fits], low[fits], high[fits]
                if not len(pivot):
                    break
            inside = (low >= 0) & (self.doc_of(low) == self.doc_of(high))
            if inside.any():
                yield row, low[inside], high[inside] + 1


def _merged(doc: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping or touching spans of one item in one document joined, in order."""
    order = np.lexsort((start, item, doc))
    doc, item, start, end = doc[order], item[order], start[order], end[order]
    group = np.concatenate([[0], np.cumsum((doc[1:] != doc[:-1]) | (item[1:] != item[:-1]))])
    reach = np.maximum.accumulate(end + group * (int(end.max()) + 1)) - group * (int(end.max()) + 1)
    new = np.concatenate([[True], (group[1:] != group[:-1]) | (start[1:] > reach[:-1])])
    return doc[new], item[new], start[new], np.maximum.reduceat(end, np.flatnonzero(new))


def _search_block(index: DataFrame, items: pa.Table, window: int, near: int | None) -> DataFrame:
    phrases = _Phrases(items[0].combine_chunks(), items[1].combine_chunks(), window)

    @tidy
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                segment = _Segment(*(batch.column(k)[r].as_py() for k in range(2, 6)))
                found = []
                for exact in (True,) if near is None else (True, False):
                    hits = [(item[row], a, b) for matrix, item in phrases.by_length.values()
                            for row, a, b in segment.find(matrix, None if exact else near)]
                    if hits:
                        start = np.concatenate([a for _, a, _ in hits])
                        item = np.repeat([i for i, _, _ in hits], [len(a) for _, a, _ in hits])
                        end = np.concatenate([b for _, _, b in hits])
                        found.append((*_merged(segment.doc_of(start), item, start, end), exact))
                doc, item, start, end = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64)
                                         for k in range(4))
                exact = np.concatenate([np.full(len(f[0]), f[4]) for f in found]) if found else np.zeros(0, bool)
                order = np.argsort(doc, kind="stable")
                doc, item = doc[order], item[order]
                n_docs = len(segment.first) - 1
                matches = pa.StructArray.from_arrays(
                    [phrases.ids.take(pa.array(item)), pa.array(start[order] - segment.first[doc]),
                     pa.array(end[order] - segment.first[doc]), pa.array(exact[order])], ["item_id", "start", "end", "exact"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(n_docs + 1)).astype(np.int32)), matches)
                yield pa.record_batch([pa.array([batch.column(0)[r].as_py()] * n_docs, pa.string()), pa.array(np.arange(n_docs)),
                                       batch.column(1)[r].values, pa.array(np.diff(segment.first)), lists], schema.names)

    item_type = index.sparkSession.createDataFrame(items.slice(0, 0)).schema[0].dataType
    match = StructType([StructField("item_id", item_type), StructField("start", LongType()), StructField("end", LongType()),
                        StructField("exact", BooleanType())])
    schema = StructType([StructField("segment", StringType()), StructField("place", LongType()),
                         StructField("id", index.schema["ids"].dataType.elementType), StructField("n_words", LongType()),
                         StructField("matches", ArrayType(match))])
    return index.mapInArrow(search, schema)


def find_phrases(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = 10,
                 near: int | None = None) -> DataFrame:
    """One row per indexed document row: id, n_words and matches (item_id, start, end, exact).

    A phrase is any ``window`` consecutive words of an item, or all words of a shorter one.  Spans
    count words and join overlapping phrases of an item.  With ``near``, places where all words of a
    phrase lie within so many words of its rarest one are reported as well, with ``exact`` false.
    Items without an id or without words match nothing.  Items are looked up in blocks of about
    BLOCK_BYTES, one pass over the index each.
    """
    items = items.select(item_id, text).where(F.col(item_id).isNotNull() & F.col(text).isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = [_search_block(index, items.where(F.pmod(F.xxhash64(item_id, text), F.lit(blocks)) == k).toArrow(), window, near)
             for k in range(blocks)]
    if blocks == 1:
        return found[0].select("id", "n_words", "matches")
    return (reduce(DataFrame.union, found).groupBy("segment", "place")
            .agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"),
                 F.flatten(F.collect_list("matches")).alias("matches")).select("id", "n_words", "matches"))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      **options) -> DataFrame:
    """``docs`` without the documents that hold a phrase of an item."""
    found = find_phrases(stored(build_index(docs, doc_id, text), "index"), items, **options)
    hit = stored(found.where(F.exists("matches", lambda m: m.exact)).select("id"), "contaminated")
    return select_ids(docs, doc_id, hit, keep=False)
