"""Words of Arrow text columns as arrays: byte ranges, document numbers and 64-bit hashes.

Words are runs of word bytes in the UTF-8 text with A-Z lower-cased; every byte of a non-ASCII
character counts as a word byte.  All texts of a slice are handled by a few numpy operations.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Word bytes where words are set apart by ASCII white space only.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Word bytes where words hold ASCII letters, digits and non-ASCII characters only.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)

#: Word bytes where words hold ASCII letters and non-ASCII characters only.
LETTERS = ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_LONG_WORD = 4096


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work`` on a task's batches, after which its Python worker releases memory.

    Workers stay for later tasks and would otherwise hold the most they ever needed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()
    return run


class Words(NamedTuple):
    """Words of a slice of texts in order: hash, number of the text, first byte and end in ``data``."""

    hashes: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * _ODD2
    h = (h ^ (h >> np.uint64(29))) * _ODD
    return h ^ (h >> np.uint64(32))


def join_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hash of its beginning and that of its last word; order matters."""
    return mix(first * _ODD2 + (second ^ (second >> np.uint64(31))) * _ODD)


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) pairs of about ``max_bytes`` of text; a longer text is a slice of its own."""
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.binary())
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Words of a large_binary array without nulls."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = LOWER[np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = np.zeros(size + 1, bool)
    inside[:size] = word_bytes[data[:size]]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before = np.zeros(size + 1, bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge))
    end = np.flatnonzero(before & (~inside | edge))
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(_hash(data, start, end), doc, start, end, data)


def word_strings(words: Words) -> pa.Array:
    """The words themselves, lower-cased, as a large_string array."""
    length = words.end - words.start
    ends = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(ends[-1]) + np.repeat(words.start - ends[:-1], length)
    return pa.LargeStringArray.from_buffers(len(length), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(words.data[at]))


def _hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Eight bytes at a time over all words; the few very long words go through a library hash."""
    eight = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    length = end - start
    h = length.astype(np.uint64) * _ODD
    todo = np.flatnonzero(length <= _LONG_WORD)
    at = start[todo]
    while len(todo):
        left = end[todo] - at
        h[todo] = mix(h[todo] ^ (eight[at] & _KEEP[np.minimum(left, 8)]))
        more = left > 8
        todo, at = todo[more], at[more] + 8
    for k in np.flatnonzero(length > _LONG_WORD):
        h[k] = int.from_bytes(hashlib.blake2b(data[start[k]:end[k]], digest_size=8).digest(), "little")
    return h
