"""Vectorised word splitting and hashing over Arrow string columns.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Those separators are single bytes in
UTF-8 and never occur inside a longer character, so whole columns are split
and hashed on their raw bytes with NumPy, without a Python loop over words.

Hashes have 64 bits and depend only on a word's bytes.  Comparisons are
always within one text or between two candidate texts, where the chance of
two different words sharing a hash is below one in 10^9.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\x0b\f\r"
CHUNK_BYTES = 1 << 19  # text handled per NumPy pass; one longer text is handled alone

_ODD = 0x9E3779B97F4A7C15
_U64 = np.uint64
_IS_WORD = bytes(b not in SEPARATORS for b in range(256))
_FOLD = bytes(range(256)).lower()  # A-Z to a-z, other bytes as they are
_LINE_FEED = 10


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit affects every output bit."""
    values = values ^ (values >> _U64(30))
    values = values * _U64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> _U64(27))
    values = values * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of every span, read eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # eight bytes from each place
    left = end - start
    hashes = left.astype(_U64)
    which, at = np.arange(len(start)), start
    while len(which):
        part = eight[at]
        short = left < 8
        part[short] &= (_U64(1) << (left[short].astype(_U64) * _U64(8))) - _U64(1)
        hashes[which] = mix(hashes[which] * _U64(_ODD) ^ part)
        more = left > 8
        which, at, left = which[more], at[more] + 8, left[more] - 8
    return hashes


@dataclass
class Words:
    """The words of several texts, in order.

    ``hashes``, ``start`` and ``end`` (byte positions in ``data``) and
    ``line`` (running line number over all texts) have an entry per word;
    text ``i`` owns the words ``bounds[i]`` to ``bounds[i + 1]``, the lines
    ``line_bounds[i]`` to ``line_bounds[i + 1]`` and the bytes ``text_bounds[i]``
    to ``text_bounds[i + 1]``.
    """

    data: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray
    line: np.ndarray | None = None
    line_bounds: np.ndarray | None = None


def chunks(batch: pa.RecordBatch, column: str,
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes at most.

    Every row appears in exactly one slice; a text longer than the limit gets
    a slice of its own.
    """
    texts = batch.column(column)
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(sizes):
        base = ends[first] - sizes[first]
        last = max(int(np.searchsorted(ends, base + limit, side="right")), first + 1)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each text's bounds; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, fold_case: bool = False, lines: bool = False,
                inside: bytes = _IS_WORD) -> Words:
    """Find and hash the words of every text; ``lines`` adds line numbers.

    ``inside`` has a 1 for every byte that belongs to a word and a 0 for the others.
    """
    data, offsets = text_bytes(texts)
    if fold_case:
        data = np.frombuffer(data.tobytes().translate(_FOLD), np.uint8)
    inside = np.frombuffer(data.tobytes().translate(inside), bool)
    # A word also starts where a text starts and ends where a text ends.
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside & (cut[:-1] | np.append(True, ~inside[:-1])))
    end = np.flatnonzero(inside & (cut[1:] | np.append(~inside[1:], True))) + 1
    words = Words(data, hash_spans(data, start, end), start, end, np.searchsorted(start, offsets),
                  offsets)
    if lines:
        feeds = np.flatnonzero(data == _LINE_FEED)
        texts_before = np.searchsorted(offsets[1:], start, side="right")
        words.line = np.searchsorted(feeds, start) + texts_before
        words.line_bounds = (np.searchsorted(feeds, offsets)
                             + np.arange(len(offsets), dtype=np.int64))
    return words


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the text each run is in.

    Text ``i`` owns the words ``bounds[i]`` to ``bounds[i + 1]``.  With fewer
    words than ``size``, but at least one, all of them make one run.
    """
    count = np.diff(bounds)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), runs)
    first = np.arange(len(text)) + np.repeat(bounds[:-1] - (np.cumsum(runs) - runs), runs)
    padded = np.append(hashes, np.zeros(size, _U64))
    rolled, factor = np.zeros(len(hashes), _U64), 1
    for step in range(size):
        factor = factor * _ODD % (1 << 64)
        rolled += padded[step:step + len(hashes)] * _U64(factor)
    out = rolled[first]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        total, factor = np.zeros(len(short), _U64), 1
        for step in range(size - 1):
            factor = factor * _ODD % (1 << 64)
            has = count[short] > step
            total[has] += hashes[bounds[short[has]] + step] * _U64(factor)
        out[np.searchsorted(text, short)] = total
    return mix(out), text
