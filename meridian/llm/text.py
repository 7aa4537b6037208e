"""Whole texts as flat byte arrays, so NumPy handles a block of documents at once.

A block holds the UTF-8 bytes of consecutive rows laid end to end, with the row borders in
``offsets``. Blocks are cut by size, so memory stays bounded whatever the batch holds; one text is
never cut, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20


class Block(NamedTuple):
    first: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of about ``block_bytes`` over a string or binary column; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, borders, content = texts.buffers()
    ends = np.frombuffer(borders, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(content, dtype=np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        stop = int(np.searchsorted(ends, ends[first] + block_bytes, side="right")) - 1
        stop = min(max(stop, first + 1), len(texts))
        yield Block(first, stop, flat[ends[first]:ends[stop]], ends[first:stop + 1] - ends[first])
        first = stop


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Letters, digits and everything outside ASCII; punctuation and white space part words.
ALNUM = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but the six ASCII white-space characters.
NON_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = ALNUM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one entry more at the end)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.take(table, data, out=inside[1:-1])
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    change = (inside[1:] != inside[:-1]) | border
    starts = np.flatnonzero(change & inside[1:])
    ends = np.flatnonzero(change & inside[:-1])
    return starts, ends, np.searchsorted(starts, offsets)


_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(state, lane):
    return _rotate(state + lane * _P2, 31) * _P1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42, step: int = 1 << 15) -> np.ndarray:
    """XXH64 of every span of ``data``, as unsigned 64-bit numbers (equal to Spark's ``xxhash64`` at seed 42)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.empty(len(starts), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for i in range(0, len(starts), step):
            out[i:i + step] = _hash_spans(padded, starts[i:i + step], ends[i:i + step] - starts[i:i + step], np.uint64(seed))
    return out


def _hash_spans(padded, starts, lengths, seed):
    def lane8(at):
        return words8[at]

    words8 = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    words4 = np.ndarray((len(padded) - 3,), dtype="<u4", buffer=padded, strides=(1,))
    value = np.full(len(starts), seed + _P5, dtype=np.uint64)
    at, left = starts.astype(np.int64), lengths.astype(np.int64)
    long = np.flatnonzero(left >= 32)
    if len(long):
        state = [np.full(len(long), x, dtype=np.uint64) for x in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
        live = np.arange(len(long))
        while len(live):
            rows = long[live]
            for k in range(4):
                state[k][live] = _round(state[k][live], lane8(at[rows] + 8 * k))
            at[rows] += 32
            left[rows] -= 32
            live = live[left[rows] >= 32]
        mixed = _rotate(state[0], 1) + _rotate(state[1], 7) + _rotate(state[2], 12) + _rotate(state[3], 18)
        for x in state:
            mixed = (mixed ^ _round(np.uint64(0), x)) * _P1 + _P4
        value[long] = mixed
    value += lengths.astype(np.uint64)
    rows = np.flatnonzero(left >= 8)
    while len(rows):
        value[rows] = _rotate(value[rows] ^ _round(np.uint64(0), lane8(at[rows])), 27) * _P1 + _P4
        at[rows] += 8
        left[rows] -= 8
        rows = rows[left[rows] >= 8]
    rows = np.flatnonzero(left >= 4)
    value[rows] = _rotate(value[rows] ^ (words4[at[rows]].astype(np.uint64) * _P1), 23) * _P2 + _P3
    at[rows] += 4
    left[rows] -= 4
    rows = np.flatnonzero(left > 0)
    while len(rows):
        value[rows] = _rotate(value[rows] ^ (padded[at[rows]].astype(np.uint64) * _P5), 11) * _P1
        at[rows] += 1
        left[rows] -= 1
        rows = rows[left[rows] > 0]
    value ^= value >> np.uint64(33)
    value *= _P2
    value ^= value >> np.uint64(29)
    value *= _P3
    return value ^ (value >> np.uint64(32))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges one after another, without a Python loop."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    begin = np.cumsum(lengths) - lengths
    return np.repeat(starts - begin, lengths) + np.arange(total, dtype=np.int64)
