"""Token ids of whole texts, with every repeated piece of text encoded once.

Byte-level BPE never merges across the border between a word and the blank after it. So a text may be
cut there, and its ids are those of its pieces in a row. Pieces repeat a lot; a table from piece hash
to ids answers for those seen before, and only new pieces go through the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from meridian.llm.text import byte_table, concat_ranges, hash_spans

VOCABULARY = "byte_bpe_50k.json"
_SPACE = byte_table((0x09, 0x0D), (0x20, 0x20))
_ASCII_LETTER = byte_table((0x41, 0x5A), (0x61, 0x7A))
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".,;:!?)"]] = True


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a text can be cut without changing its ids: at its start, and before ASCII white space or a stop after a letter.

    White space beyond ASCII joins what follows it, so there is no cut after any character that may be one.
    """
    cut = np.zeros(len(data), dtype=bool)
    before, here = data[:-1], data[1:]
    wide = np.zeros(len(before), dtype=bool)
    wide[2:] = (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3)
    wide[1:] |= (data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0))
    cut[1:] = (_SPACE[here] & ~_SPACE[before] & ~wide) | (_STOP[here] & _ASCII_LETTER[before])
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes blocks of texts; keeps the ids of up to ``slots`` pieces."""

    def __init__(self, path: str, slots: int = 1 << 20, pool_ids: int = 1 << 23):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        self.tokenizer = Tokenizer.from_file(path)
        self.slots, self.pool_ids = slots, pool_ids
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(self.slots, dtype=np.uint64)
        self.at = np.zeros(self.slots, dtype=np.int32)
        self.count = np.zeros(self.slots, dtype=np.int32)
        self.pool, self.used = np.zeros(self.pool_ids, dtype=np.uint32), 0

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block in a row, and the borders between the texts."""
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = hash_spans(data, starts, ends)
        slot = (hashes & np.uint64(self.slots - 1)).astype(np.int64)
        at, count = self.at[slot].astype(np.int64), self.count[slot].astype(np.int64)
        new = np.flatnonzero(self.hashes[slot] != hashes)
        pool = self.pool
        if len(new):
            _, some, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            some = new[some]
            raw = data.tobytes()
            texts = [raw[i:j].decode("utf-8", "replace") for i, j in zip(starts[some].tolist(), ends[some].tolist())]
            found = [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
            sizes = np.array([len(x) for x in found], dtype=np.int64)
            flat = np.fromiter((i for x in found for i in x), dtype=np.uint32, count=int(sizes.sum()))
            if self.used + len(flat) <= len(pool):
                first = self.used + np.cumsum(sizes) - sizes
                pool[self.used:self.used + len(flat)] = flat
                self.used += len(flat)
                self.hashes[slot[some]], self.at[slot[some]], self.count[slot[some]] = hashes[some], first, sizes
            else:
                first = len(pool) + np.cumsum(sizes) - sizes
                pool = np.concatenate([pool, flat])
                self._clear()
            at[new], count[new] = first[which], sizes[which]
        ids = pool[concat_ranges(at, count)]
        total = np.concatenate([[0], np.cumsum(count)])
        return ids, total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker, so the tasks that it runs learn from each other's pieces."""
    return PieceEncoder(path)
