"""Write a corpus as packed token ids: fixed-length sequences filled by best-fit decreasing.

Documents longer than a sequence are split without loss into full sequences and a rest. Rests and
short documents are packed from the longest to the shortest, each into the open sequence that it fills
best. A segment tree over the free capacities finds that sequence in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.text import concat_ranges, text_blocks
from meridian.llm.tokens import PieceEncoder, shared_encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
END_ID = 50256
#: Token ids packed together in one task's memory; more would save little padding.
GROUP_TOKENS = 4 << 20


class CapacityTree:
    """Open sequences by free capacity; finds one with the least capacity that is at least a wanted one."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.filled[node] += change
            node >>= 1

    def put(self, capacity: int, sequence: int) -> None:
        self.sequences[capacity].append(sequence)
        self._add(capacity, 1)

    def take(self, wanted: int) -> tuple[int, int] | None:
        node = self.leaves + wanted
        while not self.filled[node]:
            while node & 1:  # a right child: everything larger below its parent has been seen
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return capacity, self.sequences[capacity].pop()


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each size, sequences numbered from 0; no size may exceed ``capacity``."""
    tree, placed, opened = CapacityTree(capacity), np.zeros(len(sizes), dtype=np.int64), 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        free = tree.take(size)
        if free is None:
            free, opened = (capacity, opened), opened + 1
        placed[item] = free[1]
        if free[0] > size:
            tree.put(free[0] - size, free[1])
    return placed


def pack_group(doc_ids: list, ids: np.ndarray, borders: np.ndarray, capacity: int, pad_id: int) -> dict[str, list | np.ndarray]:
    """Sequences of one group of documents: an id matrix with a row each, and the segments of each row."""
    sizes = np.diff(borders)
    pieces = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    length = np.minimum(sizes[doc] - start, capacity)
    sequence = best_fit_decreasing(length, capacity)
    order = np.argsort(sequence, kind="stable")
    doc, start, length, sequence = doc[order], start[order], length[order], sequence[order]
    first = np.searchsorted(sequence, np.arange(sequence[-1] + 2))
    ends = np.cumsum(length)
    offset = ends - length - (ends - length)[first[:-1]][sequence]
    matrix = np.full((sequence[-1] + 1, capacity), pad_id, dtype=ids.dtype)
    matrix.ravel()[concat_ranges(sequence * capacity + offset, length)] = ids[concat_ranges(borders[doc] + start, length)]
    return {"matrix": matrix, "first": first, "doc": [doc_ids[d] for d in doc.tolist()], "start": start, "length": length,
            "offset": offset}


def packed_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
                  capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, pad_id: int = END_ID) -> DataFrame:
    """One row per packed sequence, ready to be written as binary training data.

    sequence_id; ids: ``capacity`` little-endian unsigned 16-bit token ids; n_tokens: ids before the
    padding; cu_seqlens: cumulative segment lengths from 0, for attention that stays inside a document;
    position_resets: where the position count starts again at 0; doc_ids and doc_starts: the document
    of each segment, and how many of its ids stand in other sequences before it.

    Every document ends with ``end_id``; null and empty texts consist of it alone. An empty table gives
    an empty result; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = shared_encoder(tokenizer_file(tokenizer_dir)), TaskContext.get().partitionId(), 0
        for names, ids, borders in token_groups(batches, encoder, end_id, GROUP_TOKENS):
            packed = pack_group(names, ids.astype("<u2"), borders, capacity, pad_id)
            for row in range(0, len(packed["matrix"]), 512):
                stop = min(row + 512, len(packed["matrix"]))
                a, b = packed["first"][row], packed["first"][stop]
                lists = pa.array(packed["first"][row:stop + 1] - a, type=pa.int32())
                bounds = [packed["offset"][i:j].tolist() + [int(packed["offset"][j - 1] + packed["length"][j - 1])]
                          for i, j in zip(packed["first"][row:stop], packed["first"][row + 1:stop + 1])]
                yield pa.RecordBatch.from_arrays([
                    pa.array((part << 32) + number + np.arange(row, stop)),
                    pa.array([x.tobytes() for x in packed["matrix"][row:stop]], type=pa.binary()),
                    pa.array([x[-1] for x in bounds], type=pa.int32()),
                    pa.array(bounds, type=pa.list_(pa.int32())),
                    pa.ListArray.from_arrays(lists, pa.array(packed["offset"][a:b], type=pa.int32())),
                    pa.ListArray.from_arrays(lists, pa.array(packed["doc"][a:b], type=id_type)),
                    pa.ListArray.from_arrays(lists, pa.array(packed["start"][a:b], type=pa.int64())),
                ], ["sequence_id", "ids", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "doc_starts"])
            number += len(packed["matrix"])

    kind = docs.schema[id_col].dataType.simpleString()
    id_type = pa.string() if kind == "string" else pa.int64()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "sequence_id long, ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
             f"doc_ids array<{kind}>, doc_starts array<bigint>")


def token_groups(batches: Iterator[pa.RecordBatch], encoder: PieceEncoder, end_id: int,
                 group_tokens: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Documents (id, text) in groups of about ``group_tokens`` ids: their ids, token ids in a row, and borders."""
    names, parts, sizes, held = [], [], [], 0
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            ids, borders = encoder.encode(block.data, block.offsets)
            out = np.full(len(ids) + len(borders) - 1, end_id, dtype=np.uint32)
            rows = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
            out[np.arange(len(ids)) + rows] = ids
            names += batch.column(0)[block.first:block.stop].to_pylist()
            parts.append(out)
            sizes.append(np.diff(borders) + 1)
            held += len(out)
            if held >= group_tokens:
                yield names, np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
                names, parts, sizes, held = [], [], [], 0
    if names:
        yield names, np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
