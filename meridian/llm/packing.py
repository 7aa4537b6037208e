"""Pack documents with related ones: windows filled by lexical retrieval.

Documents are indexed in shards small enough for one task. A window starts with a seed document; a
BM25 query over the shard's inverted index ranks the unused documents by the seed's most telling words,
and the best of them follow until the window is full. The last one is cut where the window ends, and its
rest opens the next window, so only the last window of a shard is padded. Document frequencies are
those of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.text import LOWER, concat_ranges, hash_spans, text_blocks, word_spans
from meridian.llm.token_output import SEQUENCE_TOKENS, token_groups
from meridian.llm.tokens import shared_encoder, tokenizer_file

#: Words are counted in this many hash buckets, which bounds the table of document frequencies.
TERMS = 1 << 16
QUERY_TERMS = 12
SHARD_TOKENS = 4 << 20
K1, B = 1.2, 0.75


def document_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, term, count) of every different word bucket of every text, block by block."""
    for block in text_blocks(texts):
        starts, ends, first = word_spans(block.data, block.offsets)
        terms = (hash_spans(LOWER[block.data], starts, ends) % np.uint64(TERMS)).astype(np.int64)
        pairs, counts = np.unique(np.repeat(np.arange(len(first) - 1), np.diff(first)) * TERMS + terms, return_counts=True)
        yield block.first + pairs // TERMS, pairs % TERMS, counts


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents (text) each of the fixed number of word buckets occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS, dtype=np.int64)
        for batch in batches:
            for _, terms, _ in document_terms(batch.column(0)):
                total += np.bincount(terms, minlength=TERMS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    table = np.zeros(TERMS, dtype=np.int64)
    counts = docs.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    table[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return table


class ShardIndex:
    """An inverted BM25 index over the documents of a shard."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, documents: int, idf: np.ndarray):
        size = np.bincount(rows, weights=counts, minlength=documents)
        norm = K1 * (1 - B + B * size / max(size.mean(), 1.0))
        weight = idf[terms] * counts * (K1 + 1) / (counts + norm[rows])
        best = np.lexsort((-weight, rows))
        self.query_start = np.searchsorted(rows[best], np.arange(documents + 1))
        self.query_terms = terms[best]
        order = np.argsort(terms, kind="stable")
        self.rows, self.weight = rows[order], weight[order]
        self.posting = np.searchsorted(terms[order], np.arange(TERMS + 1))
        self.documents = documents

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a telling word with ``seed``, the most similar first."""
        begin = self.query_start[seed]
        terms = self.query_terms[begin:min(begin + QUERY_TERMS, self.query_start[seed + 1])]
        at = concat_ranges(self.posting[terms], self.posting[terms + 1] - self.posting[terms])
        score = np.bincount(self.rows[at], weights=self.weight[at], minlength=self.documents) * unused
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def fill_windows(index: ShardIndex, sizes: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, window, offset) of all pieces of a shard, windows numbered from 0."""
    unused, pieces, window, used, next_seed = np.ones(len(sizes), dtype=bool), [], 0, 0, 0
    ranked: list[int] = []
    for _ in range(len(sizes)):
        while ranked and not unused[ranked[-1]]:
            ranked.pop()
        if ranked:
            document = ranked.pop()
        else:
            while not unused[next_seed]:
                next_seed += 1
            document = next_seed
        unused[document] = False
        seed = not used
        start, left = 0, int(sizes[document])
        while left:
            length = min(left, capacity - used)
            pieces.append((document, start, length, window, used))
            start, left, used = start + length, left - length, used + length
            if used == capacity:
                window, used, seed = window + 1, 0, True
        if seed or not ranked:
            ranked = index.neighbours(document, unused)[::-1].tolist()
    return pieces


def retrieval_packing(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
                      capacity: int = SEQUENCE_TOKENS, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: its id, start, length, ids, doc_tokens, sequence_id and offset.

    ``ids`` holds little-endian unsigned 32-bit token ids. Every document ends with ``end_id``, and each
    of its ids lies in exactly one piece. Null and empty texts consist of that id alone. An empty table
    gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    frequencies = document_frequencies(rows.select("text"))
    total = rows.count()
    idf = np.log1p((total - frequencies + 0.5) / (frequencies + 0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = shared_encoder(tokenizer_file(tokenizer_dir)), TaskContext.get().partitionId(), 0
        terms: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        read = 0

        def indexed():
            nonlocal read
            for batch in batches:
                for first in range(0, batch.num_rows, 256):
                    some = batch.slice(first, 256)
                    terms.extend((read + r, t, c) for r, t, c in document_terms(some.column(1)))
                    read += some.num_rows
                    yield some

        done = 0
        for names, ids, borders in token_groups(indexed(), encoder, end_id, SHARD_TOKENS):
            r, t, c = (np.concatenate(x) for x in zip(*terms))
            mine = r < done + len(names)
            index = ShardIndex(r[mine] - done, t[mine], c[mine], len(names), idf)
            terms[:] = [(r[~mine], t[~mine], c[~mine])]
            done += len(names)
            sizes = np.diff(borders)
            pieces = np.array(fill_windows(index, sizes, capacity), dtype=np.int64)
            raw = ids.astype("<u4")
            for i in range(0, len(pieces), 2048):
                document, start, length, window, offset = pieces[i:i + 2048].T
                at = borders[document] + start
                yield pa.RecordBatch.from_arrays([
                    pa.array([names[d] for d in document.tolist()], type=id_type), pa.array(start), pa.array(length),
                    pa.array([raw[a:a + n].tobytes() for a, n in zip(at.tolist(), length.tolist())], type=pa.binary()),
                    pa.array(sizes[document]), pa.array((part << 32) + number + window), pa.array(offset),
                ], ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            number += int(pieces[-1, 3]) + 1

    kind = rows.schema["id"].dataType.simpleString()
    id_type = pa.string() if kind == "string" else pa.int64()
    return rows.mapInArrow(run, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
                           ).withColumnRenamed("id", id_col)
