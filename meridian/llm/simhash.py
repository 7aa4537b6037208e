"""Near-duplicate documents by SimHash fingerprints and bit-sliced distance counting.

Each document becomes one 64-bit fingerprint, the majority vote of its word-shingle hashes.
Documents link when their fingerprints differ in at most ``max_bits`` bits. Equal fingerprints are
collapsed first, so any number of copies costs one row.

Two fingerprints within two bits agree on at least two of four 16-bit parts. So every fingerprint is
filed under its six pairs of parts, and only rows filed together are compared. A pair of parts that
collects too many fingerprints is split again by the same argument on the bits it leaves open, which
limits a group to 65,536 different fingerprints without losing a link.

Rows filed together are compared block against block. Bit b of a whole block is one packed row of
machine words; XOR with the bit of the other side marks differing rows, and a carry-save counter adds
the marks for 64 rows at a time. A comparison stops once every counter of the block is past the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.components import connected_components, merge_labels
from meridian.llm.text import LOWER, NON_SPACE, hash_spans, text_blocks, word_spans
from meridian.session import materialize

COMPARE_ROWS = 512
CROWDED = 16_384
_LANES = np.uint64(0x0101010101010101)


def _single_spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words with one space after each, so a run of words is one stretch of bytes."""
    word = NON_SPACE[data]
    keep = word.copy()
    keep[1:] |= word[:-1]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    keep[starts] = word[starts]
    return np.where(word, LOWER[data], np.uint8(0x20))[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def _majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row the 64-bit word whose bits are set in over half of the row's hashes; ``first`` has the row borders."""
    counts = np.diff(first)
    out = np.zeros(len(counts), dtype=np.uint64)
    rows = np.flatnonzero(counts)
    if not len(rows):
        return out
    # Eight bits at a time are added in eight byte lanes, at most 255 hashes before the lanes are emptied.
    pieces = -(-counts[rows] // 255)
    row_piece = np.concatenate([[0], np.cumsum(pieces)[:-1]])
    within = np.arange(pieces.sum()) - np.repeat(row_piece, pieces)
    piece_start = np.repeat(first[:-1][rows], pieces) + 255 * within
    need = counts[rows]
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, piece_start)
        votes = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), row_piece, axis=0)
        for lane in range(8):
            out[rows] |= (2 * votes[:, lane] > need).astype(np.uint64) << np.uint64(8 * lane + bit)
    return out


def fingerprints_of(texts: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """One fingerprint per text. Fewer words than a shingle make one shingle; no words give zero."""
    out = np.zeros(len(texts), dtype=np.uint64)
    for block in text_blocks(texts):
        if not len(block.data):
            continue
        data, offsets = _single_spaced(block.data, block.offsets)
        starts, ends, first = word_spans(data, offsets, NON_SPACE)
        words = np.diff(first)
        shingles = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
        borders = np.concatenate([[0], np.cumsum(shingles)])
        row = np.repeat(np.arange(len(words)), shingles)
        begin = first[:-1][row] + np.arange(borders[-1]) - borders[:-1][row]
        last = np.minimum(begin + shingle_words, first[1:][row]) - 1
        out[block.first:block.stop] = _majority(hash_spans(data, starts[begin], ends[last]), borders)
    return out


def simhash_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint long) per row of ``docs``; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = fingerprints_of(batch.column(1), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, fingerprint long")


def _part_pairs(value: Column, width: int) -> Column:
    """The six ways to keep two of four ``width``-bit parts of ``value``, each tagged with its number."""
    part = [F.shiftrightunsigned(value, width * i).bitwiseAND((1 << width) - 1) for i in range(4)]
    return F.array(*[F.struct(F.lit(n).alias("way"), F.shiftleft(part[i], width).bitwiseOR(part[j]).alias("parts"),
                              F.shiftleft(part[k], width).bitwiseOR(part[m]).alias("open"))
                     for n, (i, j) in enumerate(combinations(range(4), 2))
                     for k, m in [sorted(set(range(4)) - {i, j})]])


def close_rows(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (row of left, row of right) of fingerprints at most ``max_bits`` apart."""
    size = len(right)
    padded = np.zeros(-(-size // 64) * 64, dtype=np.uint64)
    padded[:size] = right
    planes = np.packbits(np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T.copy(),
                         axis=1, bitorder="little").view(np.uint64)
    digits = [np.zeros((len(left), planes.shape[1]), dtype=np.uint64) for _ in range(max(max_bits, 1).bit_length())]
    past = np.zeros_like(digits[0])
    live = np.arange(len(left))
    for bit in range(64):
        carry = planes[bit][None, :] ^ (np.uint64(0) - ((left[live] >> np.uint64(bit)) & np.uint64(1)))[:, None]
        for digit in digits:
            digit[...], carry = digit ^ carry, digit & carry
        past |= carry
        if bit % 8 == 7 and bit > 8:
            over = past | _above(digits, max_bits)
            open_rows = ~(over == ~np.uint64(0)).all(axis=1)
            if not open_rows.all():
                live, past = live[open_rows], past[open_rows]
                digits = [d[open_rows] for d in digits]
                if not len(live):
                    return live, live
    near = np.unpackbits((~(past | _above(digits, max_bits))).view(np.uint8), axis=1, bitorder="little")[:, :size]
    rows, columns = np.nonzero(near)
    return live[rows], columns


def _above(digits: list[np.ndarray], limit: int) -> np.ndarray:
    """Bit mask of counters whose value is greater than ``limit``, compared digit by digit from the top."""
    greater, equal = np.zeros_like(digits[0]), ~np.zeros_like(digits[0])
    for i in reversed(range(len(digits))):
        if limit >> i & 1:
            equal = equal & digits[i]
        else:
            greater |= equal & digits[i]
            equal = equal & ~digits[i]
    return greater


def _link_groups(max_bits: int, batch_rows: int = 1 << 18):
    """Links inside runs of rows with one ``parts`` key, as a star around the smallest id of each local class."""
    def stars(groups, prints, ids):
        labels = np.arange(len(ids))
        order = np.argsort(ids, kind="stable")
        groups, prints, ids = groups[order], prints[order], ids[order]
        by_group = np.argsort(groups, kind="stable")
        for i in range(0, len(ids), COMPARE_ROWS):
            here = by_group[i:i + COMPARE_ROWS]
            j = i
            while j < len(ids) and (j == i or groups[by_group[j]] == groups[here[-1]]):
                there = by_group[j:j + COMPARE_ROWS]
                a, b = close_rows(prints[here], prints[there], max_bits)
                merge_labels(labels, here[a], there[b])
                j += COMPARE_ROWS
        linked = np.flatnonzero(labels != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
            held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            if len(held[0]) >= batch_rows:
                cut = int(np.searchsorted(held[0], held[0][-1]))  # the last key may go on in the next batch
                if cut:
                    yield stars(held[0][:cut], held[1][:cut].view(np.uint64), held[2][:cut])
                    held = [x[cut:] for x in held]
        if held is not None and len(held[0]):
            yield stars(held[0], held[1].view(np.uint64), held[2])

    return run


def fingerprint_components(prints: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """(fingerprint, component) for every different fingerprint of ``prints`` (id, fingerprint).

    ``component`` is the smallest id reachable over links of at most ``max_bits`` bits (0 to 2), or null if
    no row of the group has an id.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    different = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    # The fingerprint itself names a row of the search, as an id may be null.
    filed = (different.select(F.col("fingerprint").alias("id"), "fingerprint", F.explode(_part_pairs(F.col("fingerprint"), 16)).alias("p"))
             .select("id", "fingerprint", F.xxhash64("p.way", "p.parts").alias("key"), "p.open"))
    sizes = filed.groupBy("key").count().where(F.col("count") > crowded).select("key", F.lit(True).alias("hot"))
    filed = filed.join(sizes, "key", "left")
    split = F.explode(F.when(F.col("hot"), F.transform(_part_pairs(F.col("open"), 8), lambda p: F.xxhash64("key", p["way"], p["parts"])))
                      .otherwise(F.array("key")))
    keyed = filed.select(split.alias("key"), "fingerprint", "id")
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = keyed.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(_link_groups(max_bits), "u long, v long")
    found = connected_components(links)
    grouped = materialize(different.join(found, different["fingerprint"] == found["node"], "left")
                          .select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("group")))
    return (grouped.join(grouped.groupBy("group").agg(F.min("id").alias("component")), "group")
            .select("fingerprint", "component"))


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                       max_bits: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id of the group of near duplicates, the document itself if it
    has none. Null and empty texts have fingerprint zero and link like any other; other columns of
    ``docs`` are ignored; an empty table gives an empty result. Ids are whole numbers. Rows with a null id
    link like others but never name a group; a group of such rows alone has a null ``component_id``.
    """
    prints = materialize(simhash_fingerprints(docs, id_col, text_col, shingle_words))
    groups = fingerprint_components(prints, max_bits)
    return (prints.join(groups, "fingerprint")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.col("component").alias("component_id")))
