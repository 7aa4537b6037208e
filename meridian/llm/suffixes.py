"""Remove long passages that occur more than once in a corpus, found with suffix arrays.

A suffix array over a whole corpus would not fit anywhere, so the text is dealt into shards by content.
Every stretch of ``min_bytes`` holds the 32 bytes with the smallest hash in it. With the half of the
stretch that lies on their longer side, these make its anchor. Equal stretches have equal anchors, so all
places with one anchor go to one shard, each with just the text that its stretches cover. Anchors that
occur once cannot lie in a repeat and go nowhere, and equal pieces of text travel once, with their number.

Each shard sorts all suffixes of its pieces by Larsson and Sadakane's doubling and measures the common
prefixes of neighbours by Kasai's rule. An anchor with too much text for one shard is split over
several; their sorted stretches are then merged by looking up one's in the others'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.text import concat_ranges, hash_spans, text_blocks
from meridian.session import materialize, store

MIN_BYTES = 400
ANCHOR_BYTES = 32
#: Text of one shard. Positions then fit 21 bits, which keeps the sorts to one machine word per suffix.
SHARD_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def anchored_pieces(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """(row, first start, number of starts, anchor hash, bytes from first start to smallest hash) of the stretches of each row."""
    window = min_bytes - ANCHOR_BYTES + 1
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < min_bytes:
        return empty, empty, empty, empty.astype(np.uint64), empty
    grams = data.astype(np.uint64) + np.uint64(1)
    for k in range(ANCHOR_BYTES.bit_length() - 1):
        step = 1 << k
        grams = grams[:-step] * (_MIX + np.uint64(2 * k)) + grams[step:]
        grams ^= grams >> np.uint64(29)
    grams *= _MIX
    # The position in the low bits makes the first of equal hashes the smallest.
    low = np.uint64((1 << max(len(data).bit_length(), 1)) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    anchor = (least & low).astype(np.int64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = rows[:len(anchor)] == rows[min_bytes - 1:min_bytes - 1 + len(anchor)]
    change = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (rows[1:len(anchor)] != rows[:len(anchor) - 1])])
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, len(anchor)))
    first, count = first[inside[first]], count[inside[first]]
    reach, half = anchor[first] - first, (min_bytes - ANCHOR_BYTES) // 2
    before = np.clip(reach - half + 1, 0, count)
    at = np.concatenate([anchor[first] - half, anchor[first]])
    first, count = np.concatenate([first, first + before]), np.concatenate([before, count - before])
    reach = np.concatenate([reach, reach - before])
    some = count > 0
    first, count, reach, at = first[some], count[some], reach[some], at[some]
    return rows[first], first, count, hash_spans(data, at, at + half + ANCHOR_BYTES), reach


def suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``text`` in the order of their suffixes, and the rank of each, compared to ``depth`` bytes at least."""
    size = len(text)
    bits = np.uint64(max(size.bit_length(), 1))
    if 3 * int(bits) > 64:
        raise ValueError("the text is too long for one shard")
    index = np.arange(size, dtype=np.uint64)
    mask = (np.uint64(1) << bits) - np.uint64(1)
    padded = np.concatenate([text, np.zeros(4, np.uint8)]).astype(np.uint64)
    known = 4
    key = (padded[:size] << np.uint64(24)) | (padded[1:size + 1] << np.uint64(16)) | (padded[2:size + 2] << np.uint64(8)) | padded[3:size + 3]
    order = np.sort((key << bits) | index)
    rank = np.empty(size, dtype=np.uint64)
    place = (order & mask).astype(np.int64)
    array = place.copy()
    group = np.concatenate([[True], (order[1:] >> bits) != (order[:-1] >> bits)])
    start = np.maximum.accumulate(np.where(group, np.arange(size), 0))
    rank[place] = start
    # Only groups of suffixes that are still equal are sorted again, by the rank of what follows.
    open_ = np.flatnonzero(~(group & np.append(group[1:], True)))
    while known < depth and len(open_):
        place = array[open_]
        after = np.zeros(len(place), dtype=np.uint64)
        follows = place + known < size
        after[follows] = rank[place[follows] + known] + np.uint64(1)
        order = np.sort((rank[place] << (bits + bits)) | (after << bits) | place.astype(np.uint64))
        place = (order & mask).astype(np.int64)
        array[open_] = place
        group = np.concatenate([[True], (order[1:] >> bits) != (order[:-1] >> bits)])
        rank[place] = open_[np.maximum.accumulate(np.where(group, np.arange(len(place)), 0))]
        open_ = open_[~(group & np.append(group[1:], True))]
        known *= 2
    return array, rank.astype(np.int64)


def common_prefixes(text: np.ndarray, array: np.ndarray, most: int, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``array``, counted up to ``most``.

    Only the ``count`` suffixes from each position of ``begin`` are measured; the others get 0. By Kasai's
    rule the next position of the text shares at most one byte less than this one, so little is compared
    twice. All ranges take their steps side by side.
    """
    padded = np.concatenate([text, np.zeros(most + 16, np.uint8)])
    words = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    before = np.full(len(text), -1, dtype=np.int64)
    before[array[1:]] = array[:-1]
    shared = np.zeros(len(text), dtype=np.int64)
    longest = np.argsort(-count, kind="stable")
    begin, ranges = begin[longest], np.searchsorted(-count[longest], -np.arange(count.max(initial=0)), "left")
    running = np.zeros(len(begin), dtype=np.int64)
    for step, going in enumerate(ranges):
        here, running = begin[:going] + step, running[:going]
        other = before[here]
        live = np.flatnonzero((other >= 0) & (running < most))
        while len(live):
            differ = words[here[live] + running[live]] ^ words[other[live] + running[live]]
            lowest = differ & (np.uint64(0) - differ)
            same = np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
            running[live] += same
            live = live[(same == 8) & (running[live] < most)]
        running[other < 0] = 0
        shared[here] = np.minimum(running, most)
        running = np.maximum(shared[here] - 1, 0)
    return shared[array]


def repeated_starts(pieces: list[bytes], starts: np.ndarray, copies: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """(piece, start, repeated, first of its kind) for every stretch of every piece of a shard.

    ``starts`` says how many stretches begin in each piece, and ``copies`` how often the piece occurs.
    """
    # Four bytes that occur nowhere else part the pieces, so no suffix matches across a border.
    parts = [x for n, piece in enumerate(pieces) for x in (piece, b"\xff" + n.to_bytes(3, "big"))]
    text = np.frombuffer(b"".join(parts), dtype=np.uint8)
    sizes = np.array([len(p) + 4 for p in pieces])
    array, _ = suffix_array(text, min_bytes)
    kind = np.empty(len(text), dtype=np.int64)
    begin = np.cumsum(sizes) - sizes
    kind[array] = np.cumsum(common_prefixes(text, array, min_bytes, begin, starts) < min_bytes)
    kind = kind[concat_ranges(begin, starts)]
    piece = np.repeat(np.arange(len(pieces)), starts)
    places = np.bincount(kind, weights=copies[piece])
    first = np.zeros(len(kind), dtype=bool)
    first[np.unique(kind, return_index=True)[1]] = True
    return piece, np.arange(len(kind)) - np.repeat(np.cumsum(starts) - starts, starts), places[kind] > 1, first


def _runs(piece: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring starts: (piece, first, last)."""
    if not len(piece):
        return piece, start, start
    edge = np.concatenate([[True], (piece[1:] != piece[:-1]) | (start[1:] != start[:-1] + 1)])
    first = np.flatnonzero(edge)
    return piece[first], start[first], start[np.append(first[1:], len(piece)) - 1]


#: Kinds of stretches that a split shard hands on, sorted by hash.
_KIND = np.dtype([("stretch", "<u8"), ("content", "<i8"), ("start", "<i4")])


def _search_shards(min_bytes: int):
    """Runs of repeated starts, shard by shard, and the sorted stretches of shards that hold a part of an anchor's text."""
    def search(table: pa.RecordBatch) -> pa.RecordBatch:
        anchor, content, starts, copies, shards, reach = (table.column(k).to_numpy() for k in range(1, 7))
        pieces = table.column(7).to_pylist()
        piece, start, repeated, first = repeated_starts(pieces, starts, copies, min_bytes)
        run, begin, end = _runs(piece[repeated], start[repeated])
        ask = np.flatnonzero(first & (shards[piece] > 1))
        piece, start = piece[ask], start[ask]
        flat = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes = np.array([len(p) for p in pieces])
        at = (np.cumsum(sizes) - sizes)[piece] + start
        kinds = np.empty(len(at), dtype=_KIND)
        kinds["stretch"], kinds["content"], kinds["start"] = hash_spans(flat, at, at + min_bytes), content[piece], start
        # Equal stretches lie equally far before their anchor, so lists of different distance never meet.
        part = (reach[piece] - start) // 8 * 1_000_003 + (kinds["stretch"] % ((shards[piece] + 7) // 8).astype(np.uint64)).astype(np.int64)
        order = np.lexsort((kinds["stretch"], part, anchor[piece]))
        kinds, part, owner = kinds[order], part[order], anchor[piece][order]
        edge = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])) if len(part) else part
        lists = [kinds[i:j].tobytes() for i, j in zip(edge, np.append(edge[1:], len(kinds)))]
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([anchor[run], owner[edge]])), pa.array(np.concatenate([content[run], part[edge]])),
            pa.array(np.concatenate([begin, edge])), pa.array(np.concatenate([end, edge])),
            pa.array([None] * len(run) + lists, type=pa.binary())], ["anchor", "content", "first", "last", "kinds"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small shards are searched together. The last one may go on in the next batch, so it waits apart.
        whole, size, last, more = [], 0, [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            shard = batch.column(0).to_numpy()
            lengths = np.diff(np.frombuffer(batch.column(7).buffers()[1], np.int32)[batch.column(7).offset:][:batch.num_rows + 1])
            borders = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
            for i, j in zip(borders, np.append(borders[1:], batch.num_rows)):
                if last and last[-1].column(0)[0].as_py() != shard[i]:
                    if whole and size + more > SHARD_BYTES:
                        yield search(pa.concat_batches(whole))
                        whole, size = [], 0
                    whole += last
                    size, last, more = size + more, [], 0
                last.append(batch.slice(i, j - i))
                more += int(lengths[i:j].sum()) + 4 * int(j - i)
        if whole and size + more > SHARD_BYTES:
            yield search(pa.concat_batches(whole))
            whole = []
        if whole or last:
            yield search(pa.concat_batches(whole + last))

    return run


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of starts whose stretch another shard of the same anchor holds too; rows come sorted by anchor and part."""
    def merge(anchor: int, lists: list[bytes]) -> pa.RecordBatch:
        kinds = np.frombuffer(b"".join(lists), dtype=_KIND)
        everywhere = np.sort(kinds["stretch"])
        places = np.searchsorted(everywhere, kinds["stretch"], "right") - np.searchsorted(everywhere, kinds["stretch"], "left")
        found = np.sort(kinds[places > 1], order=["content", "start"])
        content, first, last = _runs(found["content"], found["start"].astype(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(content), anchor)), pa.array(content), pa.array(first), pa.array(last)],
                                          ["anchor", "content", "first", "last"])

    key, held = None, []
    for batch in batches:
        for anchor, part, kinds in zip(*(c.to_pylist() for c in batch.columns)):
            if key != (anchor, part):
                if len(held) > 1:
                    yield merge(key[0], held)
                key, held = (anchor, part), []
            held.append(kinds)
    if len(held) > 1:
        yield merge(key[0], held)


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(row, start, stop) of byte ranges of ``docs`` (row, text) that a repeated stretch covers; they may overlap.

    ``row`` is a whole number and never null. Rows may share it if their texts are equal.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                row, first, count, anchor, reach = anchored_pieces(block.data, block.offsets, min_bytes)
                content = hash_spans(block.data, first, first + count + min_bytes - 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(block.first + row)), pa.array(first - block.offsets[row]), pa.array(count),
                    pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(reach)],
                    ["row", "at", "starts", "anchor", "content", "reach"])

    places = store(docs.where(F.octet_length("text") >= min_bytes).select("row", "text")
                         .mapInArrow(find, "row long, at long, starts long, anchor long, content long, reach long"), "passage-places")
    pieces = places.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row", "at", "starts", "reach")).alias("p"))
    anchors = (pieces.groupBy("anchor").agg(F.sum("copies").alias("n"), F.sum(F.col("p.starts") + min_bytes + 3).alias("b"))
               .where("n > 1").select("anchor", F.ceil(F.col("b") / SHARD_BYTES).cast("int").alias("shards")))
    wanted = (pieces.join(anchors, "anchor").groupBy("p.row")
              .agg(F.collect_list(F.struct("anchor", "content", "copies", "shards", "p.at", "p.starts", "p.reach")).alias("wanted")))
    # Rows that share a key have the same text, and one of them is enough to search it.
    texts = (docs.join(wanted, "row").dropDuplicates(["row"]).select(F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("w"))
             .select(F.xxhash64("w.anchor", F.pmod("w.content", "w.shards")).alias("shard"), "w.anchor", "w.content", "w.starts", "w.copies",
                     "w.shards", "w.reach",
                     F.substring("text", F.col("w.at").cast("int") + 1, (F.col("w.starts") + min_bytes - 1).cast("int")).alias("text")))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(texts.repartition(tasks, "shard").sortWithinPartitions("shard")
                        .mapInArrow(_search_shards(min_bytes), "anchor long, content long, first long, last long, kinds binary"))
    split = found.where("kinds is not null").select("anchor", F.col("content").alias("part"), "kinds")
    merged = (split.repartition(tasks, "anchor", "part").sortWithinPartitions("anchor", "part")
              .mapInArrow(_merge_shards, "anchor long, content long, first long, last long"))
    runs = found.where("kinds is null").drop("kinds").unionByName(merged)
    return places.join(runs, ["anchor", "content"]).select(
        "row", (F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.col("last") + min_bytes).alias("stop"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES,
                   min_words: int = 0) -> DataFrame:
    """One row per document: its id, n_bytes, ``removed`` (start and stop of each cut, in bytes) and ``kept``.

    Every byte goes that lies in a stretch of ``min_bytes`` which also starts anywhere else, in the same
    document or another; all copies lose it. Runs of such bytes with fewer than ``min_words`` words stay. ``kept`` joins the remaining bytes, as binary, since a cut
    may part a character. Null and empty texts keep nothing and lose nothing; an empty table gives an
    empty result; other columns are ignored. Ids may be null or occur more than once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # A key made from the row itself stays the same when the table is read again, so no copy of the texts is stored.
    rows = rows.withColumn("row", F.xxhash64("id", "text"))
    cuts = repeated_passages(rows.select("row", "text"), min_bytes).groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("cuts"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, kept = batch.column(1), [], []
            for row, found in enumerate(batch.column(2).to_pylist()):
                merged: list[dict[str, int]] = []
                for x in found or ():
                    if merged and x["start"] <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], x["stop"])
                    else:
                        merged.append(x)
                text, at, parts = texts[row].as_py(), 0, []
                if min_words:
                    merged = [x for x in merged if len(text[x["start"]:x["stop"]].split()) >= min_words]
                for x in merged:
                    parts.append(text[at:x["start"]])
                    at = x["stop"]
                removed.append(merged)
                kept.append(b"".join([*parts, text[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t.as_py()) for t in texts], type=pa.int64()),
                                              pa.array(removed, type=span), pa.array(kept, type=pa.binary())], ["id", "n_bytes", "removed", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.join(cuts, "row", "left").select("id", F.col("text").cast("binary").alias("text"), "cuts")
            .mapInArrow(cut, f"id {kind}, n_bytes long, removed array<struct<start:bigint,stop:bigint>>, kept binary")
            .withColumnRenamed("id", id_col))
