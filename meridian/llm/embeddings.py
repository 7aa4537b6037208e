"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector with its own random hyperplanes and sorts all vectors by the
concatenated bits, so similar vectors tend to stand close together. Only rows inside a bounded window
of that order are compared, by exact cosine, and the verified pairs of all passes are joined into
components. Equal vectors are collapsed beforehand.

A window can miss links inside a group larger than itself, though rarely the group. So the links of a
vector are counted in a last exact step over its component, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.components import connected_components, merge_labels
from meridian.session import materialize

WINDOW_ROWS = 1024
BLOCK_ROWS = 4096
KEY_BITS = 32
#: Passes, and bits beyond those of evenly spread vectors, in which bucket sizes are measured.
MEASURED_PASSES = 3
MEASURED_BITS = 10
#: Share of pairs just above the threshold that all passes together may leave apart.
MISSED = 0.005


def _unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, short ones padded with zeros, and their lengths."""
    sizes = np.diff(np.asarray(vectors.offsets))
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    wide = int(sizes.max(initial=0))
    rows = np.zeros((len(sizes), wide))
    rows[np.arange(wide)[None, :] < sizes[:, None]] = flat
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), sizes


def _pass_keys(passes: int, seed: int, with_vectors: bool = True):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, _ = _unit_rows(batch.column(2))
            for number in range(passes):
                planes = np.random.default_rng([seed, number]).standard_normal((rows.shape[1], KEY_BITS))
                bits = np.packbits(rows @ planes > 0, axis=1).view(">u4").astype(np.int64).ravel()
                kept = ["id", "label", "vector"] if with_vectors else ["label"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(bits), number, dtype=np.int32)), pa.array(bits),
                     *(column for name, column in zip(("id", "label", "vector"), batch.columns) if name in kept)], ["pass", "key", *kept])

    return run


def _window_links(threshold: float, window: int):
    """Stars of rows linked inside a sliding window; blocks of ``window`` rows meet themselves and the next block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for first in range(0, batch.num_rows, window):
                part = batch.slice(first, window)
                rows, sizes = _unit_rows(part.column(3))
                ids = part.column(2).to_numpy()
                group = np.stack([part.column(0).to_numpy(), part.column(1).to_numpy(), sizes])
                if last is not None and last[0].shape[1] == rows.shape[1]:
                    rows, ids, group = (np.concatenate(x, axis=-1 if x[0].ndim == 2 and x[0] is last[2] else 0)
                                        for x in zip(last, (rows, ids, group)))
                old = len(ids) - part.num_rows
                close = rows @ rows[old:].T >= threshold
                for line in group:
                    close &= line[:, None] == line[None, old:]
                order = np.argsort(ids, kind="stable")
                place = np.empty(len(ids), dtype=np.int64)
                place[order] = np.arange(len(ids))
                a, b = np.nonzero(close)
                labels = merge_labels(np.arange(len(ids)), place[a], place[b + old])
                linked = np.flatnonzero(labels != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[order][linked]), pa.array(ids[order][labels[linked]])], ["u", "v"])
                last = rows[old:], ids[old:], group[:, old:]

    return run


def _count_links(threshold: float):
    """Linked vectors per row inside each ``key`` group: rows of side 0 against rows of side 1, or among themselves."""
    def count(table: pa.RecordBatch) -> pa.RecordBatch:
        keys = table.column(0).to_numpy()
        side, ids, copies = (table.column(k).to_numpy() for k in (1, 2, 3))
        rows, sizes = _unit_rows(table.column(4))
        found = np.zeros(len(ids), dtype=np.int64)
        borders = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        for start, stop in zip(borders[:-1], borders[1:]):
            here = np.arange(start, stop)
            left, right = here[side[start:stop] == 0], here[side[start:stop] == 1]
            for i in range(0, len(left), WINDOW_ROWS):
                some = left[i:i + WINDOW_ROWS]
                other = right if len(right) else left
                close = (rows[some] @ rows[other].T >= threshold) & (sizes[some][:, None] == sizes[other][None, :])
                found[some] += close @ copies[other]
                if len(right):
                    found[right] += copies[some] @ close
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], ["id", "found"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(x.num_rows for x in held) >= 2 * BLOCK_ROWS:
                whole = pa.concat_batches(held)
                keys = whole.column(0).to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
                if cut:
                    yield count(whole.slice(0, cut))
                held = [whole.slice(cut)]
        if held:
            yield count(pa.concat_batches(held))

    return run


def window_bits(different: DataFrame, rows_per_label: int, window: int, seed: int) -> float:
    """How many hash bits two vectors must agree on to stand within one window of their label's order.

    Evenly spread vectors halve with every bit. Where they share a direction, bits part them less, so the size of the
    bucket that a row shares with others is measured for longer and longer prefixes of a few passes' keys.
    """
    even = max(0, math.ceil(math.log2(max(rows_per_label, 1) / window)) + 1)
    if not even:
        return 0
    longest = min(KEY_BITS, even + MEASURED_BITS)
    keys = different.select("node", "label", "vector").mapInArrow(_pass_keys(MEASURED_PASSES, seed, with_vectors=False), "pass int, key long, label long")
    cells = keys.groupBy("pass", "label", F.shiftright("key", KEY_BITS - longest).alias("prefix")).agg(F.count("*").alias("n"))
    prefixes = cells.select("pass", "label", "n", "prefix", F.explode(F.sequence(F.lit(even), F.lit(longest))).alias("bits"))
    buckets = prefixes.groupBy("pass", "label", "bits", F.expr(f"shiftright(prefix, {longest} - bits)").alias("prefix")).agg(F.sum("n").alias("n"))
    sizes = dict(buckets.groupBy("bits").agg(F.sum(F.col("n").cast("double") * F.col("n")) / F.sum("n")).collect())
    for bits in range(even, longest + 1):
        if sizes[bits] <= window / 2:
            return bits
    step = max(0.1, math.log2(sizes[even] / sizes[longest]) / max(1, longest - even))
    return longest + math.log2(2 * sizes[longest] / window) / step


def passes_needed(bits: float, threshold: float, missed: float = MISSED) -> int:
    """Passes after which a pair at ``threshold`` has agreed on ``bits`` hash bits with probability 1 - ``missed``.

    Two vectors agree on one bit with probability 1 - angle / pi.
    """
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return max(2, math.ceil(math.log(missed) / math.log(1 - min(together, 0.999))))


def embedding_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                         threshold: float = 0.93, window: int = WINDOW_ROWS, seed: int = 17) -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    Vectors link when their labels are equal and their cosine is at least ``threshold``. ``n_links``
    counts the other vectors linked directly; ``component_id`` is the smallest id reachable over
    links; ``kept`` marks the vector that stands for its component. Vectors that are null, empty,
    zero or hold null or non-finite numbers, and vectors without a label, link with nothing. Vectors
    of different lengths never link. Ids are whole numbers; other columns are ignored. Vectors with a
    null id link like others but never name a component; one of such vectors alone has a null
    ``component_id``, and all of them are kept.
    """
    spark = vectors.sparkSession
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    fit = F.coalesce(F.expr("label is not null and size(vector) > 0") & (size > 0) & (size < float("inf")), F.lit(False))
    usable = (rows.where(fit).withColumn("label", F.xxhash64("label"))
              .select("id", "label", "vector", F.xxhash64("label", "vector").alias("same")))
    equal = ["same", "label", "vector"]
    different = materialize(usable.groupBy(*equal).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                            .withColumn("node", F.monotonically_increasing_id()))
    most = different.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    passes = passes_needed(window_bits(different, most[0] or 0, window, seed), threshold)
    tasks = max(1, math.ceil((most[1] or 0) * passes / (64 * window)))
    kind = different.schema["vector"].dataType.simpleString()
    ordered = (different.select(F.col("node").alias("id"), "label", "vector")
               .mapInArrow(_pass_keys(passes, seed), f"pass int, key long, id long, label long, vector {kind}")
               .repartitionByRange(tasks, "pass", "label", "key", "id").sortWithinPartitions("pass", "label", "key", "id"))
    links = ordered.select("pass", "label", "id", "vector").mapInArrow(_window_links(threshold, window), "u long, v long")
    components = materialize(connected_components(links))

    members = different.join(components, "node")
    blocks = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = (members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    pairs = placed.select(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("key"),
                          (F.col("block") > F.col("other")).cast("int").alias("side"), "node", "copies", "vector")
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (pairs.repartition(shuffles, "key").sortWithinPartitions("key").mapInArrow(_count_links(threshold), "id long, found long")
               .groupBy(F.col("id").alias("node")).agg(F.sum("found").alias("found")))
    names = members.groupBy("component").agg(F.min("first").alias("name"))
    named = components.join(names, "component").join(counted, "node").select("node", "name", "found", F.lit(True).alias("linked"))
    classes = (different.join(named, "node", "left")
               .select(*equal, F.when(F.col("linked"), F.col("name")).otherwise(F.col("first")).alias("component"),
                       (F.coalesce("found", "copies") - 1).alias("n_links")))
    found = usable.join(classes, equal).select("id", "n_links", "component")
    alone = rows.where(~fit).select("id", F.lit(0).alias("n_links"), F.col("id").alias("component"))
    return (found.unionByName(alone)
            .select(F.col("id").alias(id_col), F.col("n_links").cast("long").alias("n_links"), F.col("component").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
