"""Assign rows to shards of bounded size by extendible hashing.

A shard is a prefix of hash bits. All rows start under the empty prefix, and only a shard above the
byte limit splits on the next bit, so shard sizes follow the data and a later split moves no other
shard's rows. Sizes are summed for many prefix lengths in one pass over small per-prefix totals;
rows are only looked at again where even the longest prefix of that pass is above the limit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import materialize

SHARD_BYTES = 8 << 20
HASH_BITS = 64


def _bits(number):
    return F.lpad(F.bin(number), HASH_BITS, "0")


def _directory(rows: DataFrame, first: int, last: int, max_bytes: int) -> DataFrame:
    """(cell, shard, shard_bytes, shard_rows) for each ``last``-bit prefix whose rows have found a shard."""
    cells = rows.groupBy(F.substring("bits", 1, last).alias("cell")).agg(F.sum("n_bytes").alias("b"), F.count("*").alias("n"))
    prefixes = cells.select("cell", "b", "n", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("depth")).select(
        "cell", "b", "n", F.expr("substring(cell, 1, depth)").alias("shard"))
    closed = (prefixes.groupBy("shard").agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
              .where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1)))
    return (prefixes.join(closed, "shard").groupBy("cell")
            .agg(F.min_by(F.struct("shard", "shard_bytes", "shard_rows"), F.length("shard")).alias("s")).select("cell", "s.*"))


def extendible_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      max_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per row of ``docs``: its id, n_bytes, shard, shard_depth, shard_bytes and shard_rows.

    ``shard`` is the prefix of hash bits, an empty string if everything fits one shard. No shard is
    above ``max_bytes`` unless it holds a single larger row. Rows that share one id, or a null id,
    hash alike; where they alone pass the limit they are told apart by bits of their position. A null
    text has no bytes; an empty table gives an empty result; other columns are ignored.
    """
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        _bits(F.xxhash64(F.col(id_col))).alias("bits")))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    first, last = 0, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + 4
    placed = None
    while True:
        directory = _directory(rows, first, last, max_bytes)
        looked_up = materialize(rows.withColumn("cell", F.substring("bits", 1, last)).join(directory, "cell", "left"))
        done = looked_up.where("shard is not null").select("id", "n_bytes", "shard", "shard_bytes", "shard_rows")
        placed = done if placed is None else placed.unionByName(done)
        rows = looked_up.where("shard is null").select("id", "n_bytes", "bits")
        if rows.isEmpty():
            break
        first, last = last + 1, last + 8
        if last > HASH_BITS and first <= HASH_BITS + 1:
            # Only rows with equal hashes are left together; the stored row position tells them apart.
            rows = materialize(rows.withColumn("bits", F.concat("bits", _bits(F.xxhash64(F.monotonically_increasing_id())))))
    return placed.select(F.col("id").alias(id_col), "n_bytes", "shard", F.length("shard").alias("shard_depth"),
                         "shard_bytes", "shard_rows")


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one ``shard=...`` folder for each shard; ids must be unique."""
    named = shards.select(id_col, F.concat(F.lit("b"), "shard").alias("shard"))
    docs.drop("shard").join(named, id_col).repartition("shard").write.partitionBy("shard").parquet(path)
