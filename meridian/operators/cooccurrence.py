"""Sums over shared coordinates for every pair of entities: the sparse Gram matrix X^T W X.

Input rows are (entity, coordinate, x, w): entity ``e`` has value ``x`` at ``coordinate`` with a
weight ``w`` (for example users with ratings per film, weighted by 1). For every unordered pair of
entities a < b that share a coordinate the output holds

    sxx = sum w * x_a * x_b,   sxa = sum w * x_a,   sxb = sum w * x_b,   n = shared coordinates

over their shared coordinates. Cosine similarity is ``sxx / (|a| |b|)``; item-based CF needs all
four sums.

Layout. Entities are hashed into blocks of about ``BLOCK_ENTITIES``, and each row is copied once per
partner block. One group holds a pair of blocks, or a chunk of its coordinates where a block has so many
rows that the pair would exceed ``cell_rows``; only pairs with such a block are split. A partition holds
many groups, one after another, so the number of tasks grows with the copied rows and not with the
groups. Inside a group the rows are joined on the coordinate and summed per entity pair with NumPy: as
matrix products over slices of the coordinates where that is cheaper, otherwise as a sliced sparse join.
Partial sums of split pairs are added up in one more aggregation.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import materialize

# Ship this module's task code with each task, so executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Most rows of one group, about 40 MB in a task.
DEFAULT_CELL_ROWS = 500_000
BLOCK_ENTITIES = 1024
#: Copied rows of one partition.
PARTITION_ROWS = 1_000_000
MERGE_SLICE = 4_000_000
DENSE_CELLS = 2_000_000
COLUMNS = ("entity_a", "entity_b", "sxx", "sxa", "sxb", "n", "attr_a", "attr_b")
OUTPUT_SCHEMA = ("entity_a long, entity_b long, sxx double, sxa double, sxb double, n long, "
                 "attr_a double, attr_b double")


def _empty() -> pd.DataFrame:
    return pd.DataFrame({c: pd.Series(dtype="float64" if c in ("sxx", "sxa", "sxb", "attr_a", "attr_b") else "int64")
                         for c in COLUMNS})


def _dense(a, b, ia, ib, ua, ub, same_block):
    """Four matrix products, summed over slices of the coordinates so that memory stays bounded."""
    coords, ca = np.unique(a["coord"].to_numpy(), return_inverse=True)
    cb = np.searchsorted(coords, b["coord"].to_numpy())
    shared = np.flatnonzero(coords[np.minimum(cb, len(coords) - 1)] == b["coord"].to_numpy())
    rows_a, rows_b = np.argsort(ca, kind="stable"), shared[np.argsort(cb[shared], kind="stable")]
    width = max(1, DENSE_CELLS // max(len(ua), len(ub)))
    edges = np.append(np.arange(0, len(coords), width), len(coords))
    cuts_a, cuts_b = np.searchsorted(ca[rows_a], edges), np.searchsorted(cb[rows_b], edges)
    sxx, sxa, sxb, n = np.zeros((4, len(ua), len(ub)))
    for k, low in enumerate(edges[:-1]):
        ra, rb = rows_a[cuts_a[k]:cuts_a[k + 1]], rows_b[cuts_b[k]:cuts_b[k + 1]]
        xa, wa = np.zeros((2, len(ua), edges[k + 1] - low))
        xb = np.zeros((len(ub), edges[k + 1] - low))
        xa[ia[ra], ca[ra] - low] = a["x"].to_numpy()[ra]
        wa[ia[ra], ca[ra] - low] = a["w"].to_numpy()[ra]
        xb[ib[rb], cb[rb] - low] = b["x"].to_numpy()[rb]
        ha, hb = (xa != 0).astype(float), (xb != 0).astype(float)
        xa *= wa
        sxx += xa @ xb.T
        sxa += xa @ hb.T
        sxb += wa @ xb.T
        n += ha @ hb.T
    keep = n > 0
    if same_block:
        keep &= np.triu(np.ones_like(keep, dtype=bool), k=1)
    ra, rb = np.nonzero(keep)
    return ra, rb, sxx[ra, rb], sxa[ra, rb], sxb[ra, rb], n[ra, rb]


def _add_up(key, values):
    """Sum the rows of ``values`` that have equal keys."""
    uniq, inv = np.unique(key, return_inverse=True)
    return uniq, np.stack([np.bincount(inv, weights=column, minlength=len(uniq)) for column in values.T], axis=1)


def _sparse(a, b, ia, ib, ua, ub, same_block):
    """Join on the coordinate in bounded slices and sum per entity pair."""
    left = pd.DataFrame({"coord": a["coord"].to_numpy(), "ia": ia, "xa": a["x"].to_numpy(), "w": a["w"].to_numpy()})
    right = pd.DataFrame({"coord": b["coord"].to_numpy(), "ib": ib, "xb": b["x"].to_numpy()})
    na = left.groupby("coord").size()
    nb = right.groupby("coord").size()
    work = (na * nb.reindex(na.index).fillna(0)).astype(np.int64)
    work = work[work > 0]
    if work.empty:
        return None
    slice_id = pd.Series(np.cumsum(work.to_numpy()) // MERGE_SLICE, index=work.index)
    left = left[left["coord"].isin(work.index)].copy()
    right = right[right["coord"].isin(work.index)].copy()
    left["s"] = slice_id.reindex(left["coord"]).to_numpy()
    right["s"] = slice_id.reindex(right["coord"]).to_numpy()
    width = np.int64(len(ub))
    total = None
    for s in np.unique(left["s"].to_numpy()):
        j = left[left["s"] == s].merge(right[right["s"] == s], on="coord")
        if same_block:
            j = j[j["ia"].to_numpy() < j["ib"].to_numpy()]
        if j.empty:
            continue
        key = j["ia"].to_numpy().astype(np.int64) * width + j["ib"].to_numpy().astype(np.int64)
        w, xa, xb = j["w"].to_numpy(), j["xa"].to_numpy(), j["xb"].to_numpy()
        part = _add_up(key, np.stack([w * xa * xb, w * xa, w * xb, np.ones_like(w)], axis=1))
        total = part if total is None else _add_up(*(np.concatenate(x) for x in zip(total, part)))
    if total is None:
        return None
    key, sums = total
    return key // width, key % width, *sums.T


def _pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    if pdf.empty:
        return _empty()
    same_block = bool(pdf["p"].iloc[0] == pdf["q"].iloc[0])
    a = pdf[pdf["role"] == 0]
    b = a if same_block else pdf[pdf["role"] == 1]
    if a.empty or b.empty:
        return _empty()
    # Entity ids are sorted by np.unique, so index order is id order within a block.
    ua, ia = np.unique(a["entity"].to_numpy(), return_inverse=True)
    ub, ib = np.unique(b["entity"].to_numpy(), return_inverse=True)
    m = a["coord"].nunique()
    merge_rows = int((a.groupby("coord").size() * b.groupby("coord").size()).fillna(0).sum())
    dense_ok = len(ua) * len(ub) * m <= 60 * max(merge_rows, 1)
    found = (_dense if dense_ok else _sparse)(a, b, ia, ib, ua, ub, same_block)
    if found is None or len(found[0]) == 0:
        return _empty()
    ra, rb, sxx, sxa, sxb, n = found
    attr_a = pd.Series(a["attr"].to_numpy(), index=a["entity"].to_numpy()).groupby(level=0).first()
    attr_b = pd.Series(b["attr"].to_numpy(), index=b["entity"].to_numpy()).groupby(level=0).first()
    ea, eb = ua[ra], ub[rb]
    swap = ea > eb
    return pd.DataFrame({
        "entity_a": np.where(swap, eb, ea), "entity_b": np.where(swap, ea, eb),
        "sxx": sxx, "sxa": np.where(swap, sxb, sxa), "sxb": np.where(swap, sxa, sxb),
        "n": np.asarray(n).astype(np.int64),
        "attr_a": np.where(swap, attr_b.reindex(eb).to_numpy(), attr_a.reindex(ea).to_numpy()),
        "attr_b": np.where(swap, attr_a.reindex(ea).to_numpy(), attr_b.reindex(eb).to_numpy()),
    })


def plan_blocks(entities: int, rows: int, parallel: int, cell_rows: int = DEFAULT_CELL_ROWS) -> int:
    """Number of entity blocks: bounded in size, and enough pairs of blocks for all cores unless the input is tiny."""
    spread = math.ceil(math.sqrt(8 * parallel)) if rows > min(cell_rows // 4, 10_000) else 1
    return max(1, math.ceil(entities / BLOCK_ENTITIES), spread)


def plan_groups(block_rows: list[int], parallel: int, cell_rows: int = DEFAULT_CELL_ROWS) -> tuple[list[int], int]:
    """(coordinate chunks of each block, partitions); a pair of blocks has the chunks of its larger one."""
    chunks = [max(1, math.ceil(2 * rows / cell_rows)) for rows in block_rows]
    groups = sum(n * (place + 1) for place, n in enumerate(sorted(chunks)))
    copies = sum(block_rows) * len(block_rows)
    return chunks, min(groups, max(8 * parallel, math.ceil(copies / PARTITION_ROWS)))


def cooccurrence_sums(rows: DataFrame, entity: str, coord: str, x: str, w: str | None = None,
                      attr: str | None = None, cell_rows: int = DEFAULT_CELL_ROWS) -> DataFrame:
    """Pair sums (see module docstring) for entities with long ids; rows must have x != 0.

    ``attr`` names an optional per-entity number (such as its norm) returned as attr_a and attr_b.
    """
    base = rows.select(F.col(entity).cast("long").alias("entity"), F.col(coord).alias("coord"),
                       F.col(x).cast("double").alias("x"),
                       (F.col(w).cast("double") if w else F.lit(1.0)).alias("w"),
                       (F.col(attr).cast("double") if attr else F.lit(None).cast("double")).alias("attr"))
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    sizes = materialize(base.groupBy("entity").agg(F.count(F.lit(1)).alias("n")))
    stats = sizes.agg(F.count(F.lit(1)).alias("entities"), F.sum("n").alias("rows")).first()
    blocks = plan_blocks(stats["entities"], stats["rows"] or 0, parallel, cell_rows)
    block = F.pmod(F.xxhash64("entity"), F.lit(blocks))
    counted = {r["p"]: r["n"] for r in sizes.groupBy(block.alias("p")).agg(F.sum("n").alias("n")).collect()}
    chunks, partitions = plan_groups([counted.get(p, 0) for p in range(blocks)], parallel, cell_rows)
    chunks_of = F.lit(chunks)
    copies = (base.withColumn("_p", block)
              .withColumn("_o", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    split = F.greatest(*[F.get(chunks_of, F.col(c).cast("int")) for c in ("_p", "_o")])
    copies = copies.select(
        "entity", "coord", "x", "w", "attr",
        F.least("_p", "_o").alias("p"), F.greatest("_p", "_o").alias("q"),
        F.pmod(F.xxhash64("coord"), split).alias("c"),
        F.when(F.col("_p") <= F.col("_o"), F.lit(0)).otherwise(F.lit(1)).alias("role"))
    # A fixed partition count keeps adaptive execution from merging these small inputs into a few
    # tasks, since the work grows with pairs, not input bytes.
    copies = copies.repartition(partitions, "p", "q", "c")
    sums = copies.groupBy("p", "q", "c").applyInPandas(_pair_sums, OUTPUT_SCHEMA)
    if max(chunks) > 1:
        sums = sums.groupBy("entity_a", "entity_b").agg(
            F.sum("sxx").alias("sxx"), F.sum("sxa").alias("sxa"), F.sum("sxb").alias("sxb"), F.sum("n").alias("n"),
            F.first("attr_a").alias("attr_a"), F.first("attr_b").alias("attr_b"))
    return sums
