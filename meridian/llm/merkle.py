"""A tree of hashes over a dataset, with a proof for every row.

Every row is a leaf. Leaves of one group form a tree in a fixed order, and the groups' roots form one more
tree, whose root stands for the whole dataset. At every level a node finds the others of its run by an
equijoin on their computed places, and the first of each run emits the parent. The way back down hands
each node the siblings on its path, so a row's proof comes without looking at other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import store

ARITY = 3
_POSITION_BITS = 33  # monotonically_increasing_id holds the partition above and the row's position below this bit.


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record as hex text: each value as ``length:value`` in UTF-8 bytes, a null as ``-``."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, their place from 0 within their tree, and the tree's ``size``.

    Places come from a global sort and small counts per (partition, tree), so a tree may span many tasks.
    """
    rows = store(rows.withColumn("tie", F.monotonically_increasing_id()).orderBy("tree", *order, "tie").drop("tie")
                 .withColumn("at", F.monotonically_increasing_id()), "merkle-order")
    rows = rows.withColumn("part", F.shiftright("at", _POSITION_BITS))
    counts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    starts = counts.select("tree", "part", "first", before.alias("before"), F.sum("n").over(whole).alias("size"))
    return store(rows.join(starts, ["tree", "part"]).withColumn("at", F.col("at") - F.col("first") + F.col("before"))
                 .select("tree", "at", "size", "digest", "row"), "merkle-leaves")


def _runs(nodes: DataFrame, arity: int) -> DataFrame:
    """Parents of ``nodes``: tree, at, size, digest and the run of ``members`` below each."""
    slot = F.col("at") % arity
    member = F.struct("digest", "row")
    runs = nodes.where(slot == 0).select("tree", "at", "size", F.array(member).alias("members"))
    for offset in range(1, arity):
        sibling = nodes.where(slot == offset).select("tree", (F.col("at") - offset).alias("at"), member.alias("sibling"))
        runs = (runs.join(sibling, ["tree", "at"], "left")
                .withColumn("members", F.when(F.isnull("sibling"), F.col("members"))
                            .otherwise(F.array_append("members", F.col("sibling")))).drop("sibling"))
    return runs.select("tree", F.expr(f"at div {arity}").alias("at"), F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
                       F.sha2(F.concat_ws("", F.col("members.digest")), 256).alias("digest"), "members")


def _grow(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, lowest first, and the roots (tree, height, digest)."""
    nodes = leaves
    largest = nodes.agg(F.max("size")).first()[0] or 0
    roots = nodes.where("size = 1").select("tree", F.lit(0).alias("height"), "digest")
    levels = []
    while largest > 1:
        levels.append(store(_runs(nodes.where("size > 1"), arity), "merkle-level"))
        nodes = levels[-1].select("tree", "at", "size", "digest", F.lit(None).cast("int").alias("row"))
        roots = roots.unionByName(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
        largest = -(-largest // arity)
    return levels, roots


def _descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """Every leaf's digest and row with its path: the siblings left and right of it, level by level up to the root.

    ``tops`` gives, by tree and the tree's height, the path above a tree and further columns for its leaves.
    """
    shared = [c for c in tops.columns if c not in ("tree", "height")]
    slot = F.col("slot")
    others = F.greatest(F.size("members") - slot - 1, F.lit(0))
    step = F.struct(F.array_join(F.slice("members.digest", F.lit(1), slot), "").alias("left"),
                    F.array_join(F.slice("members.digest", slot + 2, others), "").alias("right"))
    found = leaves.where("size = 1").join(tops.where("height = 0"), "tree").select("digest", "row", *shared)
    above = None
    for height in reversed(range(len(levels))):
        roots = tops.where(F.col("height") == height + 1).select("tree", F.lit(0).cast("long").alias("at"), *shared)
        above = roots if above is None else above.unionByName(roots)
        nodes = (levels[height].select("tree", "at", "members", F.posexplode("members").alias("slot", "member"))
                 .withColumn("step", step).drop("members").join(above, ["tree", "at"])
                 .withColumn("at", F.col("at") * arity + slot).withColumn("path", F.concat(F.array("step"), "path")))
        if height:
            above = store(nodes.select("tree", "at", *shared), "merkle-paths")
    return found.unionByName(nodes.select("member.*", *shared)) if levels else found


def merkle_manifest(rows: DataFrame, leaf: Column, group: Column, order: Column, carried: dict[str, Column],
                    arity: int = ARITY) -> DataFrame:
    """One row per row of ``rows``: the ``carried`` columns, leaf, subroot, root and path.

    ``leaf`` is a row's digest. The rows of a group stand in ascending ``order``, nulls first, and make a tree with
    ``subroot`` on top: every ``arity`` nodes in a row, or what is left of them, give the digest of their digests
    until one node remains. The subroots, ordered by group as text with null first, make the tree of ``root`` likewise.
    ``path`` lists the siblings left and right of the row's node at each level; ``fold`` and ``proof_digest`` read it.

    Rows equal in group and order are told apart by their leaves, so their order in the input does not matter.
    An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("+"), group.cast("string")), F.lit(""))
    named = F.struct(*[column.alias(name) for name, column in carried.items()])
    leaves = _placed(rows.select(tree.alias("tree"), order.alias("order"), leaf.alias("digest"), named.alias("row")), ["order", "digest"])
    levels, subroots = _grow(leaves, arity)
    tops = _placed(subroots.select(F.lit("").alias("tree"), "digest", F.struct("tree", "height").alias("row")), ["row"])
    top_levels, root = _grow(tops, arity)
    end = root.select("tree", "height", F.col("digest").alias("root"),
                      F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("path"))
    above = store(_descend(tops, top_levels, end, arity)
                  .select("row.*", F.col("digest").alias("subroot"), "root", "path"), "merkle-tops")
    return _descend(leaves, levels, above, arity).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
