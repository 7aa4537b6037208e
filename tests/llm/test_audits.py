"""Hash proofs and source divergence against brute force, on small made-up tables."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meridian.llm.divergence import source_divergence
from meridian.llm.merkle import fold, merkle_manifest, proof_digest, record_digest

SCHEMA = "doc_id long, text string, lang string, source string, tree int, digest int, term int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_tree(leaves, arity):
    """The root of ``leaves`` and the siblings (left, right) of each leaf, level by level."""
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    paths = [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i:i + arity] for i in range(0, len(nodes), arity)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
        nodes = [(digest(*[d for d, _ in run]), [leaf for _, below in run for leaf in below]) for run in runs]
    return nodes[0][0], paths


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_brute_force(spark, arity):
    groups = {None: 2, "": 1, "a": 28, "é": 4, "b": 9}
    rows = [(100 * g + i, f"Zeile\n{i}", source) for g, (source, n) in enumerate(groups.items()) for i in range(n)]
    rows += [(None, None, "a"), (None, "x", "a"), (7, "twice", "a"), (7, "twice", "a")]
    table = spark.createDataFrame([(i, t, "x", s, 0, 0, 0) for i, t, s in rows], SCHEMA).repartition(5)
    found = merkle_manifest(table, record_digest(F.col("doc_id"), F.col("text")), F.col("source"), F.col("doc_id"),
                            {"doc_id": F.col("doc_id")}, arity)
    changed = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")), fold(F.col("leaf"), F.col("path")),
                           fold(F.sha2(F.lit("other"), 256), F.col("path")) == F.col("root"))
    trees = {}
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        leaves = sorted((i is not None, i or 0, leaf_of((i, t)), i) for i, t, s in rows if s == source)
        trees[source] = (leaves, *hash_tree([leaf for _, _, leaf, _ in leaves], arity))
    root, tops = hash_tree([subroot for _, subroot, _ in trees.values()], arity)
    expected = [(i, leaf, subroot, root, digest(*[a + b for a, b in path + top]), root, False)
                for (leaves, subroot, paths), top in zip(trees.values(), tops) for (_, _, leaf, i), path in zip(leaves, paths)]
    assert sorted(map(tuple, changed.collect()), key=str) == sorted(expected, key=str)


def test_manifest_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([(1, "only", "x", None, 0, 0, 0)], SCHEMA)

    def manifest(rows):
        return merkle_manifest(rows, record_digest(F.col("text")), F.col("source"), F.col("doc_id"), {"doc_id": F.col("doc_id")})

    row = manifest(table).first()
    assert row.leaf == row.subroot == row.root == leaf_of(("only",)) and row.path == []
    assert manifest(table.limit(0)).collect() == []


def divergence_by_hand(rows, min_docs, top_terms):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, source in uses:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for at, s in uses if at == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        own, whole = shares(uses[lang, source]), shares(sum((uses[lang, s] for s in sources), Counter()))
        parts = {"pair": [(sum(abs(own[t] - p) for t, p in shares(uses[lang, s]).items()), s) for s in sources if s != source],
                 "term": [(own[t] - whole[t], t) for t in kept if uses[lang, source][t] and own[t] > whole[t]]}
        for part, found in parts.items():
            ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:top_terms if part == "term" else None]
            out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return out


def test_divergence_equals_brute_force(spark, prose):
    rows = [(prose(i, 12) + [" Straße, ÉTÉ!", " the THE the", ""][i % 3], ["en", "de", None][i % 2], f"s{i % 5}") for i in range(60)]
    rows += [(None, "en", "silent"), ("", None, None), ("river River", "fr", "alone"), ("stone", "en", None)] + [("the stone", "en", "s0")] * 9
    table = spark.createDataFrame([(i, t, lang, s, 0, 0, 0) for i, (t, lang, s) in enumerate(rows)], SCHEMA)
    found = source_divergence(table, min_docs=3, top_terms=4).collect()
    assert sorted(map(tuple, found)) == sorted(divergence_by_hand(rows, 3, 4))
    assert source_divergence(table.limit(0)).collect() == []


def test_divergence_without_kept_terms(spark):
    table = spark.createDataFrame([(1, "a b", "en", "x", 0, 0, 0), (2, "c", "en", "y", 0, 0, 0)], SCHEMA)
    assert sorted(map(tuple, source_divergence(table).collect())) == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]
