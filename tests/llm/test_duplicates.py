"""Near-duplicate and repeated-passage operators against brute force on small made-up tables."""

import itertools
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from meridian.llm import suffixes
from meridian.llm.embeddings import embedding_duplicates
from meridian.llm.simhash import fingerprint_components, simhash_duplicates


def components(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(ids, 2):
        if linked(a, b):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_simhash_groups(documents, prose):
    long = prose(1, 900)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "one two"), (7, long), (8, long), (9, long + " more"),
            (10, "A  b\tc\nd é"), (11, "a b c d é")] + [(20 + i, prose(i, 30)) for i in range(2, 12)]
    prints = {i: fingerprint(t) for i, t in rows}
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_duplicates(documents(rows)).collect()}
    assert found == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert simhash_duplicates(documents(rows).limit(0)).count() == 0


def test_simhash_groups_rows_without_id(documents, prose):
    same, alone = prose(1, 60), prose(2, 60)
    rows = [(None, same), (7, same), (5, same), (None, alone), (9, prose(3, 60))]
    found = [(r.doc_id, r.component_id) for r in simhash_duplicates(documents(rows)).collect()]
    assert sorted(found, key=str) == sorted([(None, 5), (7, 5), (5, 5), (None, None), (9, 9)], key=str)


def test_crowded_fingerprints_lose_no_link(spark):
    chance = np.random.default_rng(2)
    prints = {i: int(sum(1 << int(b) for b in chance.integers(0, 63, 3))) for i in range(150)}
    table = spark.createDataFrame(list(prints.items()), "id long, fingerprint long")
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    for crowded in (2, 10_000):
        found = {r.fingerprint: r.component for r in fingerprint_components(table, 2, crowded).collect()}
        assert all(found[prints[i]] == expected[i] for i in prints)


def test_vector_links(spark):
    chance = np.random.default_rng(3)
    centres = chance.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.15 * chance.standard_normal(16)).tolist(), i % 2) for i in range(240)]
    rows += [(300 + i, rows[5][1], 1) for i in range(30)]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, [None, 1.0], 1), (404, rows[5][1], None), (405, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("x"))
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}

    def linked(a, b):
        return label[a] == label[b] and unit[a] @ unit[b] >= 0.93

    groups = components(list(unit), linked)
    found = {r.vec_id: r for r in embedding_duplicates(table).collect()}
    assert len(found) == len(rows) + len(odd)
    for i in unit:
        assert found[i].n_links == sum(linked(i, j) for j in unit if j != i)
        assert found[i].component_id == groups[i] and found[i].kept == (groups[i] == i)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, *_ in odd)


def test_vectors_that_share_a_direction_are_found(spark):
    chance, n, wide = np.random.default_rng(8), 3000, 48
    away = chance.standard_normal((n, wide))
    away[:, 0] = 0
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    one = np.sqrt(0.3) * away
    one[:, 0] = np.sqrt(0.7)  # The mean cosine is 0.7.
    step = chance.standard_normal((n, wide))
    step -= (step * one).sum(axis=1, keepdims=True) * one
    step /= np.linalg.norm(step, axis=1, keepdims=True)
    two = 0.935 * one + np.sqrt(1 - 0.935 ** 2) * step
    table = spark.createDataFrame([(k * n + i, v.tolist(), 1) for k, rows in enumerate((one, two)) for i, v in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label int")
    found = embedding_duplicates(table, window=32).where(f"vec_id < {n}").agg(F.avg(F.when(F.col("n_links") > 0, 1).otherwise(0))).first()[0]
    assert found >= 0.99


def test_vector_links_of_rows_without_id(spark):
    near, far = [1.0, 0.0, 0.1], [0.0, 1.0, 0.0]
    rows = [(None, [1.0, 0.0, 0.0], 1), (4, near, 1), (3, near, 1), (None, far, 1), (8, far, 2), (None, None, 1)]
    found = embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    expected = [(None, 2, 3, False), (4, 2, 3, False), (3, 2, 3, True), (None, 0, None, True), (8, 0, 8, True), (None, 0, None, True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def without_repeats(texts, size):
    places = defaultdict(list)
    for i, text in texts.items():
        for at in range(len(text) - size + 1):
            places[text[at:at + size]].append((i, at))
    gone = {i: np.zeros(len(t), dtype=bool) for i, t in texts.items()}
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                gone[i][at:at + size] = True
    return {i: bytes(np.frombuffer(t, np.uint8)[~gone[i]]) for i, t in texts.items()}


def test_repeated_passages(documents, prose, monkeypatch):
    shared = [prose(i, 70) for i in range(5)]
    rows = [(i, prose(100 + i, i % 30) + shared[i % 5][i % 17:] + shared[(i * 3) % 5] + prose(200 + i, i % 11)) for i in range(60)]
    rows += [(90, "ab" * 400), (91, "q" * 400), (92, "q" * 401), (93, None), (94, ""), (95, "é" * 350)]
    texts = {i: (t or "").encode() for i, t in rows}
    expected = without_repeats(texts, 400)
    for shard_bytes in (suffixes.SHARD_BYTES, 2000):  # the second splits every common passage over many shards
        monkeypatch.setattr(suffixes, "SHARD_BYTES", shard_bytes)
        found = {r.doc_id: r for r in suffixes.remove_repeats(documents(rows)).collect()}
        assert {i: bytes(r.kept) for i, r in found.items()} == expected
        assert all(r.n_bytes - sum(c.stop - c.start for c in r.removed) == len(r.kept) for r in found.values())


def test_repeated_passages_with_null_and_repeated_ids(documents, prose):
    shared = prose(1, 70)
    rows = [(None, "first " + shared), (1, shared + prose(2, 20)), (2, prose(3, 20) + shared), (3, prose(4, 90)), (3, prose(5, 90)),
            (4, prose(6, 90)), (4, prose(6, 90)), (None, prose(7, 90))]
    expected = without_repeats({n: t.encode() for n, (_, t) in enumerate(rows)}, 400)
    found = [(r.doc_id, bytes(r.kept)) for r in suffixes.remove_repeats(documents(rows)).collect()]
    assert sorted(found, key=str) == sorted(((i, expected[n]) for n, (i, _) in enumerate(rows)), key=str)


def test_a_shard_that_crosses_a_batch_border():
    chance, size = np.random.default_rng(1), suffixes.SHARD_BYTES
    pieces = [(shard, chance.integers(97, 123, 5000, dtype=np.uint8).tobytes()) for shard, n in ((1, size // 2), (2, size // 2 - 9000), (3, size))
              for _ in range(n // 5000)]
    pieces.append((3, pieces[-1][1][:4000]))

    def batch(rows):
        one = pa.array([1] * len(rows), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array([s for s, _ in rows], pa.int64()), one, pa.array([i for i, (s, _) in enumerate(rows)], pa.int64()),
             pa.array([len(t) - 399 for _, t in rows], pa.int64()), one, one, one, pa.array([t for _, t in rows], pa.binary())],
            names=list("abcdefgh"))

    for border in (250, len(pieces) - 1):
        found = pa.Table.from_batches(suffixes._search_shards(400)(iter([batch(pieces[:border]), batch(pieces[border:])]))).to_pylist()
        assert [(r["first"], r["last"]) for r in found] == [(0, 3600)] * 2


def test_short_repeats_may_stay(documents, prose):
    long, short = prose(1, 51), prose(2, 40)
    rows = [(i, f"{prose(10 + i, 60)}\n{long} {prose(20 + i, 5)} {short}") for i in range(3)]
    kept = {r.doc_id: bytes(r.kept).decode() for r in suffixes.remove_repeats(documents(rows), min_bytes=204, min_words=51).collect()}
    assert all(long not in kept[i] and kept[i].endswith(short) and kept[i].startswith(prose(10 + i, 60)) for i in kept)
