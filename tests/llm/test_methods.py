"""The searches inside the corpus operators find what trying every possibility finds."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meridian.llm import toxicity
from meridian.llm.packing import B, K1, TERMS, ShardIndex, document_terms
from meridian.llm.shards import extendible_shards
from meridian.llm.token_output import best_fit_decreasing


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_equals_a_search_of_all_open_sequences(seed):
    sizes = np.random.default_rng(seed).integers(1, 101, 300)
    free = []
    for size in sorted(sizes.tolist(), reverse=True):
        fitting = [room for room in free if room >= size]
        if fitting:
            free.remove(min(fitting))
        free.append((min(fitting) if fitting else 100) - size)
    placed = best_fit_decreasing(sizes, 100)
    assert sorted(100 - np.bincount(placed, weights=sizes)) == sorted(free)


def test_neighbours_rank_by_bm25():
    chance = np.random.default_rng(4)
    words = [f"word{i}" for i in range(40)]
    # At most ten different words each, so that every word of a document takes part in its search.
    texts = [" ".join(chance.choice(words[i % 7 * 4:i % 7 * 4 + 10], 25)) for i in range(30)] + ["", "alone", "word1"]
    bags = [Counter(t.split()) for t in texts]
    n_docs = Counter(w for bag in bags for w in bag)
    idf = {w: math.log1p((len(texts) - n + 0.5) / (n + 0.5)) for w, n in n_docs.items()}
    mean = sum(sum(bag.values()) for bag in bags) / len(bags)

    def score(query, bag):
        norm = K1 * (1 - B + B * sum(bag.values()) / mean)
        return sum(idf[w] * bag[w] * (K1 + 1) / (bag[w] + norm) for w in query if w in bag)

    rows, terms, counts = (np.concatenate(x) for x in zip(*document_terms(pa.array(texts))))
    frequencies = np.bincount(terms, minlength=TERMS)
    index = ShardIndex(rows, terms, counts, len(texts), np.log1p((len(texts) - frequencies + 0.5) / (frequencies + 0.5)))
    unused = chance.random(len(texts)) < 0.7
    for seed, bag in enumerate(bags):
        scores = np.array([score(bag, other) for other in bags]) * unused
        found = index.neighbours(seed, unused)
        assert set(found.tolist()) == set(np.flatnonzero(scores).tolist())
        assert np.allclose(scores[found], np.sort(scores[scores > 0])[::-1])


def test_only_oversized_shards_split(documents):
    sizes = {i: (i * 37) % 90 for i in range(300)} | {300: 5000}
    table = documents([(i, "x" * n) for i, n in sizes.items()])
    bits = {r[0]: format(r[1] % 2 ** 64, "064b") for r in table.select("doc_id", F.xxhash64("doc_id")).collect()}

    def shards(ids, prefix=""):
        if sum(sizes[i] for i in ids) <= 700 or len(ids) == 1:
            return dict.fromkeys(ids, prefix)
        halves = [[i for i in ids if bits[i][len(prefix)] == bit] for bit in "01"]
        return {i: s for bit, half in zip("01", halves) if half for i, s in shards(half, prefix + bit).items()}

    assert {r.doc_id: r.shard for r in extendible_shards(table, max_bytes=700).collect()} == shards(list(sizes))


def cheapest(token, costs, state=(toxicity.BORDER, toxicity.BORDER), before="", text="", cost=0.0):
    """(cost, text) of the best reading of ``token``, after trying every reading of every sign."""
    a, b = state
    if not token:
        return cost + (costs[a][b][toxicity.BORDER] if b != toxicity.BORDER else 0.0), text.strip()
    sign, rest = token[0], token[1:]
    readings = {letter: toxicity.SWAP_COST for letter in toxicity.LOOKALIKES.get(sign, "")}
    if sign.isalpha():
        readings[sign] = 0.0
    if sign in toxicity.SEPARATORS or not readings:
        readings |= {"": toxicity.DROP_COST, " ": toxicity.BORDER_COST}
    elif sign == before:
        readings[""] = toxicity.REPEAT_COST
    found = []
    for letter, price in readings.items():
        if not letter:
            found.append(cheapest(rest, costs, state, sign, text, cost + price))
        elif letter != " " or b != toxicity.BORDER:
            c = toxicity.BORDER if letter == " " else ord(letter) - 97
            found.append(cheapest(rest, costs, (b, c), sign, text + letter, cost + price + costs[a][b][c]))
    return min(found)


@pytest.mark.parametrize("token", ["h3ll0", "w.o.r.d", "1 d 1 0 t", "sooo", "$t0n3", "a--b", "@@1!", "b4_d", "x"])
def test_decoder_finds_the_cheapest_reading(token):
    for seed in range(5):
        costs = np.random.default_rng(seed).exponential(3.0, (toxicity.SYMBOLS,) * 3)
        assert toxicity.Restorer(costs).word(token) == cheapest(token, costs)[1]
