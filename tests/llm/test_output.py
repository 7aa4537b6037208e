"""Packing and sharding: exact round trips on small made-up tables."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from meridian.llm.packing import retrieval_packing
from meridian.llm.shards import extendible_shards
from meridian.llm.token_output import best_fit_decreasing, packed_tokens
from meridian.llm.tokens import tokenizer_file


def corpus(prose):
    return [(1, None), (2, ""), (3, "a"), (4, prose(1, 3000)), (5, "<|endoftext|> x")] + [(10 + i, prose(i, 5 * i)) for i in range(60)]


def token_ids(rows, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(os.environ["TOKENIZER_DIR"]))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for i, t in rows}


def test_packed_tokens_round_trip(documents, prose):
    rows = corpus(prose)
    found = defaultdict(dict)
    sequences = packed_tokens(documents(rows), capacity=256).collect()
    for s in sequences:
        ids = np.frombuffer(s.ids, "<u2")
        assert len(ids) == 256 and s.cu_seqlens[-1] == s.n_tokens and s.position_resets == s.cu_seqlens[:-1]
        for doc, start, a, b in zip(s.doc_ids, s.doc_starts, s.cu_seqlens, s.cu_seqlens[1:]):
            found[doc][start] = ids[a:b].tolist()
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in found.items()} == token_ids(rows, 50256)
    assert len({s.sequence_id for s in sequences}) == len(sequences)


def test_best_fit_fills_exactly():
    placed = best_fit_decreasing(np.array([3, 7, 5, 5, 2, 8, 10]), 10)
    assert np.bincount(placed, weights=[3, 7, 5, 5, 2, 8, 10]).tolist() == [10, 10, 10, 10]


def test_retrieval_packing_round_trip_and_neighbours(documents, prose):
    rows = corpus(prose)
    pieces, windows = defaultdict(list), defaultdict(list)
    for p in retrieval_packing(documents(rows), capacity=256).collect():
        pieces[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        windows[p.sequence_id].append((p.offset, p.length))
    expected = token_ids(rows, 1)
    assert {i: sum((ids for _, ids, _ in sorted(p)), []) for i, p in pieces.items()} == expected
    assert all(n == len(expected[i]) for i, p in pieces.items() for *_, n in p)
    for window in windows.values():
        ends = np.cumsum([n for _, n in sorted(window)])
        assert [at for at, _ in sorted(window)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_shards_fit_and_follow_hash_prefixes(documents, prose):
    rows = corpus(prose) + [(7, "x" * 300)] * 40  # one id repeated past the limit
    found = extendible_shards(documents(rows), max_bytes=2000).collect()
    size = defaultdict(list)
    for r in found:
        size[r.shard].append(r.n_bytes)
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in rows)
    assert all(sum(s) <= 2000 or len(s) == 1 for s in size.values())
    assert all((r.shard_bytes, r.shard_rows) == (sum(size[r.shard]), len(size[r.shard])) for r in found)
    names = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert extendible_shards(documents(rows).limit(0)).count() == 0
