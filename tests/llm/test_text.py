"""Flat text blocks, span hashes and token ids against plain Python."""

import os
import random

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from meridian.llm.text import hash_spans, text_blocks
from meridian.llm.tokens import PieceEncoder, tokenizer_file


def test_hashes_equal_the_library():
    data = np.random.default_rng(1).integers(0, 256, 5000, dtype=np.uint8)
    starts = np.arange(0, 4000, 7)
    ends = starts + starts % 131
    expected = [xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)]
    assert hash_spans(data, starts, ends).tolist() == expected


def test_blocks_cover_all_rows_and_never_cut_a_text():
    texts = ["ab", None, "", "longer than a block", "é"]
    blocks = list(text_blocks(pa.array(texts).slice(1), 4))
    assert [b.first for b in blocks][0] == 0 and blocks[-1].stop == 4
    found = [b.data[i:j].tobytes().decode() for b in blocks for i, j in zip(b.offsets[:-1], b.offsets[1:])]
    assert found == ["", "", "longer than a block", "é"]


def test_piecewise_ids_equal_whole_text_ids():
    # Made-up strings of the characters at which a text could be cut wrongly.
    parts = ["a", "Is", " ", "  ", "\n", ".", "!", "'t", " ", "　", "é", "—", "7", "<|endoftext|>", "\x1c", "語"]
    chance = random.Random(5)
    texts = ["".join(chance.choice(parts) for _ in range(chance.randrange(40))) for _ in range(800)]
    whole = Tokenizer.from_file(tokenizer_file(os.environ["TOKENIZER_DIR"]))
    encoder = PieceEncoder(tokenizer_file(), slots=64, pool_ids=512)
    for block in text_blocks(pa.array(texts), 2000):
        ids, borders = encoder.encode(block.data, block.offsets)
        for row, (i, j) in enumerate(zip(borders[:-1], borders[1:])):
            assert ids[i:j].tolist() == whole.encode(texts[block.first + row], add_special_tokens=False).ids
