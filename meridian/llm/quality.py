"""A quality classifier trained without labels.

Several heuristics look at each document and vote good, bad or nothing. They overlap and err, so
expectation-maximisation estimates how often each is right from how the votes agree over the whole
corpus. The resulting posteriors label a sample, and a linear model over hashed character patterns
learns from it to score every document, also where no heuristic has an opinion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.text import ALNUM, LOWER, NON_SPACE, byte_table, hash_spans, text_blocks, word_spans
from meridian.session import materialize

#: (measure, good up to, bad from): shares of a document's bytes, letters, words or lines.
HEURISTICS = (
    ("signs", 0.01, 0.05),
    ("capitals", 0.15, 0.40),
    ("punctuation", 0.07, 0.12),
    ("repeated_words", 0.05, 0.20),
    ("repeated_pairs", 0.15, 0.50),
    ("repeated_lines", 0.10, 0.40),
)
#: A heuristic accuses at most this share of good documents. Without that limit, the estimate may settle on
#: two kinds of documents that differ in something else than quality.
MOST_FALSE_ALARMS = 0.001
FEATURES = 512
#: Documents that train the linear model, about; everything else covers the whole corpus.
TRAINING_ROWS = 20_000

_SIGNS = byte_table((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5C, 0x5C), (0x5E, 0x60), (0x7B, 0x7E))
_PUNCTUATION = NON_SPACE & ~ALNUM
_CAPITAL, _SMALL = byte_table((0x41, 0x5A)), byte_table((0x61, 0x7A))
#: Classes of bytes for the character patterns: letters, digits and spaces fall together, signs stay apart.
_CLASS = np.arange(256, dtype=np.int64)
_CLASS[0x30:0x3A], _CLASS[0x41:0x5B], _CLASS[0x61:0x7B], _CLASS[0x80:] = 1, 2, 3, 4


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _repeats(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, how many of its hashes had occurred in it before."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, rows))
    again = (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    return np.bincount(rows[order][1:][again], minlength=len(first) - 1)


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The measure of every heuristic (columns) for every row of a block."""
    def count(flags):
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    visible = count(NON_SPACE[data])
    starts, ends, first = word_spans(data, offsets)
    words = hash_spans(LOWER[data], starts, ends)
    same = np.zeros(len(words) + 1, dtype=np.int64)
    same[2:] = np.cumsum(words[1:] == words[:-1])
    neighbours = np.where(np.diff(first) > 1, same[first[1:]] - same[np.minimum(first[:-1] + 1, len(words))], 0)
    lines, line_ends, first_line = word_spans(data, offsets, ~byte_table((0x0A, 0x0A)))
    repeated = _repeats(hash_spans(data, lines, line_ends), first_line)
    capitals = count(_CAPITAL[data])
    return np.stack([
        _share(count(_SIGNS[data]), visible),
        _share(capitals, capitals + count(_SMALL[data])),
        _share(count(_PUNCTUATION[data]), visible),
        _share(neighbours, np.diff(first)),
        _share(_repeats(words * np.uint64(31) + np.concatenate([[0], words[:-1]]).astype(np.uint64), first), np.diff(first)),
        _share(repeated, np.diff(first_line)),
    ], axis=1)


def pattern_features(data: np.ndarray, offsets: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Hashed shares of three-character patterns, and the measures as they are, for every row of a block."""
    kinds = _CLASS[data]
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    width = FEATURES - len(HEURISTICS)
    grams = (kinds[:-2] * 1_000_003 + kinds[1:-1] * 8_191 + kinds[2:] * 131) % width if len(data) > 2 else kinds[:0]
    inside = rows[:-2] == rows[2:] if len(data) > 2 else np.zeros(0, dtype=bool)
    table = np.bincount(rows[:-2][inside] * width + grams[inside], minlength=width * (len(offsets) - 1)).reshape(-1, width)
    return np.concatenate([np.sqrt(_share(table, table.sum(axis=1, keepdims=True))), found], axis=1)


def heuristic_votes(docs: DataFrame) -> DataFrame:
    """(id, votes): one digit for each heuristic in base 3: 0 no opinion, 1 good, 2 bad."""
    low, high = (np.array([h[k] for h in HEURISTICS]) for k in (1, 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = np.zeros(batch.num_rows, dtype=np.int32)
            for block in text_blocks(batch.column(1)):
                if len(block.data):
                    found = measures(block.data, block.offsets)
                    vote = np.where(found >= high, 2, np.where(found <= low, 1, 0))
                    vote[np.diff(block.offsets) == 0] = 0
                    votes[block.first:block.stop] = vote @ 3 ** np.arange(len(HEURISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes)], ["id", "votes"])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, votes int")


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """P(bad) of each vote pattern, and P(vote | class) of each heuristic, by expectation-maximisation.

    ``patterns`` has a row per different combination of votes and ``counts`` the documents behind it.
    The start takes any bad vote as a sign of a bad document.
    """
    bad = np.where((patterns == 2).any(axis=1), 0.9, 0.05)
    rates = np.zeros((2, patterns.shape[1], 3))
    for _ in range(rounds):
        weights = np.stack([(1 - bad) * counts, bad * counts])
        for vote in range(3):
            rates[:, :, vote] = weights @ (patterns == vote) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        rates[0, :, 2] = np.minimum(rates[0, :, 2], MOST_FALSE_ALARMS)
        prior = np.log(weights.sum(axis=1) + 1.0)
        likelihood = prior[:, None] + sum(np.log(rates[:, k, patterns[:, k]]) for k in range(patterns.shape[1]))
        before, bad = bad, 1 / (1 + np.exp(np.clip(likelihood[0] - likelihood[1], -500, 500)))
        if np.abs(before - bad).max(initial=0) < 1e-9:
            break
    return bad, rates


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: its id, score (0 to 1, higher is better) and keep (score at least one half).

    Null and empty texts give no heuristic an opinion; they are kept, as nothing speaks against them.
    A corpus in which no or every document looks bad is scored by the posteriors' mean alone. An empty
    table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    votes = materialize(heuristic_votes(rows))
    found = sorted(votes.groupBy("votes").count().collect())
    codes, counts = np.array([r[0] for r in found], dtype=np.int64), np.array([r[1] for r in found], dtype=np.float64)
    patterns = codes[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    bad, _ = estimate_posteriors(patterns, counts)
    weights, bias = _linear_model(rows, votes, dict(zip(codes.tolist(), bad.tolist())), counts, bad, training_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.ones(batch.num_rows)
            for block in text_blocks(batch.column(1)):
                if len(block.data):
                    table = pattern_features(block.data, block.offsets, measures(block.data, block.offsets))
                    value = 1 / (1 + np.exp(np.clip(table @ weights + bias, -500, 500)))
                    score[block.first:block.stop] = np.where(np.diff(block.offsets) > 0, value, 1.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["id", "score"])

    return (rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).alias("keep")))


def _linear_model(rows: DataFrame, votes: DataFrame, posterior: dict[int, float], counts: np.ndarray, bad: np.ndarray,
                  training_rows: int) -> tuple[np.ndarray, float]:
    """Weights and bias of P(bad), fitted to the posteriors of a sample of about ``training_rows`` documents."""
    total, expected = counts.sum(), float(counts @ bad)
    if total == 0 or expected < 1 or total - expected < 1:
        mean = (expected + 0.5) / (total + 1)
        return np.zeros(FEATURES), float(np.log(mean / (1 - mean)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                table = pattern_features(block.data, block.offsets, measures(block.data, block.offsets)) if len(block.data) else np.zeros((0, FEATURES))
                chosen = np.array([posterior[v] for v in batch.column(1)[block.first:block.first + len(table)].to_pylist()])
                offsets = pa.array(np.arange(len(table) + 1, dtype=np.int32) * FEATURES)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(table.ravel())), pa.array(chosen, type=pa.float64())], ["x", "bad"])

    share = min(1.0, training_rows / total)
    chosen = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * share) + 1
    sample = rows.where(chosen).join(F.broadcast(votes.where(chosen).dropDuplicates(["id"])), "id").select("text", "votes")
    soft = sample.mapInArrow(features, "x array<double>, bad double").select("x", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("bad").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("bad")).alias("weight")))).alias("y"))
    training = soft.select(array_to_vector("x").alias("features"), "y.*").where("weight > 0.01").persist()
    try:
        model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60).fit(training)
    finally:
        training.unpersist()
    return model.coefficients.toArray(), float(model.intercept)
