"""Score documents for toxicity after undoing disguised spelling.

A noisy channel stands between the word that was meant and the one that was written: letters are
replaced by look-alike digits and signs, spread out with blanks, or repeated. A token that may have
come through it becomes a lattice of possible letters, and Viterbi decoding under a character language
model of the corpus picks the likeliest word, or several where signs or blanks part the letters. The restored words join the text, which is then scored.

The score adds up the weights of word beginnings (4 to 6 bytes) that mark toxic documents. A beginning
only counts if it follows many different words there, so a much copied document proves nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.text import ALNUM, LOWER, NON_SPACE, byte_table, text_blocks, word_spans
from meridian.session import materialize

#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = " .-_*"
SWAP_COST, DROP_COST, REPEAT_COST = 1.5, 0.3, 0.7
#: Below zero, as a border too many does less harm than one too few: parts of a word are also joined again.
BORDER_COST = -1.0
#: Language model symbols: a to z, any other letter, and the border of a word.
OTHER, BORDER, SYMBOLS = 26, 27, 28
PREFIX_BYTES = (4, 5, 6)
#: Longer tokens hardly ever occur twice, so their decoding is not remembered.
LONGEST_REMEMBERED = 40
MIN_DOCS = 3
#: Labelled documents that teach the weights, about: few enough to send their ids to every task.
TRAINING_ROWS = 50_000
THRESHOLD = 0.7

_LETTER = byte_table((0x61, 0x7A), (0x80, 0xFF))
_SIGN = np.zeros(256, dtype=bool)
_SIGN[[ord(c) for c in LOOKALIKES]] = True
#: What a single letter of a spread-out word may be written as; all else only parts the letters.
_UNIT = _SIGN | ALNUM
_LONG_REPEAT = re.compile(r"(.)\1{3,}", re.DOTALL)
_SYMBOL = np.full(256, BORDER, dtype=np.int64)
_SYMBOL[0x61:0x7B] = np.arange(26)
_SYMBOL[0x80:0x100] = OTHER


def trigram_counts(docs: DataFrame) -> DataFrame:
    """(gram, n) over the letters of every text of ``docs`` (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                s = np.concatenate([[BORDER, BORDER], _SYMBOL[LOWER[block.data]], [BORDER]])
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def trigram_costs(counts: DataFrame) -> np.ndarray:
    """-log P(c | a, b) as a table of at most 28 x 28 x 28 numbers, smoothed by adding one half."""
    table = np.full(SYMBOLS ** 3, 0.5)
    for row in counts.collect():
        table[row["gram"]] += row["n"]
    table = table.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return -np.log(table / table.sum(axis=2, keepdims=True))


class Restorer:
    """Decodes disguised words; ``costs`` is the character language model."""

    def __init__(self, costs: np.ndarray, remembered: int = 200_000):
        self.costs = costs.tolist()
        self.known: dict[str, str] = {}
        self.remembered = remembered

    def word(self, token: str) -> str:
        """The likeliest word, or words with a blank between them, behind ``token``."""
        token = _LONG_REPEAT.sub(r"\1\1\1", token)
        if len(token) > LONGEST_REMEMBERED:
            return self._decode(token)
        if token not in self.known:
            if len(self.known) >= self.remembered:
                self.known.clear()
            self.known[token] = self._decode(token)
        return self.known[token]

    def _decode(self, token: str) -> str:
        # Each path ends in its last letter and a link to the path before it, so long tokens take linear time.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(BORDER, BORDER): (0.0, None)}
        before = ""
        for written in token:
            choices = [(letter, SWAP_COST) for letter in LOOKALIKES.get(written, "")]
            if written.isalpha():
                choices.append((written, 0.0))
            if written in SEPARATORS or not choices:
                choices += [("", DROP_COST), (" ", BORDER_COST)]
            elif written == before:
                choices.append(("", REPEAT_COST))
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, path) in paths.items():
                for letter, price in choices:
                    if letter == " " and b == BORDER:
                        continue
                    state, total = (a, b), cost + price
                    if letter:
                        c = BORDER if letter == " " else ord(letter) - 97 if "a" <= letter <= "z" else OTHER
                        state, total = (b, c), total + self.costs[a][b][c]
                    if state not in following or total < following[state][0]:
                        following[state] = (total, (path, letter) if letter else path)
            paths, before = following, written
        ends = [(cost + (self.costs[a][b][BORDER] if b != BORDER else 0.0), state) for state, (cost, _) in paths.items() for a, b in [state]]
        path, letters = paths[min(ends)[1]][1], []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters)).strip()


def disguised_tokens(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """(row, start, end) of stretches of lower-cased text that may hide a word.

    These are tokens with a sign or digit before a letter or a letter three times over, and runs of
    four or more single letters with white space or punctuation between them.
    """
    starts, ends, first = word_spans(data, offsets, NON_SPACE)
    if not len(starts):
        return []
    letter = _LETTER[data]
    odd = np.zeros(len(data) + 1, dtype=np.int64)
    odd[1:-1] = _SIGN[data[:-1]] & letter[1:]
    odd[3:] += letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & (data[2:] < 0x80)
    odd, letters = np.cumsum(odd), np.concatenate([[0], np.cumsum(letter)])
    hidden = np.flatnonzero((odd[ends] > odd[starts]) & (letters[ends] > letters[starts]))
    rows = np.searchsorted(first, np.arange(len(starts)), side="right") - 1
    found = list(zip(rows[hidden].tolist(), starts[hidden].tolist(), ends[hidden].tolist()))
    # An exclamation mark may stand for a letter, but not right after one at the end of a word.
    closing = np.zeros(len(data), dtype=bool)
    closing[1:] = (data[1:] == ord("!")) & _UNIT[data[:-1]] & ~np.append(letter[2:], False)
    starts, ends, first = word_spans(np.where(closing, np.uint8(0x20), data), offsets, _UNIT)
    rows = np.searchsorted(first, np.arange(len(starts)), side="right") - 1
    single = (ends - starts == 1) & (letter | _SIGN[data])[starts]
    change = np.flatnonzero(np.concatenate([[True], (single[1:] != single[:-1]) | (rows[1:] != rows[:-1]), [True]]))
    long = np.flatnonzero((np.diff(change) >= 4) & np.append(single, False)[change[:-1]])
    return found + [(int(rows[i]), int(starts[i]), int(ends[j - 1])) for i, j in zip(change[long].tolist(), change[long + 1].tolist())]


def word_beginnings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per word one key for each prefix length; a shorter word gives itself."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    head = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))[starts]
    size = ends - starts
    keys = np.empty((len(starts), len(PREFIX_BYTES)), dtype=np.int64)
    for k, most in enumerate(PREFIX_BYTES):
        bits = (8 * np.minimum(size, most)).astype(np.uint64)
        keys[:, k] = ((head & ((np.uint64(1) << bits) - np.uint64(1))) | np.uint64(most << 56)).astype(np.int64)
    return keys


def _restored_blocks(texts: pa.Array, costs: np.ndarray, restorer: Restorer):
    """Blocks of lower-cased text as words, each row's restored words after its own: (block, data, starts, ends, row of each word)."""
    for block in text_blocks(texts):
        data = LOWER[block.data]
        starts, ends, first = word_spans(data, block.offsets, ALNUM)
        rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
        extra, extra_rows = [], []
        for row, i, j in disguised_tokens(data, block.offsets):
            words = restorer.word(data[i:j].tobytes().decode("utf-8", "ignore")).encode().split()
            # A rare word may come back in parts, so what follows each border counts as one word as well.
            joined, at = b"".join(words), 0
            for word in words:
                tail = joined[at:at + max(PREFIX_BYTES)] if len(words) > 1 else word
                extra += [word, tail] if tail != word else [word]
                extra_rows += [row] * (1 + (tail != word))
                at += len(word)
        if extra:
            stops = len(data) + np.cumsum([len(w) for w in extra])
            starts = np.concatenate([starts, np.concatenate([[len(data)], stops[:-1]])])
            ends, rows = np.concatenate([ends, stops]), np.concatenate([rows, extra_rows])
            data = np.concatenate([data, np.frombuffer(b"".join(extra), np.uint8)])
        yield block, data, starts, ends, rows


def toxic_beginnings(labelled: DataFrame, costs: np.ndarray, min_docs: int = MIN_DOCS) -> tuple[float, np.ndarray, np.ndarray]:
    """Prior log odds, and the keys and weights of telling word beginnings, from ``labelled`` (text, toxic)."""
    def doc_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(costs)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for block, data, starts, ends, rows in _restored_blocks(batch.column(0), costs, restorer):
                keys = word_beginnings(data, starts, ends)
                seen, at = np.unique(keys.ravel(), return_inverse=True)
                pairs = np.unique(at * (block.stop - block.first) + np.repeat(rows, keys.shape[1]))
                at, row = np.divmod(pairs, block.stop - block.first)
                bad = np.bincount(at, weights=toxic[block.first + row], minlength=len(seen)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(bad), pa.array(np.bincount(at, minlength=len(seen)) - bad)],
                                                 ["key", "toxic", "clean"])

    classes = {bool(r["toxic"]): r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = classes.get(True, 0), classes.get(False, 0)
    prior = math.log((bad + 0.5) / (good + 0.5))
    counts = labelled.mapInArrow(doc_counts, "key long, toxic long, clean long").groupBy("key").agg(
        F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    weight = F.log((F.col("t") + 0.5) / (bad + 1.0)) - F.log((F.col("c") + 0.5) / (good + 1.0))
    doubt = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    telling = (counts.where(F.col("t") >= min_docs).withColumn("w", weight)
               .where((F.col("w") > 3) & (F.col("w") > doubt) & (F.col("t") > 9 * F.col("c"))))
    telling = materialize(telling.select("key", "w", "t"))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(costs)
        for batch in batches:
            for _, data, starts, ends, _ in _restored_blocks(batch.column(0), costs, restorer):
                keys = word_beginnings(data, starts, ends)
                pairs = np.unique(np.stack([keys[1:].ravel(), np.repeat(keys[:-1, -1], keys.shape[1])]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["key", "before"])

    places = (labelled.where("toxic = 1").mapInArrow(contexts, "key long, before long").join(telling, "key")
              .groupBy("key", "w", "t").agg(F.approx_count_distinct("before").alias("places")))
    # The strongest few thousand are plenty and keep the model's size fixed.
    kept = places.where((F.col("places") >= min_docs) & (F.col("places") >= 0.2 * F.col("t"))).orderBy(F.desc("t"), "key").limit(5000).collect()
    kept = sorted((r["key"], r["w"]) for r in kept)
    return prior, np.array([k for k, _ in kept], dtype=np.int64), np.array([w for _, w in kept])


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", threshold: float = THRESHOLD, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: its id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    ``labels`` (id, label 0 or 1) teach the weights, but only rows whose crc32 of the id modulo 3 is
    not 1 (the others are ``held_out``), and of those about ``training_rows``. Null labels teach nothing. Null and empty texts get the score
    of a document without any telling word; without usable labels every score is one half or less.
    Only the text of a document is looked at, and copies of a text teach once.
    """
    held_out = F.crc32(F.col("id").cast("string")) % 3 == 1
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    costs = trigram_costs(trigram_counts(rows))
    taught = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).where(~held_out)
    labelled = rows.select("id", F.xxhash64("text").alias("same")).join(taught, "id")
    once = materialize(labelled.groupBy("same").agg(F.min("id").alias("id"), F.max("toxic").alias("toxic")))
    share = min(1.0, training_rows / max(once.count(), 1))
    chosen = once.where(F.pmod("same", F.lit(1_000_000)) < int(1_000_000 * share) + 1).select("id", "toxic")
    prior, keys, weights = toxic_beginnings(rows.join(F.broadcast(chosen), "id").select("text", "toxic"), costs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(costs)
        for batch in batches:
            score = np.full(batch.num_rows, prior)
            for block, data, starts, ends, rows in _restored_blocks(batch.column(1), costs, restorer):
                if not len(keys) or not len(starts):
                    continue
                found = word_beginnings(data, starts, ends)
                place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                word, k = np.nonzero(keys[place] == found)
                pairs = np.unique(rows[word] * len(keys) + place[word, k])
                row, key = np.divmod(pairs, len(keys))
                np.add.at(score, block.first + row, weights[key])
            score = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").select(
        F.col("id").alias(id_col), F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
