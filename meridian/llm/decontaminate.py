"""Find benchmark passages in documents with a prefix-filtered set join, all in DataFrame functions.

Benchmark items are cut into windows of consecutive words. A document holds a window only if it holds
every word of it, so it is enough to look a window up by one necessary word, and the rarest one in the
corpus leaves the fewest places to check. At such a place the window can only lie in one position,
which must fit inside the document; the words there are then compared one for one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meridian.session import materialize

WINDOW_WORDS = 13
#: Windows broadcast at once: a window is 13 words and its item ids, so a block stays within some 20 MB.
BLOCK_WINDOWS = 50_000
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words in their own case: ASCII letters and digits and all other characters beyond ASCII."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BREAKS), "")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(passage, n, items) for every different window: its words joined by blanks, their number, the item ids."""
    words = F.split(F.array_join(_words(F.col("text")), " "), " ")
    items = benchmark.select("item_id", words.alias("w")).where("w[0] != ''")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window_words + 1, F.lit(1)))
    windows = items.select("item_id", "w", F.explode(starts).alias("at")).select(
        "item_id", F.slice("w", F.col("at"), F.least(F.size("w"), F.lit(window_words))).alias("w"))
    return (windows.select("item_id", _lower_ascii(F.array_join("w", " ")).alias("passage"), F.size("w").alias("n"))
            .groupBy("passage", "n").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))


def _rarest_word(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with the word that fewest places of the corpus hold (``token``) and where it stands (``skip``)."""
    # Lower case beyond ASCII only widens the search; the final comparison is exact.
    places = windows.select("passage", F.posexplode(F.split("passage", " ")).alias("skip", "token")).withColumn("token", F.lower("token"))
    vocabulary = places.select("token").distinct()
    counts = (docs.select(F.explode(_words(F.col("text"))).alias("word")).select(F.lower("word").alias("token"))
              .join(F.broadcast(vocabulary), "token").groupBy("token").count())
    best = (places.join(counts, "token", "left").groupBy("passage")
            .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("c"), "token", "skip")).alias("best")))
    # Stored first: a broadcast that waits for a pass over the corpus would time out.
    return materialize(windows.join(best, "passage").where("best.c > 0").select("passage", "n", "items", "best.token", "best.skip"))


def window_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, start, stop, items) for every place where a window occurs; ``windows`` is broadcast whole."""
    found = docs.select("doc_id", _words(F.col("text")).alias("words")).select(
        "doc_id", "words", F.posexplode("words").alias("pos", "word"))
    start = F.col("pos") - F.col("skip")
    inside = (start >= 0) & (start + F.col("n") <= F.size("words"))
    same = _lower_ascii(F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n")), " ")) == F.col("passage")
    return (found.join(F.broadcast(_rarest_word(docs, windows)), (F.lower("word") == F.col("token")) & inside & same)
            .select("doc_id", start.alias("start"), (start + F.col("n")).alias("stop"), "items"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  window_words: int = WINDOW_WORDS, hit_one_in: int = 20, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per document: id, n_words, n_hit, n_items, item_ids and contaminated.

    A word is hit if it lies in any occurrence of a window; a document is contaminated if at least
    one in ``hit_one_in`` of its words is. ``item_ids`` are the items with occurring windows, sorted as text.
    Null and empty texts have no words and are never contaminated. Repeated benchmark rows count once,
    items without words or without an id name nothing, and other columns are ignored. Document ids may be null or
    occur more than once. An empty table gives an empty result, and an empty benchmark finds nothing.

    Windows are broadcast in blocks of ``block_windows``, so a large benchmark means more passes over
    the documents and not a larger broadcast.
    """
    # Rows are told apart by id and text; rows equal in both have the same hits.
    docs = docs.select(F.xxhash64(id_col, text_col).alias("doc_id"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    windows = materialize(benchmark_windows(benchmark, window_words))
    blocks = -(-windows.count() // block_windows)
    hits = None
    for block in range(blocks):
        part = windows if blocks == 1 else windows.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block)
        found = window_hits(docs, part)
        hits = found if hits is None else hits.unionByName(found)
    sizes = docs.select("doc_id", "id", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    if hits is None:
        merged = sizes.withColumns({"n_hit": F.lit(None).cast("long"), "ids": F.lit(None).cast("array<string>")})
    else:
        before = F.max("stop").over(Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1))
        fresh = F.greatest(F.col("stop") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
        per_doc = (hits.withColumn("fresh", fresh).groupBy("doc_id")
                   .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("ids")))
        merged = sizes.join(per_doc, "doc_id", "left")
    return merged.select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("ids", F.array().cast("array<string>")).alias("item_ids"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * hit_one_in >= F.col("n_words")))
