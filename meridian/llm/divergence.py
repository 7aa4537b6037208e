"""Audit how the word use of a language's sources differs.

A byte table lowers letters and turns every other ASCII byte into a blank, so one ``bytes.translate``
and one ``bytes.split`` cut a text into terms. Each task adds its documents' counters up per source and
hands on sums, so the shuffle carries distinct terms, not words. Shares of terms are whole numbers of
billionths with smoothing, and all sums are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import materialize

MIN_DOCS = 30
TOP_TERMS = 50
SMOOTHING = 5
#: A task hands its sums on when they hold this many entries.
HELD_ENTRIES = 400_000

_LETTERS = bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
TERM_BYTES = bytes(b if b in _LETTERS else 0x20 for b in range(256)).translate(
    bytes(b + 0x20 if 0x41 <= b <= 0x5A else b for b in range(256)))

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])


def text_terms(text: bytes) -> Counter:
    """How often each term stands in a UTF-8 text."""
    return Counter(text.translate(TERM_BYTES).split())


def _sums(held: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), (uses, docs) in held.items():
        size = len(docs)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(lang, pa.string()), size), pa.repeat(pa.scalar(source, pa.string()), size),
             pa.array(list(docs), pa.binary()), pa.array([uses[t] for t in docs], pa.int64()), pa.array(list(docs.values()), pa.int64())],
            schema=_COUNTS)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = defaultdict(lambda: (Counter(), Counter())), 0
    for batch in batches:
        for lang, source, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]):
            uses, docs = held[lang, source]
            found = text_terms(text.as_py())
            size -= len(docs)
            uses.update(found)
            docs.update(found.keys())
            docs[b""] += 1  # The empty term counts the group's documents, also those without terms.
            size += len(docs)
            if size > HELD_ENTRIES:
                yield from _sums(held)
                held.clear()
                size = 0
    yield from _sums(held)


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, term, n, docs): uses of every term in a source and the documents that hold it.

    The empty term stands for the documents themselves. Nulls count as empty strings.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    found = rows.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
    return (found.withColumn("term", F.col("term").cast("string"))
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(uses: str, total: str) -> F.Column:
    """Smoothed share of a term in billionths, rounded down, plus one; decimals keep it exact at any size."""
    return F.expr(f"1 + (1000000000BD * cast({uses} + {SMOOTHING} as decimal(20, 0)))"
                  f" div cast({total} + {SMOOTHING} * terms as decimal(20, 0))")


def _pair_differences(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, a, b, value) for every two sources a < b: the sum of share differences over all kept terms.

    Terms that neither source uses differ by one constant. The sum starts from that constant for all terms
    and corrects it for terms that one source uses, counted by equal shares, and for those that both use.
    """
    one = groups.select("lang", F.col("source").alias("a"), F.col("unused").alias("ua"), "terms")
    other = groups.select("lang", F.col("source").alias("b"), F.col("unused").alias("ub"))
    base = F.abs(F.col("ua") - F.col("ub"))
    pairs = one.join(other, "lang").where("a != b")
    constant = pairs.where("a < b").select("lang", "a", "b", (F.col("terms") * base).alias("value"))
    alike = cells.groupBy("lang", F.col("source").alias("a"), "share").agg(F.count("*").alias("same"))
    single = pairs.join(alike, ["lang", "a"]).select(
        "lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        (F.col("same") * (F.abs(F.col("share") - F.col("ub")) - base)).alias("value"))
    left = cells.select("lang", "term", F.col("source").alias("a"), F.col("share").alias("pa"), F.col("unused").alias("ua"))
    right = cells.select("lang", "term", F.col("source").alias("b"), F.col("share").alias("pb"), F.col("unused").alias("ub"))
    both = left.join(right, ["lang", "term"]).where("a < b").select(
        "lang", "a", "b", (F.abs(F.col("pa") - F.col("pb")) - F.abs(F.col("pa") - F.col("ub"))
                           - F.abs(F.col("ua") - F.col("pb")) + base).alias("value"))
    return constant.unionByName(single).unionByName(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language lie apart, and which terms set each source off.

    Columns lang, source, part, item, value and rank. Part ``pair`` has a row for each other source of the
    language, with the sum of differences between both sources' term shares in billionths. Part ``term``
    has up to ``top_terms`` terms whose share in the source is above their share in the language. Ranks run
    from the largest value, ties by item. Only terms in at least ``min_docs`` documents of a language count.

    Nulls count as empty strings, and an empty source or language is one like any other. Repeated rows count
    each time. Without kept terms all pairs have value 0. An empty table gives no rows; other columns are ignored.
    """
    counts = materialize(term_counts(docs, text_col, lang_col, source_col))
    kept = (counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    cells = materialize(counts.drop("docs").join(kept, ["lang", "term"]))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = materialize(
        counts.where("term = ''").select("lang", "source")
        .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
        .withColumn("unused", F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0)))
    cells = cells.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total"))
    pairs = _pair_differences(cells, groups).select("lang", "value", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("side"))
    terms = cells.select("lang", "source", F.col("term").alias("item"),
                         (F.col("share") - _share("lang_n", "lang_total")).alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.select("lang", "side.*", "value").withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns)
            .unionByName(terms.withColumn("part", F.lit("term")).withColumn("rank", rank)
                         .where(F.col("rank") <= top_terms).select(columns)))
