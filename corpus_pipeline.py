"""Prepare a document corpus for training, in five stages.

Each stage takes the documents that the one before it kept, and its result is written as Parquet before
the next begins, so a lost executor costs at most one stage's work. All but the last return the columns
of the documents table and ``corpus_row_id``, which the first stage gives every row. The stages after it tell rows
apart by that number, since a ``doc_id`` may be null or occur more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.decontaminate import contamination
from meridian.llm.packing import retrieval_packing
from meridian.llm.quality import quality_scores
from meridian.llm.simhash import simhash_duplicates
from meridian.llm.suffixes import remove_repeats
from meridian.session import scratch_path
from meridian.sources.tables import read_table

ROW = "corpus_row_id"
#: Repeated passages go from this length on. Their words take four bytes each at least, blanks counted.
PASSAGE_WORDS = 51


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps, each with a new ``corpus_row_id``."""
    # Rows equal in id and text share this first key, and their score.
    keyed = docs.withColumn(ROW, F.xxhash64("doc_id", "text"))
    kept = quality_scores(keyed, ROW).where("keep").select(ROW)
    return keyed.join(kept, ROW, "left_semi").withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints lie within two bits: the one with the smallest id."""
    groups = simhash_duplicates(docs, ROW, shingle_words=3, max_bits=2).select(ROW, "component_id")
    order = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", F.xxhash64("text").alias("text"), ROW)
    first = (docs.select(ROW, order.alias("first")).join(groups, ROW)
             .groupBy("component_id").agg(F.min("first").alias("first")).select(f"first.{ROW}"))
    return docs.join(first, ROW, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the passages of over 50 words that occur more than once."""
    kept = remove_repeats(docs, ROW, min_bytes=4 * PASSAGE_WORDS, min_words=PASSAGE_WORDS).select(ROW, F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
    return (docs.drop("text", "n_chars").join(kept, ROW).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which benchmark passages make up less than a twentieth of the words."""
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"), ROW).where("contaminated")
    return docs.join(found.select(ROW), ROW, "left_anti").select(docs.columns)


def pack_related(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences in which related documents stand together, one row per piece of a document."""
    return retrieval_packing(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_related),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the documents table of a folder and return the packed corpus."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
