"""The corpus operators applied to the tables of a folder, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.decontaminate import contamination
from meridian.llm.divergence import source_divergence
from meridian.llm.embeddings import embedding_duplicates
from meridian.llm.licenses import license_labels, license_spans
from meridian.llm.merkle import fold, merkle_manifest, proof_digest, record_digest
from meridian.llm.packing import retrieval_packing
from meridian.llm.pages import main_text
from meridian.llm.quality import quality_scores
from meridian.llm.shards import extendible_shards
from meridian.llm.simhash import simhash_duplicates
from meridian.llm.suffixes import remove_repeats
from meridian.llm.token_output import packed_tokens
from meridian.llm.toxicity import toxicity_scores
from meridian.sources.tables import read_table


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of whole licence phrases."""
    return license_labels(license_spans(read_table(spark, tables_dir, "documents")))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of at least 0.93."""
    return embedding_duplicates(read_table(spark, tables_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat 13-word passages of benchmark items, with the share of words hit."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard of at most 8 MiB of text for every document."""
    return extendible_shards(read_table(spark, tables_dir, "documents"))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return simhash_duplicates(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from heuristics that vote on it."""
    return quality_scores(read_table(spark, tables_dir, "documents"))


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in packed sequences of 2048."""
    return packed_tokens(read_table(spark, tables_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once every passage of 400 bytes that occurs twice is cut out."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def related_document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands when related documents share sequences of 2048 tokens."""
    found = retrieval_packing(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return main_text(read_table(spark, tables_dir, "pages"))


def source_term_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's word use lies from the other sources of its language, and its most telling terms."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash proofs of all documents, tried on copies of which half have lost their line breaks."""
    docs = read_table(spark, tables_dir, "documents")

    def digest(text):
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, digest(F.replace("text", F.lit("\n"), F.lit(""))))
    leaf = digest(F.col("text"))
    found = merkle_manifest(docs, leaf, F.col("source"), F.col("doc_id"),
                            {"doc_id": F.col("doc_id"), "copy": F.coalesce(altered, leaf)})
    folded = found.withColumn("folded_root", fold(F.col("copy"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
