"""Corpus jobs over the tables ``documents``, ``labels`` and ``benchmark`` below a folder.

Each takes ``(spark, base_dir)`` and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    copied_passages, decontamination, language, licenses, phrases, pieces, quality, simhash, suffix_dedup, toxicity,
)
from tidemark.sources.tables import read_table

# Toxicity categories in chain order: junk text first, since its score helps the next one.
CATEGORIES = ("junk", "toxic")
TOXIC_FROM = 0.5


def find_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of every document."""
    return licenses.scan(read_table(spark, base_dir, "documents"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from four fifths of them."""
    documents = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    predict = language.predictor(documents, language.fit(documents.where(~held_out)))
    rows = documents.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxicity_model(spark: SparkSession, documents: DataFrame, base_dir: str) -> toxicity.Chain:
    labels = read_table(spark, base_dir, "labels")
    return toxicity.fit(documents, labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic"), CATEGORIES)


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability of each toxicity category for every document, and the verdict."""
    documents = read_table(spark, base_dir, "documents")
    predict = toxicity.predictor(documents, toxicity_model(spark, documents, base_dir))
    rows = documents.select("doc_id", predict("text").alias("p"))
    return rows.select("doc_id", "p.junk", F.col("p.toxic").alias("toxic"), (F.col("p.toxic") >= TOXIC_FROM).alias("rejected"))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the certified quality rules."""
    return quality.judged(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def find_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.with_overlap(documents, read_table(spark, base_dir, "benchmark"), "overlap")
    return found.select(
        "doc_id",
        F.col("overlap.n_words").cast("long").alias("n_words"),
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated("overlap").alias("contaminated"),
    )


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What repeated 200-byte strings leave of every document."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return suffix_dedup.without_repeats(documents).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept.bytes")).alias("n_removed"),
        F.coalesce("kept.spans", F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept.bytes", 256).alias("kept_sha256"),
    )


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    found = pieces.encoded(read_table(spark, base_dir, "documents").select("doc_id", "text"), "found")
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_pieces"), "found.lossless", "found.ids")


def mine_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most closely."""
    return phrases.collocations(read_table(spark, base_dir, "documents"))


def remove_copied_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What passages of 50 words that earlier documents hold leave of every document."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return copied_passages.without_copied_passages(documents).select(
        "doc_id",
        F.col("kept.words").alias("n_words"),
        F.col("kept.removed").alias("n_removed"),
        F.sha2("kept.text", 256).alias("kept_sha256"),
    )
