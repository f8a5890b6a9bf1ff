"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps, with their
columns; the last returns their tokens. Stages are joined by Parquet tables in the shared
folder, so a lost executor repeats only the current one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, jobs, pieces, simhash, suffix_dedup, toxicity
from tidemark.llm.storage import stored
from tidemark.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns inside one, so that no name can clash with a stage's own."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")))
    return docs.select("doc_id", "text", others.alias("others"))


def unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return found.select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject; null texts count as empty."""
    predict = toxicity.predictor(docs, jobs.toxicity_model(spark, docs, base_dir))
    return docs.where(predict("text")["toxic"] < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near copies: the smallest doc_id, or any row if none has one.

    Rows are told apart by a number of their own, since a doc_id may be missing or repeated.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    numbered = stored(docs.select(whole.alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    # The smallest of these keys in a group is the row that stays.
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    groups = simhash.near_duplicate_groups(numbered.select(key.alias("doc_id"), "doc.text"))
    kept = groups.where("doc_id.row = component_id.row").select("doc_id.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the passages that occur elsewhere too.

    A character of which some bytes went is left out. ``n_chars`` follows the new text.
    """
    found = suffix_dedup.without_repeats(packed(docs))
    decoded = F.pandas_udf(whole_characters, "string")(F.when(F.col("kept.spans") > 0, F.col("kept.bytes")))
    text = F.when(F.col("kept.spans") > 0, decoded).otherwise(F.col("text"))
    return unpacked(found.withColumn("text", text), docs).withColumn("n_chars", F.length("text").cast("long"))


def whole_characters(parts: pd.Series) -> pd.Series:
    return parts.map(lambda b: None if b is None else b.decode(errors="ignore"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth; null texts have no words."""
    found = decontamination.with_overlap(packed(docs), read_table(spark, base_dir, "benchmark"), "overlap")
    return unpacked(found.where(~decontamination.is_contaminated("overlap")), docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of every document that still has text."""
    found = pieces.encoded(docs.select("doc_id", "text"), "found")
    return found.select("doc_id", "found.ids", "found.lossless")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
