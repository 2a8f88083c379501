"""Prepare a corpus for training: filter, remove near-copies, redact and pack.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame. All but the last return
documents with the columns they got; the last returns packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import near_copies, packing, personal_data, quality, toxicity
from tickwise.llm.frames import stored, table
from tickwise.llm.queries import document_pieces


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, table(spark, root, "labels"))
    return docs.where(model.score(F.col("text")) >= 0.3)


def keep_civil(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.fit_toxicity(docs, table(spark, root, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_copies.without_near_copies(docs, shingle_words=3, max_bits=2)


def redact(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the kind of personal data in the place of each span."""
    return personal_data.redacted(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1,024 tokens.

    ``ids`` holds the tokens themselves, as little-endian unsigned 32-bit ids.
    """
    return (packing.pack_pieces(document_pieces(docs))
            .select(F.col("id").alias("doc_id"), "start", "length", "ids", "doc_tokens", "sequence_id", "offset"))


STAGES = [("quality", keep_good), ("toxicity", keep_civil), ("near_copies", keep_one_copy),
          ("personal_data", redact), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents of the data folder ``root`` through all stages, each written before the next."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
