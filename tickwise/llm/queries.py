"""Jobs that apply the operators of this package to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (best_fit, collocations, licenses, near_copies, packing, personal_data, quality, sentence_pieces,
                          sharding, toxicity, vector_search, winnowing)
from tickwise.llm.frames import stored, table
from tickwise.llm.labelled import held_out
from tickwise.session import fresh_folder


def near_copy_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and group of near-copies."""
    groups = near_copies.near_copy_groups(table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into sixteen shards, with each row's place and checksum."""
    shards = sharding.write_shards(table(spark, root, "documents"), fresh_folder(spark, "shards"), 16)
    return shards.select("doc_id", sharding.text_bytes(F.col("text")).alias("size"), F.crc32("text").alias("text_crc32"),
                         F.lit("key").alias("law"), "shard", "slot",
                         sharding.shard_of(F.col("doc_id"), 17).alias("grown_shard"))


def document_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """All documents' tokens in pieces of at most 1,024."""
    return packing.token_pieces(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents' tokens, placed in sequences of 1,024, with each piece's checksum."""
    pieces = document_pieces(table(spark, root, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return (packing.pack_pieces(pieces)
            .select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def best_fit_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Documents in as few sequences of 2,048 tokens as possible; only longer documents are cut."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(table(spark, root, "documents"), path, 2048, short_first=True)
    pieces = pieces.select("id", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return (packing.pack_pieces(pieces, 2048, best_fit.grouped_plan)
            .select(F.col("id").alias("doc_id"), F.ceil(F.col("start") / 2048).cast("int").alias("piece"),
                    "start", "length", "ids_crc32", "sequence_id", "offset"))


def sentence_pieces_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids and the text they decode to, as digests."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = sentence_pieces.encode_and_decode(table(spark, root, "documents"), path)
    return rows.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from voters on words and patterns."""
    docs = table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, root, "labels"))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from its statistics."""
    docs = table(spark, root, "documents")
    model = quality.fit_quality(docs, table(spark, root, "labels"))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def collocation_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    return collocations.collocations(table(spark, root, "documents"))


def vector_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    found = vector_search.top_scores(table(spark, root, "embeddings"), "vec_id % 50 = 0", k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds and the places of all spans."""
    found = personal_data.personal_spans(table(spark, root, "documents"))
    joined = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(F.expr(joined.format("base")), 256).alias("base_sha256"),
                        F.expr(joined.format("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def fingerprint_job(spark: SparkSession, root: str) -> DataFrame:
    """Winnowed fingerprints of every document and of its edited text, with their likeness."""
    prints = winnowing.edited_fingerprints(table(spark, root, "documents"))
    prints = stored(prints.withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited"), "winnowed")
    return winnowing.with_likeness(prints).select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", winnowing.as_text("fingerprint").alias("fingerprint"),
        winnowing.as_text("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next")


def license_job(spark: SparkSession, root: str) -> DataFrame:
    """License notices found in all documents."""
    return licenses.license_matches(table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
