"""Labelled texts for training: a bounded sample, with some rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str | Column) -> Column:
    """Whether a document never trains a model: one in five, by the checksum of its id."""
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text, label`` of about ``rows`` labelled documents that are not held out.

    The sample takes ids by their hash and is all that is broadcast, so its size is bound
    by ``rows``. Null labels and ids take no part; a null text counts as empty.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
             .select(F.col(id_col).alias("id"), F.col(label).cast("double").alias("label")))
    share = min(1.0, rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), "id")
