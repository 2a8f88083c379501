"""Seeded shuffle of a corpus into shards, in two passes over data larger than memory.

The first pass scatters rows with seeded hashes into buckets that fit in memory; the
second shuffles each bucket and writes it. A row's shard depends on its key and the
number of shards only, and one more shard takes rows from the others without moving
any between them.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Text that one bucket holds on average; a task shuffles a bucket in memory.
BUCKET_BYTES = 4 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0 to ``shards - 1``, that wins the highest hash with ``key``."""
    bids = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)).alias("bid"), F.lit(s).alias("shard"))
            for s in range(shards)]
    return (F.greatest(*bids) if shards > 1 else bids[0])["shard"]


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text (none for null) and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shuffled_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, its place in the shard counted from 0 without gaps.

    Input columns of these two names are replaced. Rows whose id is null share one
    shard; repeated rows each get a slot of their own. The order depends on the seed,
    the ids and the texts, never on how the input was split or on retried tasks.
    """
    keep = [c for c in docs.columns if c not in ("shard", "slot")]
    total = docs.agg(F.sum(text_bytes(F.col(text_col)))).first()[0] or 0
    buckets = int(total // shards // bucket_bytes) + 1
    place = [shard_of(F.col(id_col), shards, seed).alias("shard"),
             F.pmod(F.xxhash64(id_col, F.lit(seed), F.lit("bucket")), F.lit(buckets)).alias("bucket")]
    sizes = docs.select(*place).groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    rows = docs.select(*place, F.struct(*keep).alias("row"), F.col(id_col).alias("id"),
                       F.crc32(F.col(text_col).cast("string")).alias("crc")).join(starts, ["shard", "bucket"])

    def shuffle(table: pa.Table) -> pa.Table:
        shard, bucket, start = (table[c][0].as_py() for c in ("shard", "bucket", "start"))
        table = table.take(pc.sort_indices(table.select(["id", "crc"]), [("id", "ascending"), ("crc", "ascending")]))
        places = np.arange(len(table))
        np.random.default_rng([seed, shard, bucket]).shuffle(places)  # Fisher-Yates
        return pa.table({"shard": table["shard"], "slot": pa.array(start + np.arange(len(table))),
                         "row": table["row"].combine_chunks().take(pa.array(places))})

    schema = f"shard int, slot long, row {rows.schema['row'].dataType.simpleString()}"
    return (rows.groupBy("shard", "bucket").applyInArrow(lambda table: shuffle(table), schema)
            .select(*(F.col("row")[c].alias(c) for c in keep), "shard", "slot"))


def write_shards(docs: DataFrame, path: str, shards: int, **options) -> DataFrame:
    """Write ``shuffled_shards(docs, shards, ...)`` as one folder per shard and read it back.

    Every file holds its rows in slot order.
    """
    rows = shuffled_shards(docs, shards, **options)
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)
