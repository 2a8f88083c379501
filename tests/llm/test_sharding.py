import tempfile

from tickwise.llm import sharding

SCHEMA = "doc_id long, text string, slot string"


def rows(spark, n=400):
    texts = [None, "", "é" * 30_000] + [f"text {i % 50}" for i in range(n - 3)]
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)


def test_shards_hold_every_row_once_in_gapless_slots(spark):
    path = tempfile.mkdtemp(prefix="shards-") + "/out"
    df = rows(spark)
    got = sharding.write_shards(df, path, 4, bucket_bytes=2_000).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == sorted((r["doc_id"], r["text"]) for r in df.collect())
    for shard in range(4):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 60 < len(slots) < 140


def test_order_is_shuffled_repeatable_and_seeded(spark):
    order = lambda df, seed: [r["doc_id"] for r in sharding.shuffled_shards(df, 1, seed=seed).orderBy("slot").collect()]
    df = rows(spark)
    first = order(df, 1)
    assert first != sorted(first) and first == order(df.repartition(7), 1) and first != order(df, 2)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    df = spark.range(2_000).select(sharding.shard_of("id", 16).alias("old"), sharding.shard_of("id", 17).alias("new"))
    moved = [r for r in df.collect() if r["old"] != r["new"]]
    assert 60 < len(moved) < 200 and all(r["new"] == 16 for r in moved)


def test_repeated_rows_null_ids_and_empty_table(spark):
    odd = spark.createDataFrame([(None, None, None), (None, "a", None), (3, "b", None), (3, "b", None)], SCHEMA)
    assert sharding.shuffled_shards(odd, 2).count() == 4
    assert sharding.shuffled_shards(odd.limit(0), 2).count() == 0
