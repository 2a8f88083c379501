"""Jobs and corpus stages over a data folder: digests against plain Python, and what each stage keeps."""

import hashlib
import re
import zlib

import corpus_pipeline
from tests.llm.test_scans import PLAIN
from tests.oracle import data_dir
from tickwise.llm import queries
from tickwise.llm.frames import stored, table


def test_personal_data_digests(spark):
    root = data_dir("sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in table(spark, root, "documents").collect()}
    rows = queries.personal_data_job(spark, root).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for row in rows:
        found = [(k, m.start(), m.end()) for k, p, ok in PLAIN for m in re.finditer(p, texts[row["doc_id"]]) if ok(m[0])]
        base = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        assert row["base_sha256"] == hashlib.sha256(base.encode()).hexdigest() and row["spans"].startswith(base)
        assert [row[f"n_{k}"] for k, *_ in PLAIN] == [sum(f[0] == k for f in found) for k, *_ in PLAIN]


def test_shards_have_gapless_slots_and_grow_into_the_new_one(spark):
    root = data_dir("sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in table(spark, root, "documents").collect()}
    slots = {}
    for row in queries.sharding_job(spark, root).collect():
        text = texts.pop(row["doc_id"]).encode()
        assert (row["size"], row["text_crc32"] or 0) == (len(text) + 1, zlib.crc32(text))
        assert row["grown_shard"] in (row["shard"], 16)
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert not texts and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_stages_keep_the_columns_of_documents_and_redact_every_address(spark):
    root = data_dir("sf0.001")
    docs = table(spark, root, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, root), name)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert kept.select("doc_id").subtract(docs.select("doc_id")).isEmpty()
        if name == "personal_data":
            assert kept.count() == docs.count() and kept.where("text rlike '[a-z]@[a-z]+[.][a-z]'").isEmpty()
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert pieces.select("doc_id").distinct().count() == docs.count()
