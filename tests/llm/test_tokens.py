import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from tickwise.llm import packing, sentence_pieces
from tickwise.llm.cutting_stock import cutting_plan

SCHEMA = "doc_id long, text string, ids string"
TEXTS = [None, "", " ", "a", "  two  spaces \n\n and\t\ttabs \n  x", "\n \n b", "mark▁ed ▁ words", " 　 wide   spaces ",
         "café \U0001f600\U0001f600 中文 it's we'll 12345 !!?", "end<|endoftext|> of <s> text </s> <unk>", "x" * 5_000, "word " * 40_000]


def random_texts(n=300):
    rng = random.Random(11)
    parts = [" ", "  ", "\n", "\t", " ", "▁", "a", "the", "Zebra", "'s", "42", "ßé", "!", ".", "\x1c", "\x00", "中"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)


def test_pieces_equal_the_library_for_whole_texts(spark, folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert sentence_pieces.cuts_at_markers(model)
    texts = TEXTS + random_texts()
    for row in sentence_pieces.encode_and_decode(frame(spark, texts), path).collect():
        ids = model.encode(texts[row["id"]] or "")
        assert (row["ids"], row["decoded"]) == (ids, model.decode(ids) if ids else ""), repr(texts[row["id"]])
    assert sentence_pieces.encode_and_decode(frame(spark, TEXTS).limit(0), path).count() == 0


def test_packed_pieces_hold_every_id_once(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = TEXTS + random_texts()
    rows = packing.pack_pieces(packing.token_pieces(frame(spark, texts), path)).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r["id"], r["start"])):
        assert r["start"] == len(found.setdefault(r["id"], []))
        found[r["id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= sum(sequences.values()) / 1024 + 1.5
    assert zlib.crc32(b"") == 0 and packing.pack_pieces(packing.token_pieces(frame(spark, TEXTS).limit(0), path)).count() == 0


def test_packed_corpus_gives_every_text_back(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a short text", "café 中文", "word " * 3_000]
    found = dict.fromkeys(range(len(texts)), b"")
    for r in corpus_pipeline.pack(spark, frame(spark, texts), "").orderBy("doc_id", "start").collect():
        found[r["doc_id"]] += r["ids"]
    assert [tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) for ids in found.values()] == texts


@pytest.mark.parametrize("most, rows", [(1, 40), (30, 400), (5_000, 1_000)])
def test_plan_places_every_piece_with_little_padding(most, rows):
    rng = np.random.default_rng(most)
    lengths = rng.choice(np.arange(1, 1025), rows, replace=False)
    counts = {int(n): int(c) for n, c in zip(lengths, rng.integers(1, most + 1, rows))}
    plan = cutting_plan(counts, 1024)
    placed = dict.fromkeys(counts, 0)
    for pattern, times in plan:
        assert sum(n * c for n, c in pattern.items()) <= 1024
        for n, c in pattern.items():
            placed[n] += c * times
    assert placed == counts
    # No plan needs fewer sequences than tokens fill, or than there are pieces over half a sequence.
    bound = max(sum(n * c for n, c in counts.items()) / 1024, sum(c for n, c in counts.items() if n > 512))
    assert sum(times for _, times in plan) <= 1.03 * bound + 2
