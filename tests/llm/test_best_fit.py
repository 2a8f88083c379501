"""Packing into few sequences: every piece once, no sequence too full, and close to the least number."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.test_tokens import TEXTS, random_texts
from tickwise.llm.best_fit import equal_groups, grouped_plan
from tickwise.llm.queries import best_fit_job


def sequences(plan, counts, size):
    """The number of sequences of a plan that places every piece of ``counts`` once."""
    placed = Counter()
    for filling, often in plan:
        assert often > 0 and 0 < sum(n * c for n, c in filling.items()) <= size
        placed.update({n: c * often for n, c in filling.items()})
    assert placed == Counter({n: c for n, c in counts.items() if c})
    return sum(often for _, often in plan)


@given(st.dictionaries(st.integers(1, 64), st.integers(0, 50), max_size=20))
@settings(max_examples=60, deadline=None)
def test_small_histograms(counts):
    total = sum(n * c for n, c in counts.items())
    assert sequences(grouped_plan(counts, 64), counts, 64) <= 2 * total / 64 + 1


@pytest.mark.parametrize("lengths", [np.random.default_rng(1).lognormal(5.5, 1.2, 200_000) % 2047 + 1,
                                     np.random.default_rng(2).integers(1, 2049, 200_000)])
def test_little_padding(lengths):
    counts = Counter(lengths.astype(int).tolist())
    assert sequences(grouped_plan(counts, 2048), counts, 2048) < 1.006 * sum(n * c for n, c in counts.items()) / 2048


def test_pieces_over_half_a_sequence_need_one_each():
    counts = {n: 3 for n in range(1025, 2049)}
    assert sequences(grouped_plan(counts, 2048), counts, 2048) == 3 * 1024


def test_groups_are_equal_and_ordered():
    groups = equal_groups({10: 5, 7: 1, 3: 7}, 4)
    assert [sum(g.values()) for g in groups] == [3, 3, 3, 4]
    assert groups[0] == {10: 3} and groups[1] == {10: 2, 7: 1}


def test_job_places_whole_documents(spark, tmp_path):
    texts = TEXTS + random_texts(60) + ["word " * 2047, "word " * 2048] + ["again"] * 30
    folder = str(tmp_path)
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").write.parquet(f"{folder}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        first = (len(ids) - 1) % 2048 + 1
        for piece, (a, b) in enumerate(zip([0, *range(first, len(ids), 2048)], [*range(first, len(ids) + 1, 2048)])):
            expected.append((i, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    found = best_fit_job(spark, folder).collect()
    assert sorted(tuple(r)[:5] for r in found) == expected
    fill = Counter()
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill[r["sequence_id"]]
        fill[r["sequence_id"]] += r["length"]
    assert max(fill.values()) <= 2048 and len(fill) <= fill.total() / 2048 + 2


def test_job_without_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert best_fit_job(spark, str(tmp_path)).count() == 0
