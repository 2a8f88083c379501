import itertools
import random

import numpy as np
import pytest
import xxhash

from tickwise.llm import near_copies
from tickwise.llm.components import connected_components

SCHEMA = "doc_id long, text string, component string"


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    name = {i: i for i in prints}
    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            old, new = max(name[a], name[b]), min(name[a], name[b])
            name = {i: new if c == old else c for i, c in name.items()}
    return name


def documents():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for group in range(12):
        text = [rng.choice(words) for _ in range(400)]
        for copy in range(rng.randint(1, 6)):
            edited = list(text)
            for _ in range(copy):
                edited[rng.randrange(400)] = "Edited"
            rows.append(" ".join(edited))
    return rows + [None, "", " \t ", "One", "one", "two words", "Äpfel und Birnen", "x " * 50_000, rows[0]]


def test_groups_equal_a_brute_force_search(spark):
    texts = documents()
    df = spark.createDataFrame([(i + 5, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r["id"]: r for r in near_copies.near_copy_groups(df).collect()}
    prints = {i + 5: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2**64 for i, r in got.items()} == prints
    assert {i: r["component"] for i, r in got.items()} == brute_components(prints)
    kept = near_copies.without_near_copies(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == set(brute_components(prints).values())


def test_empty_table_and_rows_without_id(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_copies.near_copy_groups(empty).count() == 0
    odd = spark.createDataFrame([(None, "a b c d", None), (4, "a b c d", None), (4, "a b c d", None)], SCHEMA)
    assert [r["component"] for r in near_copies.near_copy_groups(odd).collect()] == [4, 4, 4]
    assert near_copies.without_near_copies(odd).count() == 3


@pytest.mark.parametrize("trie_rows", [4_096, 20])
def test_trie_join_finds_every_near_pair(spark, monkeypatch, trie_rows):
    monkeypatch.setattr(near_copies, "TRIE_ROWS", trie_rows)
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = [b ^ (np.uint64(1) << np.uint64(i)) ^ (np.uint64(1) << np.uint64(j))
            for b in base for i, j in rng.integers(0, 64, (10, 2))]
    values = np.unique(np.r_[base, np.array(near, np.uint64), np.arange(200, dtype=np.uint64)])
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = near_copies.fingerprint_links(df)
    roots = {r["node"] % 2**64: r["root"] for r in connected_components(links).collect()}
    expected = brute_components({int(v): int(v) for v in values})
    groups = lambda name: sorted(sorted(k for k in name if name[k] == g) for g in set(name.values()))
    assert groups(roots) == [g for g in groups(expected) if len(g) > 1]


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 160)]
    df = spark.createDataFrame(path + star + [(7, 7), (None, 3), (300, 300)], "a long, b long")
    rows = connected_components(df).collect()
    assert len({r["root"] for r in rows if r["node"] <= 60}) == 1
    assert len({r["root"] for r in rows}) == 2
    assert len(rows) == 61 + 60
