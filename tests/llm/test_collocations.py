"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickwise.llm import collocations
from tickwise.llm.phrase_trie import PhraseTrie


def expected(docs, longest, least, keep):
    counts = defaultdict(Counter)
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = {}
    for lang, f in counts.items():
        rows, n = [], sum(c for p, c in f.items() if len(p) == 1)
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in long.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i:i + size]] = max(held[p[i:i + size]], a)
        for p, a in long.items():
            if 100 * held[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:keep], 1):
            result[lang, rank] = (phrase.decode(), -a, l, r, n, -score)
    return result


@pytest.mark.parametrize("longest, trie, bits, chunk", [(3, 20_000, 1 << 27, 1 << 22), (4, 7, 64, 300), (2, 0, 1 << 10, 1)])
def test_equal_to_a_plain_count(spark, monkeypatch, longest, trie, bits, chunk):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", trie)
    monkeypatch.setattr(collocations, "PART_BITS", bits)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(collocations, "KNOWN_WORDS", 30)
    rng = random.Random(3)
    parts = ["New York", "new York City", "a", "b", "the", "É", "é", "中文", "x y", "\x1c", "A a a", "of the", "$1", "rare%d"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", "\v", "!?"]
    docs = [(rng.choice(["en", "en", "de", None]), "".join(rng.choice(parts).replace("%d", str(rng.randrange(99))) + rng.choice(marks)
                                                         for _ in range(rng.randint(1, 60)))) for _ in range(400)]
    docs += [("en", None), ("fr", ""), (None, "."), ("es", "uno dos " * 3)] + [("en", "copied line here")] * 12 + [("de", "und so weiter " * 9_000)]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "lang string, text string, word string, n int").repartition(3)
    found = collocations.collocations(table, longest=longest, keep=25).collect()
    result = {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in found}
    assert len(found) == len(result) and result == expected(docs, longest, 10, 25)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("rows, most, length", [(0, 5, 2), (1, 1, 2), (3_000, 300, 2), (20_000, 60_000, 3)])
def test_trie_numbers_its_phrases(rows, most, length):
    rng = np.random.default_rng(rows)
    phrases = np.unique(rng.zipf(1.3, (rows, length)) % most + 1, axis=0) if rows else np.zeros((0, length), int)
    text = np.where(rng.random(50_000) < 0.1, 0, rng.zipf(1.3, 50_000) % most + 1)
    places = [text[i:len(text) - length + 1 + i] for i in range(length)]
    number = {tuple(p): i for i, p in enumerate(phrases.tolist())}
    assert PhraseTrie(phrases).find(places).tolist() == [number.get(p, -1) for p in zip(*(p.tolist() for p in places))]
