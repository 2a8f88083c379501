"""Spelling groups against a brute-force search over all pairs of words."""

import random
import re
from collections import Counter

import pytest

from tickwise.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, times=5):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        rows[word] = (best if best and counts[best] >= times * n else None, n, len(near))
    result = {}
    for word, (form, n, near) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        result[word] = (form, root, n, near, counts.get(form))
    return result


def found(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abà÷") for _ in range(rng.randint(1, 6))) for _ in range(500)} | {"aaaaaa", "aaaaaaa", "x"}
    counts = {w: int(5 ** rng.uniform(0, 6)) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    groups = found(spelling.spelling_groups(table))
    assert groups == expected(counts)
    assert any(counts[r[1]] > counts[r[0]] for r in groups.values() if r[0])  # some lead on over several forms


def test_words_of_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 3)
    texts = [None, "", "École ÉCOLE école schools SCHOOLS sch00ls schoołls", "colour-colour_colour colors " * 3,
             "long" * 20_000, "school " * 9, "x×y÷zabc"] + ["repeated rows"] * 6
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 4)
    words = spelling.word_counts(docs, least_length=4, least_count=2)
    assert {r["word"]: r["n"] for r in words.collect()} == {w: n for w, n in counts.items() if n >= 2}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert spelling.spelling_groups(spelling.word_counts(docs)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_groups(spelling.word_counts(docs), times=1)
