"""Fingerprints, personal data and licence notices against plain Python."""

import random
import re

from pyspark.sql import functions as F

from tickwise.llm import licenses, personal_data, span_sql, winnowing

SCHEMA = "doc_id long, text string, n_chars long, base string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), "clash") for i, t in enumerate(texts)], SCHEMA)


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


PLAIN = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
         ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
         ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
         ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]


def test_base_spans_equal_a_plain_search(spark):
    # Made-up contact data: random strings of the characters that the patterns use.
    rng = random.Random(2)
    parts = ["a", "b.c", "@", "x@y.z", "@d.", ".", "..", "-", "+1", "(", ")", " ", "4111111111111111", "1.2.3.4", "256", "07",
             "7", "é", "\U0001f600", "_", "%", "\n", "555-0100"]
    texts = [None, "", "x" * 60_000, "1" * 60_000, "a." * 20_000 + "@" + "b." * 20_000, "1.2.3." * 9_000, "+" + "1 " * 3_000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(500)]
    df = frame(spark, texts)
    for row in personal_data.personal_spans(df).collect():
        text = texts[row["id"]] or ""
        expected = [(k, m.start(), m.end()) for k, p, ok in PLAIN for m in re.finditer(p, text) if ok(m[0])]
        assert [tuple(s) for s in row["base"]] == expected, text[:200]
        assert row["spans"][:len(expected)] == row["base"]
    assert personal_data.redacted(df).columns == df.columns and personal_data.redacted(df).count() == len(texts)
    assert personal_data.personal_spans(df.limit(0)).count() == 0


def test_redaction_replaces_spans_by_their_kind(spark):
    # Made-up addresses and a made-up token.
    texts = ["write to jo@example.com or 10.0.0.1 now", 'token = "abcdef0123456789"', None, "nothing here"]
    rows = {r["doc_id"]: r for r in personal_data.redacted(frame(spark, texts)).collect()}
    assert rows[0]["text"] == "write to <email> or <ip> now" and rows[0]["n_chars"] == len(rows[0]["text"])
    assert rows[2]["text"] is None and rows[3]["text"] == "nothing here"


def test_named_secrets_are_taken_whole(spark):
    # Made-up secrets: a long value, three parts with dots as in signed web tokens, and padding.
    secrets = ["a1B2" * 100, f"{'eyJh' * 9}.{'eyJz' * 90}.{'s_-G' * 11}", "QUJDREVGR0g=", "x9" * 30_000]
    rows = personal_data.redacted(frame(spark, [f"session_token={s}. Then more" for s in secrets])).collect()
    assert [r["text"] for r in rows] == ["session_<other>. Then more"] * len(secrets)


def test_labelers_gain_trust_from_agreement():
    sure = personal_data.beliefs({0b111: 300, 0b000: 500, 0b001: 60, 0b110: 20})
    assert sure[0b111] > 0.9 and sure[0b110] > 0.5 and sure[0] < 0.1 and personal_data.beliefs({}) == {}


def test_the_classifier_learns_traits_from_votes():
    # Spans with the first trait mostly got all votes; one of them got none and is accepted all the same.
    weights = personal_data.trait_weights({(0b111, 0b001): 90, (0b000, 0b001): 1, (0b000, 0b010): 200, (0b001, 0b010): 9})
    assert weights[0] + weights[1] > 0 > weights[0] + weights[2]
    assert personal_data.trait_weights({})[0] < 0


def test_many_spans_in_one_text(spark):
    # Made-up addresses between made-up numbers, far more than one block of spans.
    text = "a@b.cd 1234567890123 \U0001f600 10.0.0.1, " * 30_000
    df = frame(spark, [text])
    (row,) = personal_data.personal_spans(df).collect()
    assert [(s["start"], s["end"]) for s in row["base"] if s["kind"] == "email"] == [(m.start(), m.end()) for m in re.finditer("a@b.cd", text)]
    assert personal_data.redacted(df).first()["text"] == "<email> 1234567890123 \U0001f600 <ip>, " * 30_000


def test_overlapping_spans_are_replaced_once_and_candidates_keep_clear(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(200):
        text = "".join(rng.choice("ab\u00e9\U0001f600\n") for _ in range(rng.choice([0, 5, 1024, 2048, 3000])))
        spans = [sorted(rng.sample(range(len(text) + 1), 2)) for _ in range(rng.randint(0, 90) if text else 0)]
        rows.append((text, [("k", a, b) for a, b in spans[::2]], [("k", a, b) for a, b in spans[1::2]]))
    fields = "array<struct<kind:string,start:int,end:int>>"
    df = spark.createDataFrame(rows, f"text string, spans {fields}, known {fields}")
    got = df.selectExpr("*", f"{span_sql.replaced('text', 'spans')} AS new", f"{span_sql.apart('spans', 'known')} AS clear").collect()
    for row in got:
        parts, at = [], 0
        for _, start, end in sorted(row["spans"], key=lambda s: s[1:]):
            parts += [row["text"][at:start], "<k>"] if start >= at else []
            at = max(at, end)
        assert row["new"] == "".join(parts) + row["text"][at:]
        clear = [s for s in row["spans"] if not any(k["start"] < s["end"] and s["start"] < k["end"] for k in row["known"])]
        assert sorted(row["clear"]) == sorted(clear)


def test_fingerprints_keep_each_windows_rightmost_smallest_hash(spark):
    rng = random.Random(4)
    texts = ["", " \n", "a", "a b", "a " * 300, "a\tb\nc  d\r\n" * 40, "\u4e2d\u6587\u5b57" * 30 + " a b", "x" * 10_000] + [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (3, 4, 11, 12, 200)]
    df = frame(spark, texts)
    words = spark.createDataFrame([(i, plain_words(t)) for i, t in enumerate(texts)], "doc_id long, words array<string>")
    hashed = words.select("doc_id", gram_hashes("words")).collect()
    prints = {r["doc_id"]: [tuple(f) for f in r["print"]] for r in df.select("doc_id", winnowing.winnow("text").alias("print")).collect()}
    for row in hashed:
        grams, kept = row["grams"], []
        for at in range(max(1, len(grams) - winnowing.WINDOW + 1)):
            window = range(at, min(at + winnowing.WINDOW, len(grams)))
            best = min(window, key=lambda i: (grams[i], -i))
            kept += [(grams[best], best)] if (grams[best], best) not in kept else []
        assert prints[row["doc_id"]] == kept, texts[row["doc_id"]][:80]


def plain_words(text):
    runs = text.split()
    return [w for run in runs for w in ([run] if len(run) <= winnowing.WORD_CHARS else run)] or [text]


def gram_hashes(words):
    gram = ", ".join(f"get(hashed, i + {k})" for k in range(winnowing.GRAM))
    return F.expr(f"transform(array(transform({words}, w -> xxhash64(w))), hashed -> transform(sequence(0, greatest(size(hashed) - "
                  f"{winnowing.GRAM}, 0)), i -> cast(shiftrightunsigned(xxhash64({gram}), 33) as int)))[0]").alias("grams")


def test_texts_without_spaces_share_their_unchanged_passages(spark):
    rng = random.Random(6)
    signs = "".join(chr(rng.randrange(0x4e00, 0x9fa0)) for _ in range(900))
    lines = "\n".join(str(rng.random()) for _ in range(900))
    for text in (signs, lines):
        pair = spark.createDataFrame([(text, "new start " + text[7:2 * len(text) // 3])], "a string, b string")
        prints = pair.select(winnowing.winnow("a").alias("a"), winnowing.winnow("b").alias("b"))
        assert prints.select(winnowing.likeness("a", "b")).first()[0] > 0.5


def test_edited_texts_take_from_the_next_document(spark):
    texts = [None, "", "abcdef", "0123456789é", "xy"] + [f"text number {i} " * i for i in range(1, 30)]
    rows = {r["id"]: r for r in winnowing.with_likeness(winnowing.edited_fingerprints(frame(spark, texts))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        assert rows[i]["edited"] == text[:len(text) - cut] + after[:cut]
        assert 0 <= rows[i]["near_next"] <= 1 and (cut or rows[i]["near_edited"] == 1)


def test_every_wording_has_five_words_and_no_match_lacks_the_needed_ones():
    notices = [re.findall(r'[^\s,;:()"]*[^\s,;:.()"]', text.lower()) for texts in licenses.KNOWN.values() for text in texts]
    needed = licenses.needed_words(notices, 0.8)
    for notice in notices:
        shingles = {tuple(notice[i:i + 5]) for i in range(len(notice) - 4)}
        without = [s for s in shingles if not any(n in w for n in needed for w in s)]
        assert shingles and len(without) < 0.8 * len(shingles), notice


def test_altered_notices_and_a_callers_own_are_found(spark):
    bsd = "use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    texts = [f"Some words before it: {start}{bsd}. And some after it" for start in ("Re-distribution and ", "")]
    assert {(r["id"], r["license"]) for r in licenses.license_matches(frame(spark, texts)).collect()} == {(0, "BSD"), (1, "BSD")}
    own = {"own": "anybody may copy these pages for the use of their own school"}
    assert [r["id"] for r in licenses.license_matches(frame(spark, ["no", f"Note: {own['own']}!"]), own).collect()] == [1]


def test_common_wordings_are_found(spark):
    cases = [("Licensed under the MIT License", "MIT"), ("Licensed under the Apache License 2.0", "Apache-2.0"),
             ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
             ("under the GNU General Public License, version 2", "GPL-2.0"),
             ("under the terms of the GNU Lesser General Public License", "LGPL")]
    texts = [f"some words before it {text}. And some words after it" for text, _ in cases]
    found = {(r["id"], r["license"]) for r in licenses.license_matches(frame(spark, texts)).collect()}
    assert found == {(i, name) for i, (_, name) in enumerate(cases)}


def test_notices_are_found_anywhere_and_nothing_else(spark):
    rng = random.Random(9)
    noise = lambda n: " ".join(f"word{rng.randrange(500)}" for _ in range(n))
    names = list(licenses.NOTICES)
    texts = [f"{noise(rng.randrange(90))} {licenses.NOTICES[n]}. {noise(rng.randrange(90))}" for n in names for _ in range(5)]
    texts += [None, "", "a license to " + noise(60), noise(300)]
    found = {(r["id"], r["license"]) for r in licenses.license_matches(frame(spark, texts)).collect()}
    assert found == {(i, names[i // 5]) for i in range(5 * len(names))}
