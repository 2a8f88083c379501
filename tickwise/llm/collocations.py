"""Phrases whose words occur together far more often than apart, for each language.

Phrases are counted level by level: one can be common only if its parts are, so each level
leaves out positions whose parts were rare. The commonest candidates of a level stand in a
double-array trie of bounded size that every task gets; it counts them at all positions of
a text at once. The others are counted by a shuffle, so no phrase is missed.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.frames import stored
from tickwise.llm.phrase_trie import PhraseTrie

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[PhraseTrie.__module__])

#: Ends a piece of text; no UTF-8 text holds this byte.
BREAK = b"\xff"
#: Lower-cases A to Z, turns punctuation and line ends into ``BREAK`` and tabs into spaces.
NORMAL = bytes({9: 32}.get(b, b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\v\f\r" else b) for b in range(256))
#: Phrases in a trie, at most; 20,000 of three words have at most 60,000 words.
TRIE_PHRASES = 20_000
#: Texts, about, in which the phrases for the trie are looked for.
SAMPLE_TEXTS = 20_000
#: Bits of the table that says which parts are common (16 MB). Two parts may share a bit: then a rare phrase is counted in vain.
PART_BITS = 1 << 27
#: Bytes of text that a task takes apart at once, and distinct words that it remembers.
CHUNK_BYTES, KNOWN_WORDS = 1 << 22, 1_000_000


class Vocabulary(dict):
    """Words of one language by the order of their first use, with a 64-bit key for each; ``BREAK`` is 0."""

    def __init__(self, lang: str, seed: int):
        super().__init__({BREAK: 0})
        self.start, self.seed, self.keys_of = lang.encode() + b"\0", seed, np.zeros(1, np.int64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def numbers(self, texts: list[bytes]) -> np.ndarray:
        words = BREAK.join(texts).translate(NORMAL).replace(BREAK, b" \xff ").split()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        new = [xxhash.xxh64_intdigest(self.start + w, self.seed) for w in list(self)[len(self.keys_of):]]
        self.keys_of = np.r_[self.keys_of, np.array(new, np.uint64).view(np.int64)]
        return numbers


def taken_apart(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[tuple[str, Vocabulary, np.ndarray]]:
    """Language, vocabulary and word numbers of chunks of texts (``lang, text``, the text as bytes)."""
    known: dict[str, Vocabulary] = {}
    for batch in batches:
        chunks, sizes = defaultdict(list), defaultdict(int)
        for row, (lang, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
            chunks[lang].append(text.as_py())
            sizes[lang] += len(chunks[lang][-1])
            if sizes[lang] > CHUNK_BYTES or row == batch.num_rows - 1:
                for full in [lang] if row < batch.num_rows - 1 else list(chunks):
                    if full not in known or len(known[full]) > KNOWN_WORDS:
                        known[full] = Vocabulary(full, seed)
                    yield full, known[full], known[full].numbers(chunks.pop(full))
                    sizes[full] = 0


def word_counts(texts: DataFrame, seed: int) -> DataFrame:
    """``lang, word, k1, n``: every word with its key and number of occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in taken_apart(batches, seed):
            n = np.bincount(numbers, minlength=1)
            used = np.flatnonzero(n[1:]) + 1
            names = np.array(list(words), object)[used]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(names, pa.binary()),
                                              pa.array(words.keys_of[used]), pa.array(n[used])], names=["lang", "word", "k1", "n"])
    counted = texts.mapInArrow(count, "lang string, word binary, k1 long, n long")
    return counted.groupBy("lang", "word", "k1").agg(F.sum("n").alias("n"))


def keys(length: int) -> list[str]:
    return [f"k{i}" for i in range(1, length + 1)]


def common_parts(parts: DataFrame, length: int) -> np.ndarray:
    """A table of ``PART_BITS`` bits in which those of ``parts`` (phrases by their keys) are set."""
    place = "k1"
    for key in keys(length)[1:]:
        place = f"(shiftrightunsigned({place}, 3) ^ {key})"
    rows = (parts.select(F.expr(f"{place} & {PART_BITS - 1}").alias("place"))
            .groupBy(F.expr("shiftright(place, 6)").alias("row")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")))
    table, found = np.zeros(PART_BITS // 64, np.int64), rows.toArrow()  # at most PART_BITS / 64 rows
    table[found["row"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def is_common(table: np.ndarray, phrase: list[np.ndarray]) -> np.ndarray:
    place = phrase[0].view(np.uint64)
    for key in phrase[1:]:
        place = place >> np.uint64(3) ^ key.view(np.uint64)
    place = place & np.uint64(PART_BITS - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def phrase_counts(texts: DataFrame, length: int, parts: np.ndarray, candidates: np.ndarray, seed: int) -> DataFrame:
    """Phrases of ``length`` words by their keys, with ``n``, where all parts one word shorter are in ``parts``.

    ``candidates`` (rows of keys) are counted in tasks, all others by Spark.
    """
    context = texts.sparkSession.sparkContext
    heads = np.unique(candidates)
    trie = PhraseTrie(np.searchsorted(heads, candidates) + 1)
    shared = context.broadcast((parts, candidates, heads, trie))
    names = keys(length)

    def rows(phrases: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, phrases), pa.array(n)], names=[*names, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, candidates, heads, trie = shared.value
        seen = np.zeros(len(candidates), np.int64)
        for _, words, numbers in taken_apart(batches, seed):
            if len(numbers) < length:
                continue
            key = words.keys_of[numbers]
            at = np.searchsorted(heads, key)
            head = np.where(np.r_[heads, 0][at] == key, at + 1, 0) if len(heads) else np.zeros_like(at)
            ends = len(numbers) - length + 1
            inside = np.logical_and.reduce([numbers[i:i + ends] > 0 for i in range(length)])
            common = is_common(parts, [key[i:i + ends + 1] for i in range(length - 1)])
            start = np.flatnonzero(inside & common[:-1] & common[1:])
            found = trie.find([head[start + i] for i in range(length)])
            seen += np.bincount(found[found >= 0], minlength=len(seen))
            rest = start[found < 0]
            yield rows([key[rest + i] for i in range(length)], np.ones(len(rest), np.int64))
        yield rows(list(candidates[seen > 0].T), seen[seen > 0])

    counted = texts.mapInArrow(count, ", ".join(f"{k} long" for k in [*names, "n"]))
    return counted.groupBy(*names).agg(F.sum("n").alias("n"))


def common_phrases(texts: DataFrame, longest: int, least: int) -> list[DataFrame]:
    """Words (``lang, word, k1, n``, rare ones too) and, for each length from 2 on, phrases with ``n >= least``."""
    seed = 0
    while True:
        words = stored(word_counts(texts, seed), "words")
        if words.groupBy("k1").count().where("count > 1").isEmpty():
            break
        seed += 1  # two words share a key
    share = min(1.0, SAMPLE_TEXTS / max(1, texts.count()))
    sample = stored(texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)), "sample")
    levels = [words]
    for length in range(2, longest + 1):
        parts = common_parts(levels[-1].where(F.col("n") >= least), length - 1)
        none = np.zeros((0, length), np.int64)
        often = phrase_counts(sample, length, parts, none, seed).orderBy(F.desc("n"), *keys(length)).limit(TRIE_PHRASES).drop("n").collect()
        candidates = np.array(often, np.int64).reshape(-1, length)
        counted = phrase_counts(texts, length, parts, candidates, seed)
        levels.append(stored(counted.where(F.col("n") >= least), f"phrases-of-{length}"))
    return levels


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, held_percent: int = 50, keep: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``keep`` highest-scoring phrases of each language.

    A phrase of 2 to ``longest`` words occurs ``a`` times, at least ``least``; ``l`` and ``r``
    count its parts at the cut with the lowest score, ``1000000 * a * a / (l * r)`` rounded
    down, and ``n`` all words of the language. Phrases do not cross punctuation or line ends.
    One that a longer phrase holds in at least ``held_percent`` of its occurrences is left out.

    A null language is ``und``; null and empty texts hold no phrases; repeated rows count each.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").cast("binary").alias("text")).where("length(text) > 0")
    words, *phrases = common_phrases(texts, longest, least)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    levels = [words.where(F.col("n") >= least).select("k1", "n"), *phrases]

    def part(length: int, start: int, name: str) -> DataFrame:
        """Counts of phrases of ``length``, keyed like the words from ``start`` of a longer one."""
        return levels[length - 1].select(*[F.col(k).alias(f"k{i + start}") for i, k in enumerate(keys(length))], F.col("n").alias(name))

    scored = []
    for length in range(2, longest + 1):
        rows = levels[length - 1].withColumnRenamed("n", "a")
        for longer in range(length + 1, longest + 1):
            for start in range(1, longer - length + 2):
                inside = [f"k{i}" for i in range(start, start + length)]
                most = (levels[longer - 1].groupBy(*[F.col(k).alias(f"k{i}") for i, k in enumerate(inside, 1)])
                        .agg(F.max("n").alias("held")))
                rows = rows.join(most, keys(length), "left").where(f"held is null or 100 * held < {held_percent} * a").drop("held")
        for cut in range(1, length):
            rows = rows.join(part(cut, 1, f"l{cut}"), keys(cut)).join(part(length - cut, cut + 1, f"r{cut}"), keys(length)[cut:])
        wide = "cast({} as decimal(38, 0))"
        cuts = [f"struct({wide.format('a')} * a * 1000000 div ({wide.format(f'l{c}')} * r{c}) as score, {c} as cut, l{c} as l, r{c} as r)"
                for c in range(1, length)]
        rows = rows.withColumn("best", F.expr(f"array_min(array({', '.join(cuts)}))"))
        for i, key in enumerate(keys(length), 1):
            names = words.where(F.col("n") >= least).select(F.col("k1").alias(key), F.col("word").alias(f"w{i}"), *["lang"] * (i == 1))
            rows = rows.join(names, key)
        phrase = F.concat_ws(" ", *[F.col(f"w{i}").cast("string") for i in range(1, length + 1)])
        scored.append(rows.select("lang", phrase.alias("phrase"), "a", "best.l", "best.r", "best.score"))
    found = scored[0]
    for rows in scored[1:]:
        found = found.union(rows)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
