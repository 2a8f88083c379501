"""Group spelling variants: words one edit apart, each led to its much commoner form.

Every word is closed by a mark and rotated so that each of its characters comes last once.
Without that last character a rotation is the same for all words that differ only there,
and it equals a whole rotation of the word that lacks the character. Rotations sorted by
that prefix hence lie beside those of their neighbours, and one scan finds them.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.frames import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Letters of words: ASCII and the Latin-1 block from À on.
LETTERS = "A-Za-zÀ-ÿ"
#: Closes a word before it is rotated; never a letter.
END = "$"
#: Lower-cases A to Z in UTF-8 bytes and leaves all others.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000


def lower_ascii(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5, text_col: str = "text") -> DataFrame:
    """``word, n``: runs of letters in all texts, A-Z in lower case, with their number of occurrences.

    Shorter and rarer words are left out. Null and empty texts hold no words; repeated rows count each.
    """
    run = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(seen: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                              names=["word", "n"])
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(run.findall(lower_ascii(text.as_py())))
                if len(seen) > COUNTED_WORDS:
                    yield counted(seen)
                    seen = Counter()
        yield counted(seen)

    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text is not null")
    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n, n_near, near``: how many other words are one edit away, and the commonest of them.

    ``near`` holds ``n`` and ``word``; of equally common ones the first in code-point order is
    taken. Words without neighbours are absent. ``words`` needs distinct, non-empty ``word``
    and ``n``. Words that share a prefix differ in one character, so a group has at most as
    many rows as there are letters, and no pairs are formed: counts and the two commonest
    words of a group serve all its rows.
    """
    # A rotation ends with the character at ``i``; at 0 the whole word, closed, stands for words with one character more.
    rotated = words.select("word", "n", F.posexplode(F.expr(f"""concat(
        transform(sequence(1, length(word)), i -> struct(
            concat(substr(word, i + 1), '{END}', substr(word, 1, i - 1)) as prefix, true as skips,
            i = 1 or substr(word, i, 1) != substr(word, i - 1, 1) as first)),
        transform(sequence(0, length(word)), i -> struct(
            concat(substr(word, i + 1), '{END}', substr(word, 1, i)) as prefix, false as skips, false as first)))"""))
                           .alias("place", "rotation")).select("word", "n", "rotation.*")
    group = Window.partitionBy("prefix")
    sorted_group = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.struct(F.col("n"), F.col("word"))
    scanned = rotated.select(
        "word", "n", "skips", "first", F.count("*").over(sorted_group).alias("rows"),
        F.first(best).over(sorted_group).alias("one"), F.nth_value(best, 2).over(sorted_group).alias("two"),
        F.count_if("skips").over(sorted_group).alias("longer"), F.count_if("first").over(sorted_group).alias("starts"))
    # In a run of equal letters any of them may be dropped with the same result; only the first counts.
    near = (scanned.where("rows > 1")
            .withColumn("near", F.when(F.col("one.word") == F.col("word"), F.col("two")).otherwise(F.col("one")))
            .withColumn("found", F.expr("if(skips, longer - 1 + if(first, rows - longer, 0), starts)")))
    commonest = F.min(F.struct((-F.col("near.n")).alias("rarity"), F.col("near.word").alias("word")))
    return (near.groupBy("word", "n").agg(F.sum("found").alias("n_near"), commonest.alias("near"))
            .select("word", "n", "n_near", F.struct((-F.col("near.rarity")).alias("n"), F.col("near.word").alias("word")).alias("near")))


def spelling_groups(words: DataFrame, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``).

    A word's ``form`` is its commonest neighbour if that occurs at least ``times`` as often,
    else null; ``root`` is where following forms ends, the word itself without a form.
    """
    if times < 2:
        raise ValueError("a form must be commoner than its variants, or following forms may never end")
    words = stored(words.select("word", "n"), "words")
    near = neighbours(words).withColumnRenamed("n", "own_n").withColumnRenamed("word", "own")
    common = F.col("near.n") >= times * F.col("n")
    groups = stored(words.join(near, F.col("word") == F.col("own"), "left")
                    .select("word", F.when(common, F.col("near.word")).alias("form"), "n",
                            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                            F.when(common, F.col("near.n")).alias("form_n")), "forms")
    # Each turn doubles the way followed, and each step multiplies the count, so few turns are needed.
    ways = groups.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = stored(ways.join(onward, "root", "left")
                      .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "ways")
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return (groups.join(ways.drop("moved"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
