"""Document fingerprints by winnowing, in SQL functions only.

Every ``gram`` words in a row have a hash. Of each ``window`` hashes in a row the smallest
is kept with its position, the rightmost on ties, so two texts that share
``gram + window - 1`` words in a row share a fingerprint hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.frames import stored

#: White space of all scripts, as the inside of a character class.
SPACE = r"\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: A longer run without white space, as in Chinese or minified code, counts each character as a word: so a passage
#: gives the same words wherever it stands in its run.
WORD_CHARS = 32
#: Printable ASCII stands first, as most characters then need one comparison.
CHAR = f"[!-~[^{SPACE}]]"
WORD = f"(?<!{CHAR}){CHAR}{{1,{WORD_CHARS}}}+(?!{CHAR})|{CHAR}|^[{SPACE}]*+$"
GRAM = 4
#: Hashes per window, a power of two.
WINDOW = 8
#: Bits of a window's key that hold the position, counted down so that the rightmost is smallest.
PLACE_BITS = 30


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> Column:
    """SQL for the fingerprint of a text: ``array<struct<hash int, position int>>`` by position.

    Words are what stands between white space, or single characters in runs of more than
    ``WORD_CHARS``, and positions count them from 0. Texts with fewer
    words than ``gram``, the empty one included, are one gram; fewer hashes than a window
    give the smallest.
    """
    last = (1 << PLACE_BITS) - 1
    following = "".join(f", get(words, i + {n})" for n in range(1, gram))
    words = "regexp_extract_all({}, '{}', 0)".format(text, WORD.replace("\\", "\\\\"))
    keys = (f"transform(array(transform({words}, w -> xxhash64(w))), words -> slice(transform(words, (w, i) -> "
            f"shiftleft(shiftrightunsigned(xxhash64(w{following}), 33), {PLACE_BITS}) + {last} - i), 1, "
            f"greatest(size(words) - {gram - 1}, 1)))")
    # After steps of 1, 2, 4 ... each place holds the smallest key of the window that starts there.
    smallest, step = "keys", 1
    while step < window:
        smallest = f"transform(array({smallest}), m -> zip_with(m, slice(m, {step + 1}, size(m)), (a, b) -> least(a, b)))[0]"
        step *= 2
    kept = f"array_distinct(slice({smallest}, 1, greatest(size(keys) - {window - 1}, 1)))"
    each = f"k -> named_struct('hash', cast(shiftright(k, {PLACE_BITS}) as int), 'position', cast({last} - (k & {last}) as int))"
    return F.expr(f"transform({keys}, keys -> transform({kept}, {each}))[0]")


def likeness(a: str, b: str) -> Column:
    """Share of distinct hashes that two fingerprints have in common."""
    return F.expr(f"size(array_intersect({a}.hash, {b}.hash)) / size(array_union({a}.hash, {b}.hash))")


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal ``hash:position`` pairs."""
    return F.expr(f"array_join(transform({fingerprint}, f -> concat(lpad(hex(f.hash), 8, '0'), ':', hex(f.position))), ' ')")


def next_ids(ids: DataFrame, rows: int = 10_000) -> DataFrame:
    """``id, next_id`` in descending order of ids; the first follows the last.

    Ids are ordered within ranges of about ``rows``; only one row per range is ordered as a whole.
    """
    low, high, total = ids.agg(F.min("id"), F.max("id"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * rows // max(1, total))
    ids = ids.withColumn("range", F.floor((F.col("id") - F.lit(low or 0)) / width))
    tops = (ids.groupBy("range").agg(F.max("id").alias("top"))
            .select("range", F.lead("top").over(Window.orderBy(F.desc("range"))).alias("below")))
    within = F.lead("id").over(Window.partitionBy("range").orderBy(F.desc("id")))
    return (ids.withColumn("within", within).join(tops, "range")
            .select("id", F.coalesce("within", "below", F.lit(high)).alias("next_id")))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_chars, next_id, edited, fingerprint, edited_fingerprint`` of every text.

    In the edited text the last third of the characters (rounded down) gives way to as many
    from the start of the next document. Null texts count as empty; ids must be unique
    integers, and rows with a null id take no part. Other columns are not read.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    sizes = stored(texts.select("id", F.char_length("text").cast("long").alias("n_chars")), "text-sizes")
    order = stored(next_ids(sizes.select("id")).join(sizes, "id"), "next-documents")
    asked = order.select(F.col("next_id").alias("id"), F.col("id").alias("for_id"), F.col("next_id").alias("after"), F.floor(F.col("n_chars") / 3).alias("n"))
    heads = texts.join(asked, "id").select(F.col("for_id").alias("id"), F.col("after").alias("next_id"), F.expr("left(text, cast(n as int))").alias("head"))
    edited = (texts.join(heads, "id").withColumn("n_chars", F.char_length("text").cast("long"))
              .withColumn("edited", F.expr("concat(left(text, cast(n_chars - floor(n_chars / 3) as int)), head)")))
    return edited.select("id", "n_chars", "next_id", "edited", winnow("text").alias("fingerprint"),
                         winnow("edited").alias("edited_fingerprint"))


def with_likeness(prints: DataFrame) -> DataFrame:
    """``prints`` with ``near_edited`` and ``near_next``, the likeness to the edited text and to the next document."""
    after = prints.select(F.col("id").alias("next_id"), F.col("fingerprint").alias("next"))
    return (prints.join(after, "next_id").withColumn("near_edited", likeness("fingerprint", "edited_fingerprint"))
            .withColumn("near_next", likeness("fingerprint", "next")).drop("next"))
