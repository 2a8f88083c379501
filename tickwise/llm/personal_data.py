"""Personal data in texts, in SQL functions only.

Exact patterns with their checks (digit counts, Luhn, byte ranges) give the base spans.
Further candidates, digit groups and secrets after a name, are put to labelers: a pattern, a
gazetteer and the words before them. Expectation-maximisation over the few possible vote
patterns estimates how reliable each labeler is. A logistic classifier of the spans' own
traits then learns from these estimates, and decides which candidates join the base spans.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.frames import stored
from tickwise.llm.span_sql import apart, let, matches, replaced

#: Each pattern starts where a search from the left would, without trying every start in a long run.
LABEL, RUN = "[A-Za-z0-9-]", "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{RUN})){RUN}++@{LABEL}++\.(?={LABEL})(?:(?!\.(?!{LABEL}))[A-Za-z0-9.-])*+"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:(?![ -](?![0-9]))[0-9 -])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A secret of six characters or more, to its end: dots and padding signs belong to it, but not a full stop after it.
PART = "[A-Za-z0-9_/+-]"
SECRET = rf"(?=[A-Za-z0-9_/+.=-]{{5}}\.*+[A-Za-z0-9_/+=-])(?!=)(?:[.=]*+{PART}++)++=*+"
CANDIDATE = (rf"(?i:password|passwd|secret|token|api_?key|iban|ssn)[\"' ]{{0,3}}[=:][\"' ]{{0,3}}{SECRET}"
             r"|[(+]?[0-9](?:[ ().-]*+[0-9]){6,}+")

BYTE_PART = "0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
DIGITS = "regexp_replace(x.m, '[^0-9]', '')"
LUHN = (f"aggregate(transform(filter(split(reverse({DIGITS}), ''), c -> c != ''), (c, i) -> "
        "if(i % 2 = 0, int(c), int(c) * 2 - if(int(c) > 4, 9, 0))), 0, (s, v) -> s + v) % 10 = 0")
#: Kind, pattern, what a text must hold to be searched at all, and the check of a match ``x.m``.
BASE = [
    ("email", EMAIL, "contains(text, '@')", "true"),
    ("ip", IP, "text rlike '[0-9][.][0-9]'", f"x.m rlike '^{BYTE_PART}([.]{BYTE_PART}){{3}}$'"),
    ("card", CARD, "text rlike '[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]'",
     f"char_length({DIGITS}) between 13 and 19 and {LUHN}"),
    ("phone", PHONE, "text rlike '[+][0-9]'", f"char_length({DIGITS}) between 9 and 15"),
]
NAMED, VALUE = "x.m rlike '^[A-Za-z]'", "regexp_replace(x.m, '^[A-Za-z_]+[\"\\' ]*[=:][\"\\' ]*', '')"
DATED = "x.m rlike '^[12][0-9]{3}[.-][01][0-9][.-][0-3][0-9]'"
#: Words that announce personal data.
ANNOUNCED = "x.before rlike '(?i)(phone|tel|call|mobile|fax|card|visa|account|iban|ssn|passport|contact)[^a-z]{0,4}$'"
ASSIGNED = "x.m rlike '^[A-Za-z_]+[\"\\' ]*(=|:[ ]*[\"\\'])'"
#: Dialling codes in use, and names that stand for secrets only.
DIALLED = "x.m rlike '^([+]|00)(1|7|20|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])[ (-]|^[(]?0[1-9]'"
SECRETIVE = "x.m rlike '^(?i)(password|passwd|secret|api_?key|token)'"
SHORT_NUMBER = f"char_length({DIGITS}) between 9 and 12 and not {DATED}"
#: Each labeler votes on numbers and on named secrets: by their form, by a list, and by what leads up to them.
LABELERS = [f"if({NAMED}, {VALUE} rlike '[0-9]', {SHORT_NUMBER})", f"if({NAMED}, {SECRETIVE}, {DIALLED})",
            f"if({NAMED}, {ASSIGNED}, {ANNOUNCED})"]
#: What the classifier knows of a span: kind, length, characters, separators, prefix and the words before.
TRAITS = [NAMED, f"char_length({VALUE}) >= 16", f"{VALUE} rlike '[A-Za-z]' and {VALUE} rlike '[0-9]'", SHORT_NUMBER,
          "x.m rlike '[0-9][ ().-]+[0-9]'", "x.m rlike '^[(+0]'", ANNOUNCED, ASSIGNED]


def bits(rules: list[str]) -> str:
    """SQL for a number with one bit per rule that holds."""
    return " + ".join(f"if({rule}, {1 << i}, 0)" for i, rule in enumerate(rules))


def with_spans(texts: DataFrame) -> DataFrame:
    """``texts`` (with a column ``text``) with its base spans and further candidates.

    ``base`` holds structs of kind, start and end, by kind and start. ``candidates`` holds
    start, end, votes (one bit per labeler) and traits (one bit each) of spans that touch no
    base span.
    """
    place = "'start', x.start, 'end', x.end"
    found = [f"if({holds}, transform(filter({matches('text', pattern)}, x -> {check}), "
             f"x -> named_struct('kind', '{kind}', {place})), array())" for kind, pattern, holds, check in BASE]
    rated = (f"transform({let('others', matches('text', CANDIDATE), apart('others', 'base'))}, "
             f"x -> named_struct({place}, 'votes', {bits(LABELERS)}, 'traits', {bits(TRAITS)}))")
    return (texts.withColumn("base", F.expr(f"concat({', '.join(found)})"))
            .withColumn("candidates", F.expr(f"if(text rlike '[0-9][0-9 ().-]{{5}}|[=:]', {rated}, array())")))


def beliefs(counts: dict[int, int], turns: int = 50) -> dict[int, float]:
    """How likely candidates with each vote pattern are personal data.

    ``counts`` says how many candidates got each pattern. Each labeler has a rate of voting
    on personal data and on other spans, estimated by expectation-maximisation.
    """
    n, total = len(LABELERS), sum(counts.values())
    on, off, share = [0.8] * n, [0.2] * n, 0.5

    def belief(votes: int) -> float:
        odds = math.log(share / (1 - share)) + sum(
            math.log(on[i] / off[i]) if votes >> i & 1 else math.log((1 - on[i]) / (1 - off[i])) for i in range(n))
        return 1 / (1 + math.exp(-odds))

    for _ in range(turns if total else 0):
        sure = {v: belief(v) for v in counts}
        yes = sum(c * sure[v] for v, c in counts.items())
        share = min(0.99, max(0.01, yes / total))
        for i in range(n):
            fired = [(c * sure[v], c * (1 - sure[v])) for v, c in counts.items() if v >> i & 1]
            # The rates keep to their side of one half, so that a vote never speaks against its span.
            on[i] = min(0.99, max(0.5, (sum(a for a, _ in fired) + 0.8) / (yes + 1)))
            off[i] = min(0.5, max(0.01, (sum(b for _, b in fired) + 0.2) / (total - yes + 1)))
    return {v: belief(v) for v in counts}


def trait_weights(counts: dict[tuple[int, int], int], turns: int = 25) -> list[float]:
    """The intercept and one weight per trait of a logistic classifier of spans.

    ``counts`` says how many candidates have each pair of votes and traits. The classifier
    learns the beliefs that follow from the votes, and sees the traits only. A small penalty
    on the weights keeps them finite; without candidates nothing is accepted.
    """
    if not counts:
        return [-1.0] + [0.0] * len(TRAITS)
    votes: dict[int, int] = {}
    for (v, _), c in sorted(counts.items()):
        votes[v] = votes.get(v, 0) + c
    sure = beliefs(votes)
    rows = sorted(counts.items())
    x = np.array([[1.0] + [t >> i & 1 for i in range(len(TRAITS))] for (_, t), _ in rows])
    y, n = np.array([sure[v] for (v, _), _ in rows]), np.array([float(c) for _, c in rows])
    weights, penalty = np.zeros(x.shape[1]), np.diag([0.01] + [0.1] * len(TRAITS))
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - penalty @ weights
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + penalty, slope)
        weights += step / max(1.0, float(np.abs(step).max()) / 2)
    return weights.tolist()


def span_counts(spans: DataFrame) -> dict[tuple[int, int], int]:
    """How many candidates have each pair of votes and traits; there are at most 2 to the number of rules."""
    rated = spans.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.traits").count()
    return {(r["votes"], r["traits"]): r["count"] for r in rated.collect()}


def accepted(weights: list[float]) -> str:
    """SQL for the base spans and the candidates that the classifier accepts, as kind ``other``."""
    score = " + ".join([f"{weights[0]!r}D"] + [f"{w!r}D * (c.traits >> {i} & 1)" for i, w in enumerate(weights[1:])])
    return f"concat(base, transform(filter(candidates, c -> {score} > 0), c -> named_struct('kind', 'other', 'start', c.start, 'end', c.end)))"


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, base, spans`` of every document: arrays of kind, start and end in characters.

    ``spans`` holds the base spans and those that the classifier adds. Null texts count as
    empty and have no spans; repeated rows are searched each; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = stored(with_spans(texts).drop("text"), "personal-spans")
    return found.select("id", "base", F.expr(accepted(trait_weights(span_counts(found)))).alias("spans"))


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every personal span in its texts replaced by its kind, as in ``<email>``.

    A column ``n_chars`` follows the new length. Null texts stay null. The spans are stored
    beside their rows, so that every text is searched once.
    """
    row = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = stored(with_spans(row).drop("text"), "personal-rows")
    text = f"row.`{text_col}`"
    new = (found.withColumn("spans", F.expr(accepted(trait_weights(span_counts(found)))))
           .withColumn("new", F.expr(f"if(size(spans) = 0 or {text} is null, {text}, {replaced(text, 'spans')})")))
    columns = {c: F.col("row")[c] for c in docs.columns} | {text_col: F.col("new")}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("new").cast(docs.schema["n_chars"].dataType)
    return new.select(*(column.alias(c) for c, column in columns.items()))
