"""Toxicity by weak supervision.

Many voters look for words, word starts and patterns. A generative label model estimates
by expectation-maximisation how often each voter fires on toxic and on clean texts, and
how far voters repeat each other; a linear classifier learns its posterior labels.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.frames import stored
from tickwise.llm.labelled import labelled_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled documents that train the model, at most about.
TRAINING_ROWS = 20_000
#: Insults and slurs of general use; each is a voter of its own.
INSULTS = """bastard clown coward creep crap dimwit disgusting dumb dumbass fool freak garbage hate hideous idiot idiotic
imbecile jerk kill loser lunatic moron moronic pathetic pig psycho retard scum scumbag shut sick slut stupid trash ugly
useless vermin vile whore worthless abruti bouffon connard crétin débile imbécile minable ordure pourri abschaum arschloch
dummkopf idiotisch miststück trottel versager widerlich asqueroso basura cabrón estúpido idiota imbécil inútil patético""".split()
#: Patterns that vote besides single words: address with an insult, and spelled-out or masked letters.
PATTERNS = [r"\b(?:you|u)(?: are|'re| r) (?:an? |such |so |all )?(?:\w+ )?(?:idiot|moron|loser|trash|stupid|scum|pathetic)",
            r"\b(?:[a-z][*.@_-]){3,}[a-z]\b", r"\b(?:go|just) (?:die|away|to hell)\b"]
#: Lengths of word starts that may become voters.
STARTS = range(4, 8)
#: Distinct words with the same start that a voter may ask for, at most.
FAMILY = 3
#: Distinct words up to which a text is full evidence for a term; longer texts hold many terms by chance.
USUAL_WORDS = 200
#: How often a toxic and a clean text are labelled toxic, as far as labels are trusted.
LABELLED_TOXIC = 0.95, 0.02


def word_terms(words: set[str]) -> set[str]:
    """Starts of words, marked with one ``*`` for each distinct word that has them, up to ``FAMILY``.

    Inflected insults seldom repeat word for word; a text that holds several words on one stem shows them.
    """
    counts = Counter(w[:n] for w in words for n in STARTS if len(w) >= n)
    return {start + "*" * n for start, count in counts.items() for n in range(1, min(count, FAMILY) + 1)}


def terms(text: str) -> set[str]:
    """Distinct lower-case words of a text, and its marked word starts."""
    words = set(re.findall(r"\w+", text.lower()))
    return words | word_terms(words)


def copy_key(text: str) -> int:
    """Equal for most copies and near-copies: the smallest hash of three words in a row."""
    words = text.split()
    return min((xxhash.xxh64_intdigest(" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2)))) >> 1


def one_of_copies(known: DataFrame) -> DataFrame:
    """``text, label`` with one text for each label and group of near-copies, so that no widely copied text decides."""
    key = F.pandas_udf(lambda texts: pd.Series([copy_key(t) for t in texts], dtype="int64"), "long")
    return known.groupBy("label", key("text").alias("copy")).agg(F.min_by("text", "id").alias("text")).drop("copy")


def found_terms(known: DataFrame, most: int = 200) -> list[str]:
    """Terms that at least 1 % of the toxic texts hold, at ten times the rate of clean ones.

    Rates within each class count, so it does not matter how rare toxic labels are. A text
    beyond ``USUAL_WORDS`` counts in part. Of terms that start alike the one that tells most
    is taken.
    """
    texts = stored(one_of_copies(known), "distinct-texts")
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1.0, 0), sizes.get(0.0, 0)

    def counted(label: int, wanted: dict[str, float] | None = None) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = Counter()
            for batch in batches:
                for text in batch["text"].to_pylist():
                    found = terms(text)
                    part = min(1.0, USUAL_WORDS / max(1, sum("*" not in t for t in found)))
                    for term in found if wanted is None else found & wanted.keys():
                        seen[term] += part
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.float64())],
                                             names=["term", "n"])
        rows = texts.where(F.col("label") == label).mapInArrow(count, "term string, n double")
        return rows.groupBy("term").agg(F.sum("n").alias("n"))

    often = {r["term"]: r["n"] for r in counted(1).where(F.col("n") >= max(3, toxic // 100)).collect()}
    seen = {r["term"]: r["n"] for r in counted(0, often).collect()}
    ratio = {t: (n + 0.5) / (toxic + 1) * (clean + 1) / (seen.get(t, 0) + 0.5) for t, n in often.items()}
    told = {t: often[t] * np.log(ratio[t]) for t in often if ratio[t] >= 10}
    chosen: dict[str, str] = {}
    for term in sorted(told, key=lambda t: (-told[t], "*" in t, -len(t), t)):
        start = term.rstrip("*")[:STARTS[0]]
        chosen.setdefault(start, term)
    return list(chosen.values())[:most]


def label_model(votes: np.ndarray, label: np.ndarray, turns: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Posterior probability that each row is toxic, and how much likelier toxic rows make each voter fire.

    A voter that does not fire abstains: texts of one language say nothing about voters for
    another. Voters that fire together more than the class explains share their weight. The
    given label is a voter of known reliability.
    """
    given = np.where(label > 0, np.log(LABELLED_TOXIC[0] / LABELLED_TOXIC[1]), np.log((1 - LABELLED_TOXIC[0]) / (1 - LABELLED_TOXIC[1])))
    posterior = np.clip(label, 0.02, 0.98)
    for _ in range(turns):
        share = np.clip(posterior.mean(), 0.001, 0.999)
        on = (posterior @ votes + 0.1) / (posterior.sum() + 1)
        off = ((1 - posterior) @ votes + 0.01) / ((1 - posterior).sum() + 1)
        rest = votes - np.outer(posterior, on) - np.outer(1 - posterior, off)
        covariance = rest.T @ rest / len(votes)
        spread = np.sqrt(np.diag(covariance)) + 1e-6
        overlap = np.clip(covariance / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(overlap, 1)
        weight = 1 / np.where(overlap > 0.1, overlap, 0).sum(axis=1).clip(1)
        odds = given + votes @ (weight * np.log(on / off)) + np.log(share / (1 - share))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior, on / off


@dataclass
class ToxicityModel:
    """Scores texts from 0 to 1; higher means toxic."""

    voters: dict[str, int]
    weights: np.ndarray
    #: 1 for voters that tell toxic texts from clean ones, 0 for those that fire on both.
    telling: np.ndarray

    def __post_init__(self) -> None:
        self.beginnings = {term[:STARTS[0]] for term in self.voters if term.endswith("*")}

    def votes(self, text: str) -> np.ndarray:
        fired, lower = np.zeros(len(self.voters) + len(PATTERNS)), text.lower()
        words = set(re.findall(r"\w+", lower))
        # Few words begin like a voter; only theirs are cut to every length.
        begun = word_terms({w for w in words if w[:STARTS[0]] in self.beginnings})
        for term in self.voters.keys() & (words | begun if begun else words):
            fired[self.voters[term]] = 1
        fired[len(self.voters):] = [re.search(p, lower) is not None for p in PATTERNS]
        return fired

    def features(self, votes: np.ndarray) -> np.ndarray:
        votes = votes * self.telling
        return np.c_[votes, np.minimum(votes.sum(axis=1), 3), votes.any(axis=1), np.ones(len(votes))]

    def scores(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(votes) @ self.weights, -30, 30)))

    def score(self, text: Column) -> Column:
        """The score of each text, null texts as empty ones."""
        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            if not len(texts):
                return pd.Series([], dtype=float)
            return pd.Series(self.scores(np.stack([self.votes(t or "") for t in texts])))
        return score(text)


def fit_linear(x: np.ndarray, target: np.ndarray, ridge: float = 1.0, turns: int = 25) -> np.ndarray:
    """Weights of a logistic model for targets between 0 and 1, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (target - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on about ``rows`` labelled documents (a documented bound), never on held-out ones.

    Without any usable label the listed insults alone decide.
    """
    known = stored(labelled_texts(docs, labels, label, rows), "labelled-texts")
    voters = {t: i for i, t in enumerate(dict.fromkeys([*INSULTS, *found_terms(known)]))}
    count = len(voters) + len(PATTERNS)
    model = ToxicityModel(voters, np.r_[np.zeros(count + 1), 4.0, -2.0], np.ones(count))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired = [np.r_[model.votes(t.as_py()), y.as_py()].astype(np.int8).tobytes()
                     for t, y in zip(batch["text"], batch["label"])]
            yield pa.RecordBatch.from_arrays([pa.array(fired, pa.binary())], names=["votes"])

    fired = known.mapInArrow(vote, "votes binary").collect()  # at most ``rows``
    if fired:
        table = np.stack([np.frombuffer(r["votes"], np.int8) for r in fired]).astype(float)
        posterior, ratio = label_model(table[:, :-1], table[:, -1])
        model.telling = (ratio > 3).astype(float)
        model.weights = fit_linear(model.features(table[:, :-1]), posterior)
    return model
