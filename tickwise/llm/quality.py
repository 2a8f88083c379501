"""Text quality from document statistics.

Random Fourier features of the statistics approximate a Gaussian kernel. Each partition
sums its part of the normal equations, whose solution gives ridge scores; an isotonic
fit on rows left out of them turns the scores into probabilities.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.frames import stored
from tickwise.llm.labelled import labelled_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled documents that train the model, at most about.
TRAINING_ROWS = 30_000
FEATURES = 256
RIDGE = 1e-3
#: Kinds of bytes whose shares describe a text.
BYTE_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:'\"()?",
              b"!", b"|", b"#$%&*@^~_=+<>/\\{}[]", bytes(range(128, 256))]
KIND_OF_BYTE = np.array([[byte in kind for kind in BYTE_KINDS] for byte in range(256)], float)


def text_statistics(text: str) -> np.ndarray:
    """Statistics of one whole text; an empty text has its own, constant values."""
    data, words = text.encode(), text.split()
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ KIND_OF_BYTE / max(1, len(data))
    counts, lines = Counter(words), text.split("\n")
    pairs = len(set(zip(words, words[1:])))
    n = max(1, len(words))
    return np.r_[np.sqrt(shares), np.log1p(len(words)), min(40, len(text) / n),
                 len(counts) / n ** 0.9, pairs / n, max(counts.values(), default=0) / n, len(set(lines)) / len(lines),
                 sum(not w[-1].isalnum() for w in counts) / max(1, len(counts)),
                 sum(w.isupper() for w in counts) / max(1, len(counts))]


@dataclass
class QualityModel:
    """Scores texts from 0 to 1; higher means that label 1 is likelier."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.centre) / self.scale, -4, 4)
        waves = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.c_[waves, np.ones(len(x))]

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.steps, self.levels)

    def score(self, text: Column) -> Column:
        """The score of each text, null texts as empty ones."""
        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            if not len(texts):
                return pd.Series([], dtype=float)
            return pd.Series(self.scores(np.stack([text_statistics(t or "") for t in texts])))
        return score(text)


def isotonic(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing levels closest to the labels in score order, by pooling neighbours."""
    order = np.argsort(score, kind="stable")
    blocks: list[list[float]] = []
    for s, y in zip(score[order].tolist(), label[order].tolist()):
        blocks.append([y, 1, s])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, at = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + at]
    steps = np.array([at / n for _, n, at in blocks])
    # The outer levels hold one more row between the labels, so that no score is certain.
    ends = [k in (0, len(blocks) - 1) for k in range(len(blocks))]
    return steps, np.array([(total + 0.5 * end) / (n + end) for (total, n, _), end in zip(blocks, ends)])


def partition_sums(rows: DataFrame, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``z.T @ z`` over all rows, with ``z`` the transformed rows; each partition sends one matrix."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                z = transform(batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1))
                total = z.T @ z if total is None else total + z.T @ z
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sum"])

    parts = rows.select("x").coalesce(16).mapInArrow(sums, "sum binary").collect()
    total = sum(np.frombuffer(p["sum"]) for p in parts)
    size = int(np.sqrt(len(total)))
    return total.reshape(size, size)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS,
                features: int = FEATURES, seed: int = 0) -> QualityModel:
    """Train on about ``rows`` labelled documents (a documented bound), never on held-out ones.

    Without any usable label every text scores 0.5.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [np.r_[text_statistics(t.as_py()), y.as_py()] for t, y in zip(batch["text"], batch["label"])]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(x, pa.list_(pa.float64()))], names=["id", "x"])

    known = labelled_texts(docs, labels, label, rows)
    kind = known.schema["id"].dataType.simpleString()
    known = stored(known.mapInArrow(describe, f"id {kind}, x array<double>"), "text-statistics")
    calibrates = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(4)) == 0
    size = len(text_statistics(""))
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(size, features)) / np.sqrt(size)
    model = QualityModel(np.zeros(size), np.ones(size), frequencies, rng.uniform(0, 2 * np.pi, features),
                         np.zeros(features + 1), np.array([0.0]), np.array([0.5]))
    if known.isEmpty():
        return model
    moments = partition_sums(known, lambda x: np.c_[np.ones(len(x)), x[:, :-1]])
    model.centre = moments[0, 1:] / moments[0, 0]
    model.scale = np.sqrt(np.maximum(np.diag(moments)[1:] / moments[0, 0] - model.centre ** 2, 1e-6))
    trains = known.where(~calibrates)
    trains = known if trains.isEmpty() else trains
    sums = partition_sums(trains, lambda x: np.c_[model.features(x[:, :-1]), x[:, -1]])
    gram, target = sums[:-1, :-1], sums[:-1, -1]
    model.weights = np.linalg.solve(gram + RIDGE * gram[-1, -1] / features * np.eye(len(gram)), target)
    left = known.where(calibrates)
    x = np.array([r["x"] for r in (known if left.isEmpty() else left).collect()])  # at most ``rows``
    model.steps, model.levels = isotonic(model.features(x[:, :-1]) @ model.weights, x[:, -1])
    return model
