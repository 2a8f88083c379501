"""Exact top-k search by inner product over a pivot-distance index.

With one more component all vectors get the length of the longest, and the highest inner
product becomes the smallest distance. Every vector is keyed by its nearest pivot and the
distance to it. A query visits a pivot's vectors in annuli of that distance, and the
triangle inequality tells which annuli can hold nothing better than what it has found.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.frames import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIVOTS = 32
#: Vectors from which pivots are chosen and every query gets its first bound.
SAMPLE_ROWS = 2_000
#: Queries that are sent to all tasks at once.
QUERY_ROWS = 4_096
#: Vectors that one annulus holds at most.
ANNULUS_ROWS = 256


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Rows of doubles; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size))
    out[np.repeat(np.arange(len(vectors)), lengths),
        np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy()
    return out


def choose_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Vectors of the sample that lie far apart: each next one is farthest from those taken."""
    chosen, far = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(pivots, len(sample)):
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        if far.max() == 0:
            break
        chosen.append(int(far.argmax()))
    return sample[chosen]


def id_scores(queries: np.ndarray, own: np.ndarray, x: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids`` in order, and each query's highest score with their rows; none with its ``own`` id."""
    order = np.argsort(ids, kind="stable")
    ids, starts = np.unique(ids[order], return_index=True)
    scores = np.maximum.reduceat(queries @ x[order].T, starts, axis=1)
    scores[own[:, None] == ids] = -np.inf
    return ids, scores


def search_index(x: np.ndarray, ids: np.ndarray, pivot: np.ndarray, radius: np.ndarray, pivots: np.ndarray, queries: np.ndarray,
                 own_ids: np.ndarray, bound: np.ndarray, k: int, reach: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(query, id, score)`` arrays that hold the ``k`` best other ids of ``x`` for every query.

    ``bound`` is a score that each query's ``k`` best surely reach; it rises on the way.
    ``reach`` is the squared length that all augmented vectors share.
    """
    lengths = (queries ** 2).sum(axis=1)
    best, best_ids = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
    order = np.lexsort((radius, pivot))
    for p in np.unique(pivot):
        own = order[pivot[order] == p]
        to_pivot = np.sqrt(np.maximum(lengths + reach - 2 * queries @ pivots[p], 0))
        annuli = [own[i:i + ANNULUS_ROWS] for i in range(0, len(own), ANNULUS_ROWS)]
        annuli.sort(key=lambda rows: abs(radius[rows].mean() - np.median(to_pivot)))
        for rows in annuli:
            gap = np.maximum(np.maximum(to_pivot - radius[rows[-1]], radius[rows[0]] - to_pivot) - 1e-6 * reach ** 0.5, 0)
            near = np.flatnonzero((lengths + reach - gap ** 2) / 2 >= bound - 0.5)
            if not len(near):
                continue
            found, scores = id_scores(queries[near], own_ids[near], x[rows], ids[rows])
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            scores, found = np.take_along_axis(scores, top, axis=1), found[top]
            # An id that is among the best already keeps one place, with its higher score.
            same = (best_ids[near][:, :, None] == found[:, None, :]) & np.isfinite(best[near])[:, :, None]
            held = np.maximum(best[near], np.where(same, scores[:, None, :], -np.inf).max(axis=2))
            both, both_ids = np.c_[held, np.where(same.any(axis=1), -np.inf, scores)], np.c_[best_ids[near], found]
            first = np.argsort(-both, axis=1, kind="stable")[:, :k]
            best[near], best_ids[near] = np.take_along_axis(both, first, axis=1), np.take_along_axis(both_ids, first, axis=1)
            bound = np.maximum(bound, best[:, -1])
            good = (scores >= bound[near][:, None]) & np.isfinite(scores)
            yield np.repeat(near, good.sum(axis=1)), found[good], scores[good]


def top_scores(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256,
               id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: for each query its ``k`` best other ids.

    Components become ``floor(scale * x)``; the score is the inner product, ties go to the
    smaller id. ``is_query`` is an SQL condition on the input that marks the queries. Rows
    with a null id, a null or empty vector, or a null or non-finite component take no part. A repeated id
    is asked and ranked once, with the highest score of its vectors. Pivots come from a bounded sample; the index
    holds every row, and queries go to it in blocks of ``QUERY_ROWS``.
    """
    spark = vectors.sparkSession
    usable = (f"`{id_col}` is not null and size(`{vector_col}`) > 0 and forall(`{vector_col}`, "
              "v -> v is not null and not isnan(v) and abs(v) < double('infinity'))")
    whole = stored(vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.expr(is_query), F.lit(False)).alias("is_query"),
        F.transform(vector_col, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("x")), "vectors")
    total, most, size, asked = whole.agg(
        F.count("*"), F.max(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v)), F.max(F.size("x")),
        F.count_if("is_query")).first()
    schema = "query_id long, rank int, id long, score long"
    if not asked:
        return spark.createDataFrame([], schema)
    sample = whole.where(F.pmod(F.xxhash64("id"), F.lit(max(1, total // SAMPLE_ROWS))) == 0).select("id", "x").limit(2 * SAMPLE_ROWS).toArrow()
    sample_ids, sample = sample["id"].to_numpy(), matrix(sample["x"].combine_chunks(), size)
    known = np.unique(sample, axis=0)
    augment = lambda x: np.c_[x, np.sqrt(np.maximum(most - (x ** 2).sum(axis=1), 0))]
    pivots = choose_pivots(augment(known), PIVOTS) if len(known) else np.zeros((1, size + 1))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = augment(matrix(batch["x"], size))
            far = np.sqrt(np.maximum((x ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * x @ pivots.T, 0))
            nearest = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["x"], pa.array(nearest.astype(np.int32)),
                                              pa.array(far[np.arange(len(x)), nearest])], names=["id", "x", "pivot", "radius"])

    index = stored(whole.select("id", "x").mapInArrow(key, "id long, x array<double>, pivot int, radius double")
                   .repartition(max(8, total // 20_000)).sortWithinPartitions("pivot", "radius"), "pivot-index")
    blocks, found = asked // QUERY_ROWS + 1, None
    for block in range(blocks):
        asks = whole.where(F.col("is_query") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "x").distinct().toArrow()
        if not len(asks):
            continue
        queries, own_ids = matrix(asks["x"].combine_chunks(), size), asks["id"].to_numpy()
        first = np.full(len(queries), -np.inf)
        if len(np.unique(sample_ids)) >= k:
            first = np.partition(id_scores(queries, own_ids, sample, sample_ids)[1], -k, axis=1)[:, -k]
        shared = spark.sparkContext.broadcast((own_ids, queries, first))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked_ids, asked_x, bound = shared.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                radius, pivot = batch["radius"].to_numpy(), batch["pivot"].to_numpy()
                for query, row, score in search_index(matrix(batch["x"], size), batch["id"].to_numpy(), pivot, radius,
                                                      pivots[:, :size], asked_x, asked_ids, bound, k, most):
                    yield pa.RecordBatch.from_arrays([pa.array(asked_ids[query]), pa.array(row),
                                                      pa.array(score.astype(np.int64))], names=["query_id", "id", "score"])

        near = index.mapInArrow(search, "query_id long, id long, score long")
        near = stored(near, "near-vectors")
        found = near if found is None else found.union(near)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
