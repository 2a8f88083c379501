"""How strongly each strategy's features go with the label they are meant to forecast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.features import DIRECTION_FEATURES, PULLBACK_FEATURES, RETURN_FEATURES
from tickwise.plans.datasets import Folder


def long_features(rows: DataFrame, version: str, features: list[str], label: str) -> DataFrame:
    """One row per training row and feature, values rounded to six decimals."""
    pairs = ", ".join(f"struct('{c}' AS feature, round(double({c}), 6) AS value)" for c in features)
    return (rows.selectExpr("symbol", f"round(double({label}), 6) AS label", f"inline(array({pairs}))")
            .withColumn("version", F.lit(version)))


def twice_mean_rank(column: str, keys: list[str]) -> str:
    """SQL for twice a value's rank within its group, where equal values share their mean rank.

    It is the value's smallest rank plus its largest.
    """
    window = f"(PARTITION BY {', '.join(keys)} ORDER BY {column})"
    return f"rank() OVER {window} + count(1) OVER {window}"


def rank_correlation(rows: DataFrame, keys: list[str], a: str = "value", b: str = "label") -> DataFrame:
    """``rows`` and ``rank_corr`` of columns ``a`` and ``b`` per group of ``keys``.

    Sums over ranks are whole numbers, so the order of the rows doesn't matter. A group
    where either column has one value throughout gets null.
    """
    ranked = rows.selectExpr(*keys, f"{twice_mean_rank(a, keys)} AS x", f"{twice_mean_rank(b, keys)} AS y")
    sums = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *(
        F.expr(f"sum(cast({e} AS decimal(38, 0)))").alias(n)
        for n, e in {"sx": "x", "sy": "y", "sxx": "x * x", "syy": "y * y", "sxy": "x * y"}.items()))
    spread = "(double(rows * sxx - sx * sx) * double(rows * syy - sy * sy))"
    return sums.selectExpr(*keys, "rows", f"CASE WHEN {spread} > 0 THEN double(rows * sxy - sx * sy) / sqrt{spread} END AS rank_corr")


def feature_label_correlation(folder: Folder) -> DataFrame:
    """Rank correlation of every feature with its strategy's label, per symbol with training rows."""
    folder = folder.reduced()
    parts = [long_features(folder.return_features(), "v1", RETURN_FEATURES, "target"),
             long_features(folder.direction_features(), "v2", DIRECTION_FEATURES, "intraday_ret"),
             long_features(folder.pullback_features(), "v3", PULLBACK_FEATURES, "target")]
    return rank_correlation(reduce(DataFrame.unionByName, parts), ["version", "symbol", "feature"])


def feature_label_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_label_correlation(Folder(spark, root))
