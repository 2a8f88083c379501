"""Rank correlation of features and labels against pandas and on hand-made rows."""

import numpy as np

from tickwise.plans import datasets
from tickwise.plans.feature_labels import feature_label_correlation_job, rank_correlation


def test_ties_signs_and_constant_columns(spark):
    rows = [("up", float(v), float(v)) for v in (3, 1, 2, 2)] + [("down", float(v), -float(v)) for v in (5, 5, 7)]
    rows += [("flat", 1.0, float(v)) for v in range(3)] + [("one", 1.0, 2.0)]
    got = rank_correlation(spark.createDataFrame(rows, "k string, value double, label double"), ["k"]).collect()
    assert {r.k: (r.rows, r.rank_corr) for r in got} == {"up": (4, 1.0), "down": (3, -1.0), "flat": (3, None), "one": (1, None)}


def test_equals_the_correlation_of_pandas_ranks(spark, tables):
    root, *_ = tables
    want = {}
    for version, job, label in (("v1", datasets.features_return_ensemble_job, "target"),
                                ("v2", datasets.features_direction_job, "intraday_ret"),
                                ("v3", datasets.features_pullback_job, "target")):
        for symbol, g in job(spark, root).toPandas().groupby("symbol"):
            ranks = g.drop(columns=["symbol", "date", "cls"], errors="ignore").astype(float).round(6).rank()
            with np.errstate(invalid="ignore", divide="ignore"):
                corr = ranks.corrwith(ranks[label])
            want |= {(version, symbol, c): (len(g), corr[c]) for c in ranks if c != label}
    got = {(r.version, r.symbol, r.feature): (r.rows, r.rank_corr) for r in feature_label_correlation_job(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (rows, corr) in want.items():
        assert got[key][0] == rows
        assert (got[key][1] is None and np.isnan(corr)) or abs(got[key][1] - corr) < 1e-6, key
