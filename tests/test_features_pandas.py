"""The strategies' feature rows and datasets against the pandas versions."""

import numpy as np
import pandas as pd

from tests.pandas_reference import (direction_rows, lookback, market_returns, per_symbol, pullback_rows,
                                    return_rows, return_rows_without_index, routed, scaled, windows)
from tickwise.plans import datasets


def compare(spark_df, want, cols):
    got = spark_df.toPandas()
    got["date"] = pd.to_datetime(got["date"])
    key = ["symbol", "date"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got.symbol.to_numpy() == want.symbol.to_numpy()).all()
    assert (got.date.to_numpy() == want.date.to_numpy()).all()
    for c in cols:
        a, b = got[c].astype(float).to_numpy(), want[c].astype(float).to_numpy()
        assert np.allclose(a, b, rtol=1e-7, atol=1e-7, equal_nan=True), c


def test_return_ensemble_features(spark, tables):
    root, bars, closes = tables
    market = market_returns(closes, 36)
    want = per_symbol(lookback(bars, months=36, min_bars=50), lambda g: return_rows(g, market))
    cols = ["rsi", "gap", "dow", "macd", "momentum_5", "kospi", "sp500", "vix", "sox_semi", "target"]
    compare(datasets.features_return_ensemble_job(spark, root), want, cols)


def test_pullback_features(spark, tables):
    root, bars, _ = tables
    want = per_symbol(lookback(bars, months=24, min_bars=60), pullback_rows)
    compare(datasets.features_pullback_job(spark, root), want, ["rsi", "macd", "dist", "spike", "target"])


def test_direction_features(spark, tables):
    root, bars, _ = tables
    want = per_symbol(routed(bars), direction_rows)
    cols = ["sma_20", "macd", "momentum_5", "gap", "dow", "pct_b", "obv_roc", "vol_osc", "intraday_ret", "cls"]
    compare(datasets.features_direction_job(spark, root), want, cols)


def test_scaler_stats_and_standardized_rows(spark, tables):
    root, bars, _ = tables
    rows = per_symbol(lookback(bars, months=24, min_bars=60), pullback_rows)
    cols = ["rsi", "macd", "dist", "spike", "target"]
    got = datasets.scaler_stats_job(spark, root).toPandas()
    for c in cols:
        g = rows.groupby("symbol")[c]
        want = pd.DataFrame({"mean": g.mean(), "scale": g.std(ddof=0).where(g.min() != g.max(), 1.0)})
        mine = got[got.column == c].set_index("symbol").sort_index()
        assert list(mine.index) == list(want.index)
        assert np.allclose(mine["mean"], want["mean"], rtol=1e-9) and np.allclose(mine["scale"], want["scale"], rtol=1e-9)
    z = scaled(rows, cols).rename(columns={c: c + "_z" for c in cols})
    compare(datasets.standardized_features_job(spark, root), z, [c + "_z" for c in cols])


def test_training_windows_and_split(spark, tables):
    root, bars, closes = tables
    rows = per_symbol(lookback(bars, months=24, min_bars=60), pullback_rows)
    z = scaled(rows, ["rsi", "macd", "dist", "spike", "target"]).sort_values(["symbol", "date"])
    want = {}
    for sym, g in z.groupby("symbol"):
        feats = g[["rsi", "macd", "dist", "spike"]].to_numpy()
        for i in range(10, len(g)):
            want[(sym, g.date.iloc[i])] = (feats[i - 10:i].ravel(), g.target.iloc[i])
    got = datasets.training_sequences_job(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        x, y = want[(r.symbol, pd.Timestamp(r.date))]
        assert np.allclose(r.x, x, rtol=1e-7, atol=1e-9) and abs(r.y - y) < 1e-7

    market = market_returns(closes, 36)
    ret = per_symbol(lookback(bars, months=36, min_bars=50), lambda g: return_rows(g, market))
    split = {(r.symbol, pd.Timestamp(r.date)): (r.k, r.c, r.is_train)
             for r in datasets.chronological_split_job(spark, root).collect()}
    expected = {}
    for sym, g in ret.sort_values("date").groupby("symbol"):
        c = len(g) - 15
        for i in range(15, len(g)):
            k = i - 14
            expected[(sym, g.date.iloc[i])] = (k, c, k <= int(0.8 * c))
    assert split == expected


def test_class_mean_return(spark, tables):
    root, bars, _ = tables
    rows = per_symbol(routed(bars), direction_rows)
    got = datasets.class_mean_return_job(spark, root).toPandas().set_index("symbol").sort_index()
    up = rows[rows.cls == 1].groupby("symbol").intraday_ret
    down = rows[rows.cls == 0].groupby("symbol").intraday_ret
    want = pd.DataFrame(index=sorted(rows.symbol.unique()))
    want["up_mean"], want["down_mean"] = up.mean(), down.mean()
    want["up_rows"], want["down_rows"] = up.size(), down.size()
    want = want.fillna({"up_rows": 0, "down_rows": 0})
    assert list(got.index) == list(want.index)
    for c in ["up_mean", "down_mean", "up_rows", "down_rows"]:
        assert np.allclose(got[c].astype(float), want[c].astype(float), equal_nan=True), c


def _same_windows(got_rows, want):
    assert len(got_rows) == len(want)
    for r in got_rows:
        x, y = want[(r.symbol, pd.Timestamp(r.date))]
        assert np.allclose(r.x, x, rtol=1e-7, atol=1e-9) and abs(r.y - y) < 1e-7


def test_return_features_without_index(spark, tables):
    root, bars, _ = tables
    want = per_symbol(lookback(bars, months=36, min_bars=50), return_rows_without_index)
    compare(datasets.features_return_no_index_job(spark, root), want,
            ["rsi", "gap", "dow", "macd", "momentum_5", "target"])


def test_ensemble_and_direction_sequences(spark, tables):
    root, bars, closes = tables
    market = market_returns(closes, 36)
    ret = per_symbol(lookback(bars, months=36, min_bars=50), lambda g: return_rows(g, market))
    feats = ["rsi", "gap", "dow", "macd", "momentum_5", "kospi", "sp500", "vix", "sox_semi"]
    z = scaled(ret, feats + ["target"])
    _same_windows(datasets.ensemble_sequences_job(spark, root).collect(), windows(z, feats, "target", 15))
    dirs = per_symbol(routed(bars), direction_rows)
    dfeats = ["sma_20", "macd", "momentum_5", "gap", "dow", "pct_b", "obv_roc", "vol_osc"]
    zd = scaled(dirs, dfeats)
    _same_windows(datasets.direction_sequences_job(spark, root).collect(), windows(zd, dfeats, "cls", 15))


def test_inference_windows(spark, tables):
    root, bars, _ = tables
    rows = per_symbol(lookback(bars, months=24, min_bars=60), pullback_rows)
    z = scaled(rows, ["rsi", "macd", "dist", "spike", "target"]).sort_values(["symbol", "date"])
    got = {r.symbol: r for r in datasets.inference_windows_job(spark, root).collect()}
    assert set(got) == set(z.symbol)
    for sym, g in z.groupby("symbol"):
        tail = g.tail(10)
        assert pd.Timestamp(got[sym].end_date) == tail.date.iloc[-1]
        assert np.allclose(got[sym].x, tail[["rsi", "macd", "dist", "spike"]].to_numpy().ravel(), rtol=1e-7, atol=1e-9)
