"""Indicators at row t do not depend on rows after t (labels aside)."""

import datetime as dt

import numpy as np

from tickwise.operators import indicators as ind
from tickwise.operators.windows import Series

S = Series(["symbol"])
FEATURES = ["macd", "rsi_r", "rsi_a", "obv", "obv_roc", "ma5", "ma20", "vol_osc", "ma60", "spike",
            "high10", "dist", "mid", "upper", "lower", "pct_b", "gap_plain", "gap_guarded", "momentum_5"]


def _features(df):
    df = ind.with_macd(df, S)
    df = ind.with_rsi_recursive(df, S, name="rsi_r")
    df = ind.with_rsi_adjusted(df, S, name="rsi_a")
    df = ind.with_obv(df, S)
    df = ind.with_volume_oscillator(df, S)
    df = ind.with_volume_spike(df, S)
    df = ind.with_distance_from_high(df, S)
    df = ind.with_bollinger(df, S)
    df = ind.with_overnight_gap(df, S)
    return ind.with_momentum(df, S)


def test_truncating_the_future_changes_nothing(spark):
    rng = np.random.default_rng(11)
    n = 150
    close = np.round(100 + np.cumsum(rng.normal(size=n)), 2)
    close[rng.random(n) < 0.05] = np.nan  # gaps, as a bad-price row would leave
    rows = [("S", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(c) if np.isfinite(c) else None,
             float(c) if np.isfinite(c) else None, int(rng.integers(0, 1000))) for i, c in enumerate(close)]
    full = spark.createDataFrame(rows, "symbol string, date date, open double, close double, volume long")
    cut = 110
    head = spark.createDataFrame(rows[:cut], full.schema)
    a = {r.date: r for r in _features(full).collect()}
    b = {r.date: r for r in _features(head).collect()}
    for d, r in b.items():
        for c in FEATURES:
            x, y = a[d][c], r[c]
            assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(x)), (d, c, x, y)
