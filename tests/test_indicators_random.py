"""Indicators on generated series (nulls, flat runs, zero volume, short series) against pandas."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwise.operators import indicators as ind
from tickwise.operators.windows import Series

S = Series(["symbol"])
EPS = 1e-9

price = st.one_of(st.none(), st.sampled_from([10.0, 10.5, 11.0, 9.5, 12.25]),
                  st.floats(min_value=1.0, max_value=500.0, allow_nan=False))
volume = st.one_of(st.none(), st.just(0), st.integers(min_value=0, max_value=10_000))
bar = st.tuples(price, price, volume)
one_series = st.lists(bar, min_size=1, max_size=80)
batch = st.lists(one_series, min_size=1, max_size=6)


def expected(g: pd.DataFrame) -> pd.DataFrame:
    c, o, v = g.close, g.open, g.volume
    p = c.ffill()
    out = pd.DataFrame({"date": g.date})
    out["ret_1"] = p / p.shift(1) - 1
    out["momentum_5"] = 100 * (p / p.shift(5) - 1)
    out["target"] = 100 * (p.shift(-1) / p - 1)
    out["macd"] = c.ewm(span=12, adjust=True).mean() - c.ewm(span=26, adjust=True).mean()
    d = c.diff()
    up, down = d.clip(lower=0), (-d).clip(lower=0)
    G, L = up.ewm(alpha=1 / 14, adjust=False).mean(), down.ewm(alpha=1 / 14, adjust=False).mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = 100 - 100 / (1 + G / L)
    out["rsi_r"] = rsi.where(~((G == 0) & (L == 0)))
    Ga, La = up.ewm(alpha=1 / 14, adjust=True).mean(), down.ewm(alpha=1 / 14, adjust=True).mean()
    out["rsi_a"] = 100 - 100 / (1 + Ga / (La + EPS))
    out["sma_20"] = c.rolling(20).mean()
    out["high10"] = c.rolling(10).max()
    out["dist"] = 100 * (c / out["high10"] - 1)
    out["ma60"] = v.rolling(60).mean()
    out["spike"] = (v > 2 * out["ma60"]).astype(int)
    out["obv"] = (np.sign(c.diff()) * v).fillna(0).cumsum()
    base = out["obv"].shift(5)
    out["obv_roc"] = np.where(base.isna(), np.nan,
                              np.where(base != 0, 100 * (out["obv"] / base.replace(0, np.nan) - 1),
                                       np.where(out["obv"] != 0, 0.0, np.nan)))
    ma5, ma20 = v.rolling(5).mean(), v.rolling(20).mean()
    out["vol_osc"] = 100 * (ma5 - ma20) / (ma20 + EPS)
    out["gap_guarded"] = 100 * (o / (c.shift(1) + EPS) - 1)
    out["intraday_ret"] = 100 * (c.shift(-1) - o.shift(-1)) / (o.shift(-1) + EPS)
    return out


def compute(df):
    df = ind.with_daily_return(df, S)
    df = ind.with_momentum(df, S)
    df = ind.with_forward_return(df, S)
    df = ind.with_macd(df, S)
    df = ind.with_rsi_recursive(df, S, name="rsi_r")
    df = ind.with_rsi_adjusted(df, S, name="rsi_a")
    df = ind.with_sma(df, S)
    df = ind.with_distance_from_high(df, S)
    df = ind.with_volume_spike(df, S)
    df = ind.with_obv(df, S)
    df = ind.with_volume_oscillator(df, S)
    df = ind.with_overnight_gap(df, S)
    return ind.with_intraday_label(df, S)


COLUMNS = ["ret_1", "momentum_5", "target", "macd", "rsi_r", "rsi_a", "sma_20", "high10", "dist", "ma60",
           "spike", "obv", "obv_roc", "vol_osc", "gap_guarded", "intraday_ret"]


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(batch)
def test_generated_series_match_pandas(spark, series_list):
    rows = []
    for k, bars in enumerate(series_list):
        for i, (o, c, v) in enumerate(bars):
            rows.append((f"S{k}", dt.date(2024, 1, 1) + dt.timedelta(days=i), o, c, v))
    df = spark.createDataFrame(rows, "symbol string, date date, open double, close double, volume long")
    got = compute(df).toPandas()
    for k, bars in enumerate(series_list):
        g = pd.DataFrame(bars, columns=["open", "close", "volume"], dtype=float)
        g["date"] = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(bars))]
        want = expected(g)
        mine = got[got.symbol == f"S{k}"].sort_values("date").reset_index(drop=True)
        for col in COLUMNS:
            a = mine[col].astype(float).to_numpy()
            b = want[col].astype(float).to_numpy()
            assert np.allclose(a, b, rtol=1e-7, atol=1e-7, equal_nan=True), (k, col, a, b)
