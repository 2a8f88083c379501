"""Indicators on small hand-made series, against values worked out from the formulas."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from tickwise.operators import indicators as ind
from tickwise.operators.windows import Series, with_ewm_adjusted, with_ewm_recursive, with_row_index

S = Series(["symbol"])
CLOSES = [10, 11, 10, 12, 12, 9]


def bars(spark, closes, volumes=None, opens=None):
    volumes = volumes or [100 * (i + 1) for i in range(len(closes))]
    opens = opens or closes
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i),
             None if o is None else float(o), None if c is None else float(c), v)
            for i, (o, c, v) in enumerate(zip(opens, closes, volumes))]
    return spark.createDataFrame(rows, "symbol string, date date, open double, close double, volume long")


def column(df, name):
    return [r[name] for r in df.orderBy("date").select(name).collect()]


def close_to(got, want, tol=1e-6):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g is not None and abs(g - w) <= tol * max(1.0, abs(w)), (got, want)


def test_macd_rsi_obv_hand_case(spark):
    df = ind.with_macd(bars(spark, CLOSES), S)
    df = ind.with_rsi_recursive(df, S, name="rsi_r")
    df = ind.with_rsi_adjusted(df, S, name="rsi_a")
    df = ind.with_obv(df, S)
    close_to(column(df, "macd"), [0, 0.022436, -0.002422, 0.058541, 0.090434, -0.020375])
    close_to(column(df, "rsi_r"), [None, 100, 92.857143, 93.809524, 93.809524, 76.147020])
    close_to(column(df, "rsi_a"), [None, 99.9999999, 48.148148, 75.504711, 75.504711, 39.370056])
    close_to(column(df, "obv"), [0, 200, -100, 300, 300, -300])


def test_exponential_averages_with_a_gap(spark):
    rows = [("A", dt.date(2024, 1, 1 + i), x) for i, x in enumerate([1.0, None, 3.0])]
    df = with_row_index(spark.createDataFrame(rows, "symbol string, date date, x double"), S)
    df = with_ewm_adjusted(df, {"adj": ("x", 0.25)}, S)
    df = with_ewm_recursive(df, {"rec": "x"}, 0.25, S)
    close_to(column(df, "adj"), [1, 1, 2.28])
    close_to(column(df, "rec"), [1, 1, 1.615385])


def test_averages_of_long_series_match_pandas(spark):
    # 15,000 rows, some missing, with one gap of 8,500 rows; longer than any block of the sums
    n = 15_000
    rng = np.random.default_rng(1)
    x = np.cumsum(rng.normal(size=n)) + 1000
    x[rng.random(n) < 0.05] = np.nan
    x[3_000:11_500] = np.nan
    dates = pd.date_range("1970-01-01", periods=n).date
    rows = [("L", d, None if math.isnan(v) else float(v)) for d, v in zip(dates, x)]
    df = with_row_index(spark.createDataFrame(rows, "symbol string, date date, x double"), S)
    df = with_ewm_adjusted(df, {"fast": ("x", 2 / 13), "slow": ("x", 2 / 27)}, S)
    df = with_ewm_recursive(df, {"rec": "x"}, 1 / 14, S)
    got = df.orderBy("date").toPandas()
    series = pd.Series(x)
    want = {"fast": series.ewm(span=12).mean(), "slow": series.ewm(span=26).mean(),
            "rec": series.ewm(alpha=1 / 14, adjust=False).mean()}
    for name, values in want.items():
        np.testing.assert_allclose(got[name].to_numpy(dtype=float), values.to_numpy(), rtol=1e-11)


def test_indicators_of_long_series_match_pandas(spark):
    n = 15_000
    close = pd.Series(np.cumsum(np.random.default_rng(2).normal(size=n)) + 1000)
    rows = [("L", d, float(c)) for d, c in zip(pd.date_range("1970-01-01", periods=n).date, close)]
    df = ind.with_macd(spark.createDataFrame(rows, "symbol string, date date, close double"), S)
    df = ind.with_rsi_adjusted(ind.with_rsi_recursive(df, S, name="rsi_r"), S, name="rsi_a")
    assert df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = df.orderBy("date").toPandas()
    gain, loss = close.diff().clip(lower=0), (-close.diff()).clip(lower=0)
    want = {"macd": close.ewm(span=12).mean() - close.ewm(span=26).mean()}
    for name, adjust in (("rsi_r", False), ("rsi_a", True)):
        g, lo = (v.ewm(alpha=1 / 14, adjust=adjust).mean() for v in (gain, loss))
        want[name] = 100 - 100 / (1 + g / lo)
    for name, values in want.items():
        np.testing.assert_allclose(got[name].to_numpy(dtype=float), values.to_numpy(), rtol=1e-8, atol=1e-8)


def test_rolling_frames_need_every_row(spark):
    df = ind.with_sma(bars(spark, [1, 2, None, 4, 5, 6]), S, n=3, name="m")
    close_to(column(df, "m"), [None, None, None, None, None, 5])
    df = ind.with_bollinger(bars(spark, [1, 2, 4] * 7), S)
    assert column(df, "mid")[:19] == [None] * 19


def test_obv_rate_of_change_zero_bases(spark):
    # closes chosen so that obv runs 0, 0, 0, 0, 0, 0, then moves
    df = ind.with_obv(bars(spark, [5, 5, 5, 5, 5, 5, 6, 6, 6, 6, 6], volumes=[1] * 11), S)
    roc = column(df, "obv_roc")
    assert roc[5] is None          # 0 -> 0
    assert roc[6] == 0.0           # 0 -> 1


def test_volume_spike_is_zero_in_warm_up_and_at_exactly_twice(spark):
    vols = [100] * 59 + [200]
    df = ind.with_volume_spike(bars(spark, [10] * 60, volumes=vols), S)
    assert column(df, "spike") == [0] * 60
    vols = [100] * 59 + [300]
    df = ind.with_volume_spike(bars(spark, [10] * 60, volumes=vols), S)
    assert column(df, "spike")[-1] == 1


def test_flat_closes(spark):
    df = ind.with_rsi_recursive(bars(spark, [7] * 6), S, name="r")
    df = ind.with_rsi_adjusted(df, S, name="a")
    assert column(df, "r") == [None] * 6
    close_to(column(df, "a"), [None, 0, 0, 0, 0, 0])
