"""MACD and both RSIs over every whole clean-bar series, against pandas."""

import numpy as np
import pandas as pd

from tests.pandas_reference import gains, macd
from tickwise.plans import series


def _want(bars):
    out = []
    for (vendor, symbol), g in bars.sort_values("date").groupby(["vendor", "symbol"]):
        c = g.close.reset_index(drop=True)
        up, down = gains(c)
        G, L = up.ewm(alpha=1 / 14, adjust=False).mean(), down.ewm(alpha=1 / 14, adjust=False).mean()
        with np.errstate(divide="ignore", invalid="ignore"):
            rsi_r = (100 - 100 / (1 + G / L)).where(~((G == 0) & (L == 0)))
        Ga, La = up.ewm(alpha=1 / 14, adjust=True).mean(), down.ewm(alpha=1 / 14, adjust=True).mean()
        out.append(pd.DataFrame({"vendor": vendor, "symbol": symbol, "date": g.date.to_numpy(),
                                 "macd": macd(c).to_numpy(), "rsi_r": rsi_r.to_numpy(),
                                 "rsi_a": (100 - 100 / (1 + Ga / (La + 1e-9))).to_numpy()}))
    return pd.concat(out, ignore_index=True)


def _got(df, col, name):
    pdf = df.toPandas().rename(columns={col: name})
    pdf["date"] = pd.to_datetime(pdf["date"])
    return pdf


def test_exponential_series_jobs(spark, tables):
    root, bars, _ = tables
    want = _want(bars)
    key = ["vendor", "symbol", "date"]
    got = _got(series.macd_job(spark, root), "macd", "macd") \
        .merge(_got(series.rsi_recursive_job(spark, root), "rsi", "rsi_r"), on=key) \
        .merge(_got(series.rsi_adjusted_job(spark, root), "rsi", "rsi_a"), on=key)
    both = want.merge(got, on=key, suffixes=("_want", "_got"))
    assert len(both) == len(want) == len(got)
    for c in ["macd", "rsi_r", "rsi_a"]:
        assert np.allclose(both[c + "_got"].astype(float), both[c + "_want"].astype(float),
                           rtol=1e-7, atol=1e-7, equal_nan=True), c
