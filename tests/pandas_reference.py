"""Pandas versions of the strategies' feature rows, written from the formulas.

Every indicator is recomputed per symbol with pandas (``ewm``, ``rolling``, ``ffill``)
from clean bars and index closes read with the reference SQL in DuckDB.
"""

import numpy as np
import pandas as pd

from tickwise.sources.bars import CLEAN_BARS_SQL
from tickwise.sources.indices import INDEX_CLOSES_SQL

AS_OF = pd.Timestamp("2026-12-31")
EPS = 1e-9


def lookback(bars, months=None, days=None, vendor="global", min_bars=0):
    start = AS_OF - pd.DateOffset(months=months) if months else AS_OF - pd.Timedelta(days=days)
    sl = bars[(bars.vendor == vendor) & (bars.date >= start) & (bars.date <= AS_OF)]
    n = sl.groupby("symbol")["date"].transform("size")
    return sl[n >= min_bars].sort_values(["symbol", "date"])


def macd(c):
    return c.ewm(span=12, adjust=True).mean() - c.ewm(span=26, adjust=True).mean()


def gains(c):
    d = c.diff()
    return d.clip(lower=0), (-d).clip(lower=0)


def per_symbol(df, fn):
    return pd.concat([fn(g.copy()) for _, g in df.groupby("symbol", sort=True)], ignore_index=True)


def return_rows(g, market):
    p = g.close.ffill()
    g["target"] = 100 * (p.shift(-1) / p - 1)
    up, down = gains(g.close)
    G, L = up.ewm(alpha=1 / 14, adjust=False).mean(), down.ewm(alpha=1 / 14, adjust=False).mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        g["rsi"] = 100 - 100 / (1 + G / L)
    g.loc[(G == 0) & (L == 0), "rsi"] = np.nan
    g["gap"] = 100 * (g.open / g.close.shift(1) - 1)
    g["dow"] = g.date.dt.weekday
    g["macd"] = macd(g.close)
    g["momentum_5"] = 100 * (p / p.shift(5) - 1)
    g = g.merge(market, on="date", how="left").sort_values("date")
    cols = ["rsi", "gap", "dow", "macd", "momentum_5", "kospi", "sp500", "vix", "sox_semi", "target"]
    g[cols] = g[cols].ffill()
    g = g.dropna(subset=cols)
    return g if len(g) >= 16 else g.iloc[0:0]


def market_returns(closes, months):
    sl = closes[(closes.date >= AS_OF - pd.DateOffset(months=months)) & (closes.date <= AS_OF)]
    panel = sl.pivot_table(index="date", columns="index_name", values="close", aggfunc="max", dropna=False)
    panel = panel.reindex(sorted(sl.date.unique()))
    out = pd.DataFrame({"date": panel.index})
    for name in ["KOSPI", "SP500", "VIX", "SOX_SEMI"]:
        p = panel[name].ffill() if name in panel else pd.Series(np.nan, index=panel.index)
        out[name.lower()] = (p / p.shift(1) - 1).fillna(0).to_numpy()
    return out


def pullback_rows(g):
    ma60 = g.volume.rolling(60).mean()
    g["spike"] = (g.volume > 2 * ma60).astype(int)
    if g.spike.tail(15).sum() == 0:
        return g.iloc[0:0]
    up, down = gains(g.close)
    G, L = up.ewm(alpha=1 / 14, adjust=True).mean(), down.ewm(alpha=1 / 14, adjust=True).mean()
    g["rsi"] = 100 - 100 / (1 + G / (L + EPS))
    g["macd"] = macd(g.close)
    g["dist"] = 100 * (g.close / g.close.rolling(10).max() - 1)
    p = g.close.ffill()
    g["target"] = 100 * (p.shift(-1) / p - 1)
    g = g.dropna(subset=["rsi", "macd", "dist", "spike", "target"])
    return g if len(g) >= 50 else g.iloc[0:0]


def direction_rows(g):
    c, o, v = g.close, g.open, g.volume
    p = c.ffill()
    g["sma_20"] = c.rolling(20).mean()
    g["macd"] = macd(c)
    g["momentum_5"] = 100 * (p / p.shift(5) - 1)
    g["gap"] = 100 * (o / (c.shift(1) + EPS) - 1)
    g["dow"] = g.date.dt.weekday
    mid, sd = c.rolling(20).mean(), c.rolling(20).std()
    up, lo = mid + 2 * sd, mid - 2 * sd
    g["pct_b"] = (c - lo) / (up - lo + EPS)
    obv = (np.sign(c.diff()) * v).fillna(0).cumsum()
    base = obv.shift(5)
    roc = np.where(base.isna(), np.nan, np.where(base != 0, 100 * (obv / base.replace(0, np.nan) - 1),
                                                 np.where(obv != 0, 0.0, np.nan)))
    g["obv_roc"] = roc
    ma5, ma20 = v.rolling(5).mean(), v.rolling(20).mean()
    g["vol_osc"] = 100 * (ma5 - ma20) / (ma20 + EPS)
    g["intraday_ret"] = 100 * (c.shift(-1) - o.shift(-1)) / (o.shift(-1) + EPS)
    g["cls"] = (g.intraday_ret > 0).astype(int)
    cols = ["sma_20", "macd", "momentum_5", "gap", "dow", "pct_b", "obv_roc", "vol_osc", "intraday_ret"]
    g = g.dropna(subset=cols)
    return g if len(g) >= 16 else g.iloc[0:0]


def routed(bars):
    b = bars.copy()
    ticker = np.where(b.symbol.str.fullmatch(r"[0-9]+"), b.symbol + ".KS", b.symbol)
    b["symbol"] = pd.Series(ticker, index=b.index).str.replace(".KS", "", regex=False)
    korean = b.symbol.str.fullmatch(r"[0-9]+")
    kr = b[korean & (b.vendor == "kr_local") & (b.date >= AS_OF - pd.Timedelta(days=400)) & (b.date <= AS_OF)]
    us = b[~korean & (b.vendor == "global") & (b.date >= AS_OF - pd.DateOffset(months=12)) & (b.date <= AS_OF)]
    both = pd.concat([kr, us])
    n = both.groupby("symbol")["date"].transform("size")
    return both[n >= 100].sort_values(["symbol", "date"])




def load_tables(con):
    """Clean bars and index closes of a DuckDB connection, with pandas dates."""
    bars = con.execute(CLEAN_BARS_SQL).fetchdf()
    bars["date"] = pd.to_datetime(bars["date"])
    bars["volume"] = bars["volume"].astype(float)
    closes = con.execute(INDEX_CLOSES_SQL).fetchdf()
    closes["date"] = pd.to_datetime(closes["date"])
    return bars, closes


def return_rows_without_index(g):
    """The return ensemble's rows when no index data exists: no join, no carrying."""
    p = g.close.ffill()
    g["target"] = 100 * (p.shift(-1) / p - 1)
    up, down = gains(g.close)
    G, L = up.ewm(alpha=1 / 14, adjust=False).mean(), down.ewm(alpha=1 / 14, adjust=False).mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        g["rsi"] = 100 - 100 / (1 + G / L)
    g.loc[(G == 0) & (L == 0), "rsi"] = np.nan
    g["gap"] = 100 * (g.open / g.close.shift(1) - 1)
    g["dow"] = g.date.dt.weekday
    g["macd"] = macd(g.close)
    g["momentum_5"] = 100 * (p / p.shift(5) - 1)
    g = g.dropna(subset=["rsi", "gap", "dow", "macd", "momentum_5", "target"])
    return g if len(g) >= 16 else g.iloc[0:0]


def scaled(rows, cols):
    """Each column standardized per symbol: population deviation, 1 when constant."""
    out = rows.copy()
    for c in cols:
        g = rows.groupby("symbol")[c]
        mean = g.transform("mean")
        std = g.transform(lambda x: x.std(ddof=0))
        const = g.transform("min") == g.transform("max")
        out[c] = (rows[c] - mean) / std.where(~const, 1.0)
    return out


def windows(rows, features, label, n):
    """{(symbol, date): (x, y)} for each row i >= n: rows i-n..i-1 flattened, row i's label."""
    out = {}
    for sym, g in rows.sort_values(["symbol", "date"]).groupby("symbol"):
        feats = g[features].to_numpy(dtype=float)
        for i in range(n, len(g)):
            out[(sym, g.date.iloc[i])] = (feats[i - n:i].ravel(), float(g[label].iloc[i]))
    return out
