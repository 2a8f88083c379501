"""Skip reasons per strategy and symbol, against the pandas feature sets."""

import numpy as np
import pandas as pd

from tests.pandas_reference import (AS_OF, direction_rows, lookback, market_returns, per_symbol, pullback_rows,
                                    return_rows, routed)
from tickwise.plans import strategies
from tickwise.plans.datasets import Folder


def _routed_counts(bars):
    b = bars.copy()
    ticker = np.where(b.symbol.str.fullmatch(r"[0-9]+"), b.symbol + ".KS", b.symbol)
    b["symbol"] = pd.Series(ticker, index=b.index).str.replace(".KS", "", regex=False)
    universe = set(b[b.vendor.isin(["global", "kr_local"])].symbol)
    counts = routed_all(b)
    return universe, counts


def routed_all(b):
    korean = b.symbol.str.fullmatch(r"[0-9]+")
    kr = b[korean & (b.vendor == "kr_local") & (b.date >= AS_OF - pd.Timedelta(days=400)) & (b.date <= AS_OF)]
    us = b[~korean & (b.vendor == "global") & (b.date >= AS_OF - pd.DateOffset(months=12)) & (b.date <= AS_OF)]
    return pd.concat([kr, us]).groupby("symbol").size()


def test_symbol_status(spark, tables):
    root, bars, closes = tables
    got = {(r.version, r.symbol): (r.bars, r.status, r.reason)
           for r in strategies.symbol_status(Folder(spark, root)).collect()}
    want = {}
    glob = set(bars[bars.vendor == "global"].symbol)
    market = market_returns(closes, 36)
    for version, months, minimum, rows in [
        ("v1", 36, 50, per_symbol(lookback(bars, months=36, min_bars=50), lambda g: return_rows(g, market))),
        ("v3", 24, 60, per_symbol(lookback(bars, months=24, min_bars=60), pullback_rows)),
    ]:
        counts = lookback(bars, months=months).groupby("symbol").size()
        ready = set(rows.symbol)
        screened = set()
        if version == "v3":
            for sym, g in lookback(bars, months=24, min_bars=60).groupby("symbol"):
                ma60 = g.volume.rolling(60).mean()
                if (g.volume > 2 * ma60).astype(int).tail(15).sum() > 0:
                    screened.add(sym)
        for sym in glob:
            n = int(counts.get(sym, 0))
            reason = ("short_history" if n < minimum else
                      "no_spike" if version == "v3" and sym not in screened else
                      "few_rows" if sym not in ready else None)
            want[(version, sym)] = (n, "ok" if reason is None else "skipped", reason)
    universe, counts = _routed_counts(bars)
    ready = set(per_symbol(routed(bars), direction_rows).symbol)
    for sym in universe:
        n = int(counts.get(sym, 0))
        reason = "short_history" if n < 100 else "few_rows" if sym not in ready else None
        want[("v2", sym)] = (n, "ok" if reason is None else "skipped", reason)
    assert got == want
