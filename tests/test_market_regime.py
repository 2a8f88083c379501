"""The market regime fails open: gaps or a short panel leave the trend flag true."""

import datetime as dt

from tickwise.operators.market import market_regime


def _closes(spark, kospi, sp500):
    # made-up falling index levels on consecutive days up to the as-of date
    end = dt.date(2026, 12, 31)
    rows = []
    for name, series in (("KOSPI", kospi), ("SP500", sp500)):
        for k, c in enumerate(reversed(series)):
            rows.append((name, end - dt.timedelta(days=k), c))
    return spark.createDataFrame(rows, "index_name string, date date, close double")


def test_falling_index_is_a_downtrend_unless_a_close_is_missing(spark):
    falling = [float(100 - i) for i in range(30)]
    gap = list(falling)
    gap[-5] = None
    got = {r.market: r.trend_ok for r in market_regime(_closes(spark, gap, falling), "2026-12-31").collect()}
    assert got == {"KR": True, "US": False}


def test_short_panel_leaves_the_flag_true(spark):
    got = {r.market: r.trend_ok for r in market_regime(_closes(spark, [5.0, 4.0], [3.0]), "2026-12-31").collect()}
    assert got == {"KR": True, "US": True}
