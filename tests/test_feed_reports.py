"""Feed reports on hand-made rows: the late-landing threshold and repeated rows."""

import datetime as dt

from tickwise.plans.feed_reports import (fetch_load_by_symbol, late_landing_fetches, provisional_bars,
                                         vendor_close_reconciliation)
from tickwise.sources.schemas import BAR_FEED

UTC = dt.timezone.utc


def _rows(spark, specs):
    # made-up fetches of an invented ticker, for the test only
    rows = []
    for fetch_id, lag_seconds, copies in specs:
        fetched = dt.datetime(2024, 5, 1, 12, tzinfo=UTC)
        landed = fetched + dt.timedelta(seconds=lag_seconds)
        bar_ts = dt.datetime(2024, 4, 30, 4, tzinfo=UTC)
        row = (fetch_id, None, "global", "ABCD", bar_ts, "America/New_York", 1.0, 1.0, 1.0, 1.0, 10,
               fetched, landed)
        rows += [row] * copies
    return spark.createDataFrame(rows, BAR_FEED)


def test_exactly_one_day_late_is_not_reported(spark):
    feed = _rows(spark, [(1, 86_400, 1), (2, 86_401, 2), (3, 5, 1)])
    got = {r.fetch_id: (r.rows, r.lag_seconds) for r in late_landing_fetches(feed).collect()}
    assert got == {2: (1, 86_401)}


def test_load_counts_repeats_once_in_distinct_rows(spark):
    feed = _rows(spark, [(1, 5, 3), (2, 5, 1)])
    r = fetch_load_by_symbol(feed).first()
    assert (r.fetches, r.rows, r.distinct_rows, r.bars, r.redundant) == (2, 4, 2, 1, 1)


def test_provisional_bars_count_whole_minutes_before_the_close(spark):
    # made-up current bars: New York closes at 16:00 local (21:00 UTC in winter)
    close_utc = dt.datetime(2024, 1, 8, 21, 0, tzinfo=UTC)
    rows = [("global", "ABCD", dt.date(2024, 1, 8), close_utc - dt.timedelta(minutes=90, seconds=30),
             "America/New_York"),
            ("global", "EFGH", dt.date(2024, 1, 8), close_utc, "America/New_York"),
            ("kr_local", "123456", dt.date(2024, 1, 8), dt.datetime(2024, 1, 8, 6, 29, tzinfo=UTC), None)]
    bars = spark.createDataFrame(rows, "vendor string, symbol string, date date, fetched_at timestamp, _tz string")
    got = {r.symbol: r.minutes_early for r in provisional_bars(bars).collect()}
    assert got == {"ABCD": 90, "123456": 1}


def test_vendor_reconciliation_codes_and_missing_closes(spark):
    # made-up closes of two codes from both vendors
    day = dt.date(2024, 1, 8)
    rows = [("global", "123456.KS", day, 100.0), ("kr_local", "123456", day, 100.0),
            ("global", "654321.KQ", day, None), ("kr_local", "654321", day, 50.0),
            ("global", "ABCD", day, 10.0)]
    bars = spark.createDataFrame(rows, "vendor string, symbol string, date date, close double")
    got = {r.code: (r.matches, r.abs_diff) for r in vendor_close_reconciliation(bars).collect()}
    assert got == {"123456": (True, 0.0), "654321": (False, None)}
