"""Refetch ranges on hand-made bars: weekends, holidays and the order of faults."""

import datetime as dt

from tickwise.plans.refetch import refetch_ranges

UTC = dt.timezone.utc


def _bar(symbol, day, close=1.0, hours=48):
    # made-up bars of invented tickers, fetched some hours after the start of their day
    date = dt.date(2024, 1, day)
    fetched = dt.datetime(2024, 1, day, tzinfo=UTC) + dt.timedelta(hours=hours)
    return ("global", symbol, date, close, fetched, "America/New_York")


def test_faults_join_over_weekends_and_stop_at_sound_bars(spark):
    # 5 January 2024 is a Friday; nobody has a bar on Tuesday the 9th, so it is no session.
    full = [_bar("FULL", d) for d in (3, 4, 5, 8, 10, 11, 12)]
    gaps = [_bar("GAPS", 3), _bar("GAPS", 5, close=None), _bar("GAPS", 8, close=None, hours=1),
            _bar("GAPS", 10), _bar("GAPS", 12, hours=1)]
    late = [_bar("LATE", 6), _bar("LATE", 10), _bar("LATE", 13)]
    bars = spark.createDataFrame(full + gaps + late, "vendor string, symbol string, date date, close double, "
                                                     "fetched_at timestamp, _tz string")
    got = {(r.symbol, r.from_date.day, r.to_date.day, r.missing, r.provisional, r.no_close)
           for r in refetch_ranges(bars).collect()}
    assert got == {("GAPS", 4, 8, 1, 1, 1), ("GAPS", 11, 12, 1, 1, 0), ("LATE", 8, 8, 1, 0, 0), ("LATE", 11, 12, 2, 0, 0)}
