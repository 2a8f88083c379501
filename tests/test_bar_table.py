"""The stored bars table: writes, upserts and the latest-fetch laws."""

import datetime as dt
import os
import tempfile

from tickwise.plans import feed_reports as fr
from tickwise.sources import bars as src
from tickwise.sources import feeds
from tickwise.sources.schemas import BAR_FEED
from tickwise.streaming.bar_merge import current_bars, merge_into_bars

UTC = dt.timezone.utc


def _feed(spark, rows):
    # made-up bars of an invented ticker, for the test only
    full = []
    for fetch_id, day, close, fetched_hour in rows:
        bar_ts = dt.datetime(2024, 5, day, 4, 0, tzinfo=UTC)
        fetched = dt.datetime(2024, 5, 20, fetched_hour, tzinfo=UTC)
        full.append((fetch_id, None, "global", "ABCD", bar_ts, "America/New_York", close, close, close, close,
                     100, fetched, fetched))
    return spark.createDataFrame(full, BAR_FEED)


def _closes(spark, path):
    return {r.date.day: r.close for r in current_bars(spark, path).collect()}


def test_newer_fetch_replaces_and_older_is_ignored(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="bars-", dir="/tmp"), "bars")
    merge_into_bars(_feed(spark, [(1, 6, 10.0, 5), (1, 7, 11.0, 5)]), path, "a")
    assert _closes(spark, path) == {6: 10.0, 7: 11.0}
    merge_into_bars(_feed(spark, [(2, 7, 12.0, 9)]), path, "b")      # newer fetch
    merge_into_bars(_feed(spark, [(0, 6, 99.0, 1)]), path, "c")      # older fetch, lands late
    merge_into_bars(_feed(spark, [(2, 7, 12.0, 9)]), path, "b")      # replayed batch
    merge_into_bars(_feed(spark, [(2, 7, 12.0, 9)]), path, "d")      # the same rows again
    assert _closes(spark, path) == {6: 10.0, 7: 12.0}
    src.compact_bars(spark, path, path + "-compacted")
    merge_into_bars(_feed(spark, [(3, 8, 13.0, 9)]), path + "-compacted", "e")
    assert _closes(spark, path + "-compacted") == {6: 10.0, 7: 12.0, 8: 13.0}
    assert spark.read.parquet(path + "-compacted").count() == 3


def test_clean_bars_ignore_row_order_and_repeats(spark, data_root):
    feed = feeds.bar_feed(spark, data_root)
    once = src.clean_bars(feed)
    twice = src.clean_bars(feed.unionByName(feed).orderBy("landed_at"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_point_in_time_equals_clean_bars_after_last_landing(spark, data_root):
    feed = feeds.bar_feed(spark, data_root)
    last = feed.agg({"landed_at": "max"}).first()[0]
    pit = src.point_in_time(feed, last)
    assert pit.exceptAll(src.clean_bars(feed)).count() == 0


def test_unusable_prices_become_null(spark):
    rows = _feed(spark, [(1, 6, float("nan"), 5), (1, 7, 0.0, 5), (1, 8, -3.0, 5), (1, 9, 5.0, 5)])
    got = {r.date.day: r.close for r in src.clean_bars(rows).collect()}
    assert got == {6: None, 7: None, 8: None, 9: 5.0}


def test_quarantine_sink_splits_rows(spark, data_root):
    base = tempfile.mkdtemp(prefix="quarantine-", dir="/tmp")
    feed = feeds.bar_feed(spark, data_root)
    fr.write_quarantine(feed, os.path.join(base, "quarantine"), os.path.join(base, "bars"), "all")
    bad = spark.read.parquet(os.path.join(base, "quarantine"))
    assert bad.count() == fr.bar_quarantine(feed).count() > 0
    valid, _ = fr.split_quarantine(feed)
    stored = current_bars(spark, os.path.join(base, "bars"))
    assert stored.exceptAll(src.clean_bars(valid)).count() == 0
    assert stored.where("close IS NULL OR open IS NULL").count() == 0


def test_quarantine_sink_keeps_stored_bars_of_other_symbols(spark):
    base = tempfile.mkdtemp(prefix="quarantine-", dir="/tmp")
    first = _feed(spark, [(1, 6, 10.0, 5)])
    other = first.selectExpr("*").replace("ABCD", "WXYZ", "symbol")  # made-up tickers
    for name, feed in (("first", first), ("second", other)):
        fr.write_quarantine(feed, os.path.join(base, "quarantine"), os.path.join(base, "bars"), name)
    assert {r.symbol for r in current_bars(spark, os.path.join(base, "bars")).collect()} == {"ABCD", "WXYZ"}
