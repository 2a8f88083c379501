"""Tasks that run windows over series stay small, however adaptive execution merges partitions."""

import datetime as dt

import pytest

from tickwise.operators import windows
from tickwise.plans import datasets, refetch, series
from tickwise.sources import feeds, schemas
from tickwise.streaming.bar_merge import current_bars, merge_into_bars

UTC = dt.timezone.utc


@pytest.fixture
def root(spark, tmp_path, monkeypatch):
    # made-up bars of twelve invented tickers, and runs that list them
    monkeypatch.setattr(windows, "TASK_ROWS", 100)
    start = dt.datetime(2026, 6, 1, 14, tzinfo=UTC)
    feed = [(i * 100 + d, d, "global", f"T{i}", start + dt.timedelta(days=d), "America/New_York", 1.0, 1.0, 1.0, 1.0 + d, 5,
             start + dt.timedelta(days=d + 1), start + dt.timedelta(days=d + 1)) for i in range(12) for d in range(100)]
    tables = {"bar_feed": feed,
              "bot_runs": [(d, "v1", start + dt.timedelta(days=d), "cron") for d in range(100)],
              "ticker_lists": [(d, start, 200, '["T1", "T2"]') for d in range(100)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.FEEDS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [series.macd_job, series.rsi_adjusted_job, refetch.refetch_ranges_job])
def test_series_are_dealt_over_tasks_by_rows(spark, root, job):
    assert job(spark, root).rdd.getNumPartitions() == 12


def test_strategy_windows_are_dealt_over_tasks_by_rows(spark, root):
    folder = datasets.Folder(spark, root)
    for version in ("v1", "v2", "v3"):
        assert folder.lookback(version).rdd.getNumPartitions() == 12


def test_merged_bars_are_dealt_over_tasks_by_rows(spark, root, tmp_path):
    table = str(tmp_path / "bars")
    merge_into_bars(feeds.bar_feed(spark, root), table, "first")
    assert len(list((tmp_path / "bars" / "batch=first").glob("*.parquet"))) == 12
    bars = current_bars(spark, table)
    assert bars.count() == 1200 and bars.rdd.getNumPartitions() == 12
