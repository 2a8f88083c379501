"""Index closes: repeats and row order do not matter, and a later fetch always wins."""

import datetime as dt

from pyspark.sql import functions as F

from tickwise.sources import feeds
from tickwise.sources.indices import index_closes
from tickwise.sources.schemas import INDEX_FEED

UTC = dt.timezone.utc


def test_repeats_and_order_do_not_matter(spark, data_root):
    feed = feeds.index_feed(spark, data_root)
    once = index_closes(feed)
    again = index_closes(feed.unionByName(feed).orderBy(F.rand(7)))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_later_fetch_wins_and_missing_close_loses(spark):
    day = dt.datetime(2024, 3, 4, 15, 0, tzinfo=UTC)     # a Seoul session, made up for the test
    early, late = dt.datetime(2024, 3, 5, 7, tzinfo=UTC), dt.datetime(2024, 3, 6, 7, tzinfo=UTC)
    rows = [("^KS11", day, "Asia/Seoul", 2600.0, early),
            ("^KS11", day, "Asia/Seoul", 2610.0, late),
            ("^KS11", day, "Asia/Seoul", float("nan"), late),
            ("^GSPC", day, "America/New_York", None, late),
            ("^XQ50", day, "Asia/Seoul", 1.0, late)]
    got = {(r.index_name, r.date): r.close for r in index_closes(spark.createDataFrame(rows, INDEX_FEED)).collect()}
    assert got == {("KOSPI", dt.date(2024, 3, 5)): 2610.0, ("SP500", dt.date(2024, 3, 4)): None}
