"""Spans of sessions to fetch again from a vendor: bars missing, unfinished or without a close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.windows import dealt_by
from tickwise.plans.feed_reports import PROVISIONAL_BARS_SQL, session_close
from tickwise.sources import feeds
from tickwise.sources.bars import CLEAN_BARS_SQL, latest_fetch

MARKET = "if(coalesce(symbol rlike '^[0-9]+$|[.](KS|KQ)$', false), 'KR', 'US')"


def refetch_ranges(bars: DataFrame, table_rows: int | None = None) -> DataFrame:
    """Each series' longest stretches of faulty sessions, from its first bar to its last.

    ``bars`` are current bars with ``close``, ``fetched_at`` and their zone ``_tz``. A market's
    sessions are the weekdays on which any of its series has a bar. They are numbered, so a
    stretch is what lies between the numbers of two sound bars that follow each other, and no
    series is filled up with the sessions it lacks. Bars on weekends only bound a series.
    ``table_rows``, the size of the table behind ``bars``, sets the number of tasks.
    """
    bars = bars.select("vendor", "symbol", "date", F.expr(MARKET).alias("market"),
                       F.coalesce(F.col("fetched_at") < session_close(), F.lit(False)).alias("provisional"),
                       F.col("close").isNull().alias("no_close"))
    # One row per market and calendar date, however many series there are: small enough to broadcast.
    dates = bars.select("market", "date").distinct().selectExpr(
        "market", "date", "weekday(date) < 5 AS session",
        "count_if(weekday(date) < 5) OVER (PARTITION BY market ORDER BY date) AS number")
    sessions = dates.where("session").select("market", "number", "date")

    sound = "session AND NOT provisional AND NOT no_close"
    if table_rows is not None:
        bars = dealt_by(bars, table_rows, "vendor", "symbol")
    parts = (bars.join(F.broadcast(dates), ["market", "date"])
             .withColumn("part", F.expr(f"count_if({sound}) OVER (PARTITION BY vendor, symbol ORDER BY date)"))
             .groupBy("vendor", "symbol", "market", "part").agg(
                 # The session before the stretch: the sound bar that opens the part, or the one before the series.
                 F.expr(f"min(number - int(session AND NOT ({sound})))").alias("before"), F.max("number").alias("last"),
                 F.expr("count_if(session AND provisional)").alias("provisional"),
                 F.expr("count_if(session AND no_close AND NOT provisional)").alias("no_close"))
             .withColumn("after", F.expr("lead(before, 1, last + 1) OVER (PARTITION BY vendor, symbol ORDER BY part)"))
             .where("after - before > 1"))
    first = sessions.select("market", (F.col("number") - 1).alias("before"), F.col("date").alias("from_date"))
    last = sessions.select("market", (F.col("number") + 1).alias("after"), F.col("date").alias("to_date"))
    return (parts.join(F.broadcast(first), ["market", "before"]).join(F.broadcast(last), ["market", "after"])
            .selectExpr("vendor", "symbol", "from_date", "to_date",
                        "after - before - 1 - provisional - no_close AS missing", "provisional", "no_close"))


def refetch_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    feed = feeds.bar_feed(spark, root)
    bars = latest_fetch(feed, carry=("tz",), values=("close",))
    return refetch_ranges(bars.withColumnRenamed("tz", "_tz"), feed.count())


# Pairs every series with its market's sessions and names each one's fault.
REFETCH_RANGES_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}), early AS ({PROVISIONAL_BARS_SQL}),
b AS (SELECT vendor, symbol, date, close,
             CASE WHEN regexp_matches(symbol, '^[0-9]+$|[.](KS|KQ)$') THEN 'KR' ELSE 'US' END AS market
      FROM clean),
sessions AS (SELECT DISTINCT market, date FROM b WHERE isodow(date) < 6),
series AS (SELECT vendor, symbol, market, MIN(date) AS a, MAX(date) AS z FROM b GROUP BY ALL),
checked AS (
  SELECT s.vendor, s.symbol, c.date,
         CASE WHEN b.date IS NULL THEN 'missing' WHEN e.date IS NOT NULL THEN 'provisional'
              WHEN b.close IS NULL THEN 'no_close' END AS fault
  FROM series s JOIN sessions c ON c.market = s.market AND c.date BETWEEN s.a AND s.z
  LEFT JOIN b ON b.vendor = s.vendor AND b.symbol = s.symbol AND b.date = c.date
  LEFT JOIN early e ON e.vendor = s.vendor AND e.symbol = s.symbol AND e.date = c.date
),
parts AS (SELECT *, COUNT(*) FILTER (fault IS NULL) OVER (PARTITION BY vendor, symbol ORDER BY date) AS part FROM checked)
SELECT vendor, symbol, MIN(date) AS from_date, MAX(date) AS to_date,
       COUNT(*) FILTER (fault = 'missing') AS missing, COUNT(*) FILTER (fault = 'provisional') AS provisional,
       COUNT(*) FILTER (fault = 'no_close') AS no_close
FROM parts WHERE fault IS NOT NULL GROUP BY vendor, symbol, part
"""
