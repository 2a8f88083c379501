"""Explicit schemas of the raw feeds; nothing is inferred, so tickers keep leading zeros."""

from pyspark.sql import types as T

BAR_FEED = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_ts", T.TimestampType()),
    T.StructField("tz", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

INDEX_FEED = T.StructType([
    T.StructField("index_code", T.StringType()),
    T.StructField("bar_ts", T.TimestampType()),
    T.StructField("tz", T.StringType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

BOT_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("trigger_kind", T.StringType()),
])

TICKER_LISTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

UPLOADS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

BARS = T.StructType([
    T.StructField("vendor", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

INDEX_CLOSES = T.StructType([
    T.StructField("index_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("close", T.DoubleType()),
])

FEEDS = {
    "bar_feed": BAR_FEED,
    "index_feed": INDEX_FEED,
    "bot_runs": BOT_RUNS,
    "ticker_lists": TICKER_LISTS,
    "uploads": UPLOADS,
}

# The stored bars table also keeps the winning fetch and session start, so that later
# merges can apply the same latest-fetch rule.
STORED_BARS = T.StructType(BARS.fields + [
    T.StructField("fetch_id", T.LongType()),
    T.StructField("bar_ts", T.TimestampType()),
])
