"""Feed-quality reports over the raw bar and index feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import finite_or_null, local_date
from tickwise.session import fresh_folder
from tickwise.sources import feeds
from tickwise.sources.bars import CLEAN_BARS_SQL, add_bars, clean_bars, latest_fetch, session_date

PRICES = ["open", "high", "low", "close"]


def late_landing_fetches(feed: DataFrame, max_lag_seconds: int = 86_400) -> DataFrame:
    """Fetches whose first row landed more than ``max_lag_seconds`` after the vendor answered."""
    per_fetch = feed.dropDuplicates().groupBy("fetch_id").agg(
        F.min("vendor").alias("vendor"), F.min("symbol").alias("symbol"),
        F.count(F.lit(1)).alias("rows"), F.min("fetched_at").alias("fetched_at"),
        F.min("landed_at").alias("first_landed"))
    lag = F.floor((F.unix_micros("first_landed") - F.unix_micros("fetched_at")) / 1_000_000)
    return (per_fetch.withColumn("lag_seconds", lag.cast("long"))
            .where(F.col("lag_seconds") > max_lag_seconds))


def fetch_load_by_symbol(feed: DataFrame) -> DataFrame:
    """Per (vendor, symbol): fetches, rows, distinct rows, bars and redundant re-fetches.

    Exact repeats are folded by a pre-aggregation on all columns, which shrinks the
    data before the per-symbol shuffle; the hot symbol is then split by date first.
    """
    dated = session_date(feed)
    copies = dated.groupBy(*feed.columns, "date").agg(F.count(F.lit(1)).alias("_copies"))
    per_day = copies.groupBy("vendor", "symbol", "date").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    per_symbol = per_day.groupBy("vendor", "symbol").agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    fetches = copies.select("vendor", "symbol", "fetch_id").distinct() \
        .groupBy("vendor", "symbol").agg(F.count(F.lit(1)).alias("fetches"))
    out = per_symbol.join(fetches, ["vendor", "symbol"])
    return out.select("vendor", "symbol", "fetches", F.col("rows").cast("long"),
                      F.col("distinct_rows").cast("long"), "bars",
                      (F.col("distinct_rows") - F.col("bars")).cast("long").alias("redundant"),
                      "first_date", "last_date")


def quarantine_reason() -> F.Column:
    """The first rule a feed row breaks, or null when it is usable."""
    p = [F.col(c) for c in PRICES]
    missing = p[0].isNull() | p[1].isNull() | p[2].isNull() | p[3].isNull() \
        | F.isnan(p[0]) | F.isnan(p[1]) | F.isnan(p[2]) | F.isnan(p[3])
    nonpositive = (p[0] <= 0) | (p[1] <= 0) | (p[2] <= 0) | (p[3] <= 0)
    o, h, lo, c = p
    outside = (o > h) | (o < lo) | (c > h) | (c < lo)
    return (F.when(missing, F.lit("missing_price"))
            .when(nonpositive, F.lit("nonpositive_price"))
            .when(F.col("volume").isNull(), F.lit("missing_volume"))
            .when(F.col("volume") < 0, F.lit("negative_volume"))
            .when(h < lo, F.lit("inverted_range"))
            .when(outside, F.lit("outside_range")))


def split_quarantine(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with their reason) of the distinct feed rows."""
    tagged = feed.dropDuplicates().withColumn("reason", quarantine_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "fetch_id", "vendor", "symbol", "bar_ts", "fetched_at", "reason")
    return valid, bad


def bar_quarantine(feed: DataFrame) -> DataFrame:
    return split_quarantine(feed)[1]


def write_quarantine(feed: DataFrame, quarantine_path: str, bars_path: str, batch: str) -> None:
    """Write quarantined rows to their own table and add the valid rows' clean bars to the bars table.

    Both go under the name ``batch``; stored rows of other batches stay.
    """
    valid, bad = split_quarantine(feed)
    bad.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/batch={batch}")
    add_bars(latest_fetch(valid, keep_fetch_id=True), bars_path, batch)


def session_close() -> F.Column:
    """The instant a bar's session closes, from its ``vendor``, ``date`` and zone ``_tz``; null in an unknown zone."""
    zone = (F.when(F.col("vendor") == "kr_local", F.lit("Asia/Seoul"))
            .otherwise(F.col("_tz")))
    hour = F.when(zone == "Asia/Seoul", 15).when(zone == "America/New_York", 16)
    minute = F.when(zone == "Asia/Seoul", 30).when(zone == "America/New_York", 0)
    wall_clock = F.timestamp_micros(
        F.unix_date("date").cast("long") * 86_400_000_000 + (hour * 3600 + minute * 60).cast("long") * 1_000_000)
    return F.to_utc_timestamp(wall_clock, zone)


def provisional_bars(bars: DataFrame) -> DataFrame:
    """Current bars whose latest fetch came before their session closed."""
    out = bars.withColumn("_close", session_close()).where(F.col("fetched_at") < F.col("_close"))
    early = F.floor((F.unix_micros("_close") - F.unix_micros("fetched_at")) / 60_000_000)
    return out.select("vendor", "symbol", "date", "fetched_at", early.cast("long").alias("minutes_early"))


def provisional_bars_job(spark: SparkSession, root: str) -> DataFrame:
    bars = latest_fetch(feeds.bar_feed(spark, root), carry=("tz",)).withColumnRenamed("tz", "_tz")
    return provisional_bars(bars)


def index_revisions(feed: DataFrame) -> DataFrame:
    """Index sessions whose close changed between fetches: first and final value."""
    rows = (feed.withColumn("close", finite_or_null("close")).where(F.col("close").isNotNull())
            .withColumn("date", local_date("bar_ts", "tz")))
    per = rows.groupBy("index_code", "date").agg(
        F.min_by("close", F.struct("fetched_at", -F.col("close"))).alias("first_close"),
        F.max_by("close", F.struct("fetched_at", F.col("close"))).alias("final_close"),
        F.count_distinct("fetched_at").alias("fetches"))
    return per.where(F.col("first_close") != F.col("final_close")) \
        .select("index_code", "date", "first_close", "final_close", F.col("fetches").cast("long"))


def vendor_close_reconciliation(bars: DataFrame) -> DataFrame:
    """Closes of both vendors for each Korean code and date that both carry."""
    code = F.when(F.col("vendor") == "global",
                  F.regexp_replace("symbol", r"\.(KS|KQ)$", "")).otherwise(F.col("symbol"))
    keyed = bars.select(code.alias("code"), "date", "vendor", "close")
    glob = keyed.where(F.col("vendor") == "global").select("code", "date", F.col("close").alias("global_close"))
    local = keyed.where(F.col("vendor") == "kr_local").select("code", "date", F.col("close").alias("local_close"))
    both = glob.join(local, ["code", "date"])
    g, lc = F.col("global_close"), F.col("local_close")
    return both.select("code", "date", "global_close", "local_close",
                       F.coalesce(g == lc, F.lit(False)).alias("matches"),
                       F.abs(g - lc).alias("abs_diff"))


def late_landing_fetches_job(spark: SparkSession, root: str) -> DataFrame:
    return late_landing_fetches(feeds.bar_feed(spark, root))


def fetch_load_by_symbol_job(spark: SparkSession, root: str) -> DataFrame:
    return fetch_load_by_symbol(feeds.bar_feed(spark, root))


def bar_quarantine_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store unusable rows apart from the clean bars of the valid ones, under ``out_dir`` or a new folder; return the former."""
    out, feed = out_dir or fresh_folder(spark, "quarantine"), feeds.bar_feed(spark, root)
    write_quarantine(feed, f"{out}/quarantine", f"{out}/bars", "feed")
    return spark.read.schema(bar_quarantine(feed).schema).parquet(f"{out}/quarantine/batch=feed")


def index_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    return index_revisions(feeds.index_feed(spark, root))


def vendor_close_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return vendor_close_reconciliation(clean_bars(feeds.bar_feed(spark, root)))


# ---- reference SQL (DuckDB) ----------------------------------------------------------

LATE_LANDING_FETCHES_SQL = """
WITH d AS (SELECT DISTINCT * FROM bar_feed),
f AS (
  SELECT fetch_id, MIN(vendor) AS vendor, MIN(symbol) AS symbol, COUNT(*) AS rows,
         MIN(fetched_at) AS fetched_at, MIN(landed_at) AS first_landed
  FROM d GROUP BY fetch_id
)
SELECT *, CAST(floor((epoch_us(first_landed) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM f WHERE floor((epoch_us(first_landed) - epoch_us(fetched_at)) / 1000000) > 86400
"""

FETCH_LOAD_BY_SYMBOL_SQL = """
WITH d AS (SELECT *, CAST(timezone(COALESCE(tz, 'UTC'), bar_ts) AS DATE) AS date FROM bar_feed)
SELECT vendor, symbol, COUNT(DISTINCT fetch_id) AS fetches, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bar_feed b
                              WHERE b.vendor = d.vendor AND b.symbol = d.symbol)) AS distinct_rows,
       COUNT(DISTINCT date) AS bars,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bar_feed b
                              WHERE b.vendor = d.vendor AND b.symbol = d.symbol)) - COUNT(DISTINCT date)
         AS redundant,
       MIN(date) AS first_date, MAX(date) AS last_date
FROM d GROUP BY vendor, symbol
"""

BAR_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM bar_feed)
SELECT fetch_id, vendor, symbol, bar_ts, fetched_at,
  CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
            OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) THEN 'missing_price'
       WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
       WHEN volume IS NULL THEN 'missing_volume'
       WHEN volume < 0 THEN 'negative_volume'
       WHEN high < low THEN 'inverted_range'
       WHEN open > high OR open < low OR close > high OR close < low THEN 'outside_range'
  END AS reason
FROM d WHERE reason IS NOT NULL
"""

INDEX_REVISIONS_SQL = """
WITH d AS (
  SELECT index_code, CAST(timezone(tz, bar_ts) AS DATE) AS date, close, fetched_at
  FROM index_feed WHERE close IS NOT NULL AND NOT isnan(close)
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY index_code, date ORDER BY fetched_at, close DESC) AS a,
            ROW_NUMBER() OVER (PARTITION BY index_code, date ORDER BY fetched_at DESC, close DESC) AS b
  FROM d
)
SELECT index_code, date,
       MAX(close) FILTER (WHERE a = 1) AS first_close,
       MAX(close) FILTER (WHERE b = 1) AS final_close,
       COUNT(DISTINCT fetched_at) AS fetches
FROM ranked GROUP BY ALL
HAVING MAX(close) FILTER (WHERE a = 1) <> MAX(close) FILTER (WHERE b = 1)
"""

VENDOR_CLOSE_RECONCILIATION_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
g AS (SELECT regexp_replace(symbol, '\\.(KS|KQ)$', '') AS code, date, close FROM clean WHERE vendor = 'global'),
l AS (SELECT symbol AS code, date, close FROM clean WHERE vendor = 'kr_local')
SELECT code, date, g.close AS global_close, l.close AS local_close,
       COALESCE(g.close = l.close, false) AS matches, abs(g.close - l.close) AS abs_diff
FROM g JOIN l USING (code, date)
"""

PROVISIONAL_BARS_SQL = """
WITH d AS (SELECT *, CAST(timezone(COALESCE(tz, 'UTC'), bar_ts) AS DATE) AS date FROM bar_feed),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY vendor, symbol, date
                               ORDER BY fetched_at DESC, fetch_id DESC, bar_ts DESC) AS rn
  FROM d
),
c AS (
  SELECT vendor, symbol, date, fetched_at,
         CASE WHEN vendor = 'kr_local' OR tz = 'Asia/Seoul'
                THEN timezone('Asia/Seoul', date + INTERVAL 15 HOUR + INTERVAL 30 MINUTE)
              WHEN tz = 'America/New_York' THEN timezone('America/New_York', date + INTERVAL 16 HOUR) END AS close_at
  FROM r WHERE rn = 1
)
SELECT vendor, symbol, date, fetched_at,
       CAST(floor((epoch_us(close_at) - epoch_us(fetched_at)) / 60000000) AS BIGINT) AS minutes_early
FROM c WHERE fetched_at < close_at
"""


def market_of_series() -> str:
    """SQL for a series' market: KR for the local vendor and for .KS/.KQ listings, else US."""
    return "CASE WHEN vendor = 'kr_local' OR symbol RLIKE '[.](KS|KQ)$' THEN 'KR' ELSE 'US' END"


def stale_series(bars: DataFrame) -> DataFrame:
    """Series whose latest bar trails the latest session of their market.

    The market calendar is the set of session dates any series of that market has. A
    series' lag is the number of calendar sessions after its last bar, read from the
    calendar ranked newest first, so no series is paired with the calendar.
    """
    keyed = bars.select("vendor", "symbol", "date").withColumn("market", F.expr(market_of_series()))
    last = keyed.groupBy("vendor", "symbol", "market").agg(F.max("date").alias("last_date"))
    calendar = keyed.select("market", "date").distinct()
    ranked = calendar.withColumn("_behind", F.expr("row_number() OVER (PARTITION BY market ORDER BY date DESC) - 1"))
    newest = calendar.groupBy("market").agg(F.max("date").alias("market_last_date"))
    out = (last.join(ranked.withColumnRenamed("date", "last_date"), ["market", "last_date"])
           .join(newest, "market"))
    return out.where("_behind > 0").selectExpr(
        "vendor", "symbol", "market", "last_date", "market_last_date", "CAST(_behind AS BIGINT) AS sessions_behind")


def stale_series_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_series(clean_bars(feeds.bar_feed(spark, root), values=("close",)))


STALE_SERIES_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
k AS (SELECT vendor, symbol, date,
             CASE WHEN vendor = 'kr_local' OR regexp_matches(symbol, '[.](KS|KQ)$') THEN 'KR' ELSE 'US' END AS market
      FROM clean),
last AS (SELECT vendor, symbol, market, MAX(date) AS last_date FROM k GROUP BY ALL),
cal AS (SELECT DISTINCT market, date FROM k)
SELECT l.vendor, l.symbol, l.market, l.last_date,
       (SELECT MAX(date) FROM cal c WHERE c.market = l.market) AS market_last_date,
       (SELECT COUNT(*) FROM cal c WHERE c.market = l.market AND c.date > l.last_date) AS sessions_behind
FROM last l
WHERE (SELECT COUNT(*) FROM cal c WHERE c.market = l.market AND c.date > l.last_date) > 0
"""
