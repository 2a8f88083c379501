"""Clean daily bars from the raw bar feed, and the slices the strategies read.

The feed repeats each (vendor, symbol, session) across many fetches. The current bar is
the one from the latest fetch (greatest ``fetched_at``, then ``fetch_id``). Grouping by
(vendor, symbol, date) lets Spark pre-aggregate on the map side, so even a symbol
fetched by every run reaches the shuffle as at most one row per map task and session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import all_digits, normalize_ticker, ticker_symbol
from tickwise.operators.windows import dealt_by
from tickwise.sources import feeds, schemas

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("vendor", "symbol", "date", "open", "high", "low", "close", "volume", "fetched_at")
DEFAULT_AS_OF = dt.date(2026, 12, 31)


def sql_local_date(ts: str, tz: str) -> str:
    """SQL for the calendar date of instant ``ts`` in zone ``tz``, whatever the session zone."""
    return f"date_from_unix_date(CAST(floor(unix_micros(from_utc_timestamp({ts}, {tz})) / 86400000000) AS INT))"


def session_date(feed: DataFrame) -> DataFrame:
    """Add ``date``: the calendar date of ``bar_ts`` in the bar's zone (UTC when unset)."""
    return feed.withColumn("date", F.expr(sql_local_date("bar_ts", "coalesce(tz, 'UTC')")))


def _usable(c: str) -> str:
    return f"CASE WHEN NOT isnan(b.{c}) AND b.{c} > 0 THEN b.{c} END AS {c}"


def latest_fetch(feed: DataFrame, keep_fetch_id: bool = False, carry: tuple[str, ...] = (),
                 values: tuple[str, ...] = PRICE_COLUMNS + ("volume",), table_rows: int | None = None) -> DataFrame:
    """One row per (vendor, symbol, date) with the values of its latest fetch.

    The latest fetch has the greatest ``fetched_at``, then ``fetch_id``; when one fetch
    holds two sessions that fall on the same date (a missing zone), the later
    ``bar_ts`` wins. Prices that are null, NaN, zero or negative become null; rows are
    kept. ``carry`` names further feed columns to take from the chosen row; ``values``
    limits the bar values kept, so that the scan reads only those columns. ``table_rows``,
    the size of ``feed``, sets the number of tasks.
    """
    fields = list(values) + ["fetched_at", "fetch_id", "bar_ts", *carry]
    payload = "struct(" + ", ".join(fields) + ")"
    dated = session_date(feed)
    if table_rows is not None:
        dated = dealt_by(dated, table_rows, "vendor", "symbol", "date")
    picked = (dated
              .groupBy("vendor", "symbol", "date")
              .agg(F.expr(f"max_by({payload}, struct(fetched_at, fetch_id, bar_ts))").alias("b")))
    cols = ["vendor", "symbol", "date"] + [_usable(c) if c in PRICE_COLUMNS else f"b.{c} AS {c}" for c in values]
    cols += ["b.fetched_at AS fetched_at"]
    if keep_fetch_id:
        cols += ["b.fetch_id AS fetch_id", "b.bar_ts AS bar_ts"]
    cols += [f"b.{c} AS {c}" for c in carry]
    return picked.selectExpr(*cols)


def clean_bars(feed: DataFrame, values: tuple[str, ...] = PRICE_COLUMNS + ("volume",)) -> DataFrame:
    return latest_fetch(feed, values=values)


def point_in_time(feed: DataFrame, cutoff) -> DataFrame:
    """Bars as known at ``cutoff``: only rows landed by then take part."""
    return latest_fetch(feed.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp")))


def in_lookback(date_col: str, as_of, months: int | None = None, days: int | None = None) -> str:
    """SQL for ``start <= date <= as_of`` with start ``as_of`` minus whole months or days."""
    end = f"DATE'{as_of}'"
    start = f"add_months({end}, -{months})" if months is not None else f"date_sub({end}, {days})"
    return f"({date_col} >= {start} AND {date_col} <= {end})"


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])


def window_start(as_of, months: int | None = None, days: int | None = None) -> dt.date:
    """A date on or before the first session date of a trailing window ending at ``as_of``.

    For months it is the first day of the month that many months back, which is never
    after ``add_months``; the exact cut is applied to the session date later.
    """
    end = _as_date(as_of)
    if months is not None:
        y, m = divmod(end.year * 12 + end.month - 1 - months, 12)
        return dt.date(y, m + 1, 1)
    return end - dt.timedelta(days=days)


def feed_window(feed: DataFrame, as_of, months: int | None = None, days: int | None = None) -> DataFrame:
    """Feed rows that can fall in a trailing window of session dates.

    A session date lies within a day of its UTC start, so a literal ``bar_ts`` range one
    day wider on each side keeps every row of the window and reaches the parquet scan,
    which can then skip row groups outside it. The exact date cut comes later.
    """
    end = _as_date(as_of)
    start = window_start(end, months=months, days=days)
    lo = dt.datetime.combine(start - dt.timedelta(days=1), dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=2), dt.time())
    return feed.where(f"bar_ts >= TIMESTAMP'{lo:%Y-%m-%d %H:%M:%S}+00:00' "
                      f"AND bar_ts < TIMESTAMP'{hi:%Y-%m-%d %H:%M:%S}+00:00'")


def with_min_history(bars: DataFrame, keys: list[str], min_bars: int, name: str = "_n",
                     table_rows: int | None = None) -> DataFrame:
    """Keep series with at least ``min_bars`` rows (nulls included).

    ``table_rows``, the size of the table behind ``bars``, sets the number of tasks for this and later windows.
    """
    if table_rows is not None:
        bars = dealt_by(bars, table_rows, *keys)
    counted = bars.withColumn(name, F.expr(f"count(1) OVER (PARTITION BY {', '.join(keys)})"))
    return counted.where(f"{name} >= {min_bars}").drop(name)


def lookback(bars: DataFrame, as_of=DEFAULT_AS_OF, months: int = 36, min_bars: int = 50,
             vendor: str = "global", table_rows: int | None = None) -> DataFrame:
    """One vendor's bars over a trailing number of months, dropping short histories."""
    sliced = bars.where(f"vendor = '{vendor}' AND {in_lookback('date', as_of, months=months)}")
    kept = with_min_history(sliced, ["symbol"], min_bars, table_rows=table_rows)
    return kept.select("symbol", "date", "open", "high", "low", "close", "volume")


def universe_of_feed(bars: DataFrame) -> DataFrame:
    """Every global symbol and every local-vendor code, normalized as tickers are."""
    return (bars.where(F.col("vendor").isin("global", "kr_local"))
            .select(normalize_ticker("symbol").alias("ticker")).distinct()
            .select("ticker", ticker_symbol("ticker").alias("symbol"),
                    all_digits(ticker_symbol("ticker")).alias("is_korean")))


# The routed window covers 400 days for Korean codes and 12 months for the rest.
ROUTED_SPAN_DAYS = 400


def routed(bars: DataFrame, as_of=DEFAULT_AS_OF, kr_days: int = 400, other_months: int = 12,
           min_bars: int = 100, table_rows: int | None = None) -> DataFrame:
    """Bars of the direction strategy.

    Korean codes read the local vendor's bars over ``kr_days`` days; every other
    symbol reads the global vendor's bars over ``other_months`` months.
    """
    ticker = "CASE WHEN symbol RLIKE '^[0-9]+$' THEN concat(symbol, '.KS') ELSE symbol END"
    named = bars.withColumn("_sym", F.expr(f"replace({ticker}, '.KS', '')"))
    named = named.withColumn("is_korean", F.expr("coalesce(_sym RLIKE '^[0-9]+$', false)"))
    both = named.where(
        f"vendor = 'kr_local' AND is_korean AND {in_lookback('date', as_of, days=kr_days)} OR "
        f"vendor = 'global' AND NOT is_korean AND {in_lookback('date', as_of, months=other_months)}"
    ).withColumn("symbol", F.col("_sym"))
    kept = with_min_history(both, ["symbol"], min_bars, table_rows=table_rows)
    return kept.select("symbol", "is_korean", "date", "open", "close", "volume")


# ---- stored bars table ---------------------------------------------------------------
#
# The table is a folder of batches. A merge only adds its own batch, and readers keep the
# newest fetch of each bar over all batches, so the order of batches does not matter and
# one that was cut short can simply be written again.

STORED_COLUMNS = BAR_COLUMNS + ("fetch_id", "bar_ts")


def newest(rows: DataFrame, table_rows: int) -> DataFrame:
    """Per (vendor, symbol, date) keep the row with the greatest (fetched_at, fetch_id, bar_ts).

    ``table_rows``, the size of the table behind ``rows``, sets the number of tasks.
    """
    rows = dealt_by(rows, table_rows, "vendor", "symbol", "date")
    payload = F.struct(*[F.col(c) for c in STORED_COLUMNS if c not in ("vendor", "symbol", "date")])
    rank = F.struct("fetched_at", "fetch_id", "bar_ts")
    picked = rows.groupBy("vendor", "symbol", "date").agg(F.max_by(payload, rank).alias("b"))
    return picked.select("vendor", "symbol", "date", "b.*").select(*STORED_COLUMNS)


def add_bars(bars: DataFrame, path: str, batch: str) -> None:
    """Add bars, one row per (vendor, symbol, date), to the stored table as the batch named ``batch``.

    A batch written again under its name replaces only itself.
    """
    (bars.select(*STORED_COLUMNS).sortWithinPartitions("date")
     .write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch}"))


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """The current bars of the stored table; filters on date, vendor and symbol reach the files."""
    stored = spark.read.schema(schemas.STORED_BARS).parquet(path)
    return newest(stored.select(*STORED_COLUMNS), stored.count())


def compact_bars(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the current bars of ``path`` as the first batch of a new table, laid out by date.

    Run it now and then, when a table has gathered many batches, while no batch is being
    added; later batches and readers then use ``new_path``. The old table stays as it is.
    """
    add_bars(read_bars(spark, path).repartitionByRange("date", "symbol"), new_path, "compacted")


def clean_bars_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(feeds.bar_feed(spark, root))


def clean_series(spark: SparkSession, root: str, *values: str) -> DataFrame:
    """Clean bars holding only the named values (besides the keys), for narrow scans."""
    return clean_bars(feeds.bar_feed(spark, root), values=values)


def point_in_time_bars_job(spark: SparkSession, root: str,
                           cutoff: str = "2025-06-30 00:00:00+00:00") -> DataFrame:
    return point_in_time(feeds.bar_feed(spark, root), cutoff)


def bars_lookback_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 36,
                      min_bars: int = 50) -> DataFrame:
    feed = feed_window(feeds.bar_feed(spark, root), as_of, months=months)
    return lookback(clean_bars(feed), as_of, months, min_bars)


def routed_bars_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    feed = feed_window(feeds.bar_feed(spark, root), as_of, days=ROUTED_SPAN_DAYS)
    return routed(clean_bars(feed), as_of)


# ---- reference SQL (DuckDB) ----------------------------------------------------------

CLEAN_BARS_SQL = """
WITH dated AS (
  SELECT *, CAST(timezone(COALESCE(tz, 'UTC'), bar_ts) AS DATE) AS date FROM bar_feed
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY vendor, symbol, date
                               ORDER BY fetched_at DESC, fetch_id DESC, bar_ts DESC) AS rn
  FROM dated
)
SELECT vendor, symbol, date,
       CASE WHEN isnan(open) OR open <= 0 THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) OR high <= 0 THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) OR low <= 0 THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) OR close <= 0 THEN NULL ELSE close END AS close,
       volume, fetched_at
FROM ranked WHERE rn = 1
"""

BARS_LOOKBACK_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
sliced AS (
  SELECT * FROM clean
  WHERE vendor = 'global' AND date BETWEEN DATE '2026-12-31' - INTERVAL 36 MONTH AND DATE '2026-12-31'
)
SELECT symbol, date, open, high, low, close, volume FROM sliced
WHERE symbol IN (SELECT symbol FROM sliced GROUP BY symbol HAVING COUNT(*) >= 50)
"""

ROUTED_BARS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
named AS (
  SELECT *, replace(CASE WHEN regexp_full_match(symbol, '[0-9]+') THEN symbol || '.KS' ELSE symbol END,
                    '.KS', '') AS sym
  FROM clean
),
picked AS (
  SELECT sym AS symbol, regexp_full_match(sym, '[0-9]+') AS is_korean, date, open, close, volume
  FROM named
  WHERE (vendor = 'kr_local' AND regexp_full_match(sym, '[0-9]+')
         AND date BETWEEN DATE '2026-12-31' - INTERVAL 400 DAY AND DATE '2026-12-31')
     OR (vendor = 'global' AND NOT regexp_full_match(sym, '[0-9]+')
         AND date BETWEEN DATE '2026-12-31' - INTERVAL 12 MONTH AND DATE '2026-12-31')
)
SELECT * FROM picked
WHERE symbol IN (SELECT symbol FROM picked GROUP BY symbol HAVING COUNT(*) >= 100)
"""

POINT_IN_TIME_BARS_SQL = CLEAN_BARS_SQL.replace(
    "FROM bar_feed", "FROM bar_feed WHERE landed_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00'")
