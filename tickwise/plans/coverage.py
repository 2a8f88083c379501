"""Which listed symbols of each run had enough bars, as known when the run started.

For a run on UTC day ``d`` that started at instant ``s``, a listed symbol counts the
bars of its vendor series with ``lo(d) <= date <= d`` that had landed by ``s`` (first
landing of any feed row of the bar). Pairing every run with every bar of its symbol
would grow with runs times history, and the hot symbol sits in nearly every run, so
the count is split into parts that need no pairs:

* bars that landed before day ``d``: with ``l`` the landing day, ``lo(d) <= date <= d``
  and ``l < d`` is ``A - B`` where ``A`` counts bars with ``max(date, l + 1) <= d`` and
  ``B`` counts bars with ``max(first_day(date), l + 1) <= d``; ``first_day(x)`` is the
  first run day whose window starts after ``x``. Both are prefix counts in one
  variable, taken with a running sum over the series' bars and the distinct run days,
  so a window partition holds one series' calendar, not its runs.
* bars that landed on day ``d`` itself: a running count over that day's landings and
  runs, ordered by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.windows import dealt_by
from tickwise.plans.runs import LIST_STATE_SQL, UNIVERSE_CTES_SQL, run_universe
from tickwise.sources import feeds
from tickwise.sources.bars import CLEAN_BARS_SQL, clean_bars, session_date, sql_local_date

# Window kinds: (months back, days back) of each strategy's bar window.
WINDOWS = {"m36": (36, None), "m24": (24, None), "m12": (12, None), "d400": (None, 400)}
MIN_BARS = {"v1": 50, "v2": 100, "v3": 60}


def _window_start(kind: str, d: str) -> str:
    months, days = WINDOWS[kind]
    return f"add_months({d}, -{months})" if months else f"date_sub({d}, {days})"


def _first_run_day(kind: str, x: str) -> str:
    """SQL for the least day ``d`` whose window start ``lo(d)`` lies after date ``x``."""
    months, days = WINDOWS[kind]
    if days:
        return f"date_add({x}, {days + 1})"
    c = f"date_add(add_months({x}, {months}), 1)"
    # Month-end clamping can hold the start back by up to three days.
    cases = " ".join(f"WHEN add_months(date_add({c}, {j}), -{months}) > {x} THEN date_add({c}, {j})"
                     for j in range(3))
    return f"CASE {cases} ELSE date_add({c}, 3) END"


def _per_kind(kind_col: str, template) -> str:
    return "CASE " + " ".join(f"WHEN {kind_col} = '{k}' THEN {template(k)}" for k in WINDOWS) + " END"


def landed_bars(feed: DataFrame) -> DataFrame:
    """Each (vendor, symbol, date) bar with its first landing instant and UTC landing day."""
    bars = session_date(feed).groupBy("vendor", "symbol", "date").agg(F.min("landed_at").alias("landed"))
    return bars.withColumn("landed_day", F.expr(sql_local_date("landed", "'UTC'")))


def run_queries(runs: DataFrame, lists: DataFrame, list_rows: int | None = None) -> DataFrame:
    """One row per run and listed symbol, with the bar series and window it reads.

    ``list_rows``, the number of lists, sets the number of tasks that take them apart.
    """
    universe = run_universe(runs, lists, list_rows).join(runs.select("run_id", "version", "started_at"), "run_id")
    korean_local = "version = 'v2' AND is_korean"
    return universe.selectExpr(
        "run_id", "symbol", "version", "started_at",
        sql_local_date("started_at", "'UTC'") + " AS d",
        f"CASE WHEN {korean_local} THEN 'kr_local' ELSE 'global' END AS vendor",
        f"CASE WHEN {korean_local} THEN symbol ELSE ticker END AS code",
        "CASE version WHEN 'v1' THEN 'm36' WHEN 'v3' THEN 'm24' "
        f"ELSE CASE WHEN {korean_local} THEN 'd400' ELSE 'm12' END END AS kind")


def universe_bar_coverage(runs: DataFrame, lists: DataFrame, feed: DataFrame) -> DataFrame:
    queries = run_queries(runs, lists)
    bars = landed_bars(feed).withColumnRenamed("symbol", "code")
    keys = queries.select("vendor", "code", "kind").distinct()
    series = bars.join(keys, ["vendor", "code"])

    # Part 1: prefix counts over one variable, evaluated at the distinct run days.
    plus = series.selectExpr("vendor", "code", "kind", "greatest(date, date_add(landed_day, 1)) AS at",
                             "1 AS w", "0 AS q")
    minus = series.selectExpr(
        "vendor", "code", "kind",
        f"greatest({_per_kind('kind', lambda k: _first_run_day(k, 'date'))}, date_add(landed_day, 1)) AS at",
        "-1 AS w", "0 AS q")
    days = queries.select("vendor", "code", "kind", F.col("d").alias("at")).distinct() \
        .selectExpr("*", "0 AS w", "1 AS q")
    events = plus.unionByName(minus).unionByName(days)
    running = "sum(w) OVER (PARTITION BY vendor, code, kind ORDER BY at, q " \
              "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    earlier = events.withColumn("earlier", F.expr(running)).where("q = 1") \
        .selectExpr("vendor", "code", "kind", "at AS d", "earlier")

    # Part 2: bars that landed on the run's own day, counted up to the run's start.
    start = _per_kind("kind", lambda k: _window_start(k, "landed_day"))
    same_day = series.where(f"date >= {start} AND date <= landed_day").selectExpr(
        "vendor", "code", "kind", "landed_day AS d", "landed AS t", "0 AS q",
        "CAST(NULL AS BIGINT) AS run_id", "CAST(NULL AS STRING) AS symbol")
    asks = queries.selectExpr("vendor", "code", "kind", "d", "started_at AS t", "1 AS q", "run_id", "symbol")
    count_today = "sum(CASE WHEN q = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY vendor, code, kind, d " \
                  "ORDER BY t, q ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    today = same_day.unionByName(asks).withColumn("today", F.expr(count_today)).where("q = 1") \
        .select("run_id", "symbol", "today")

    out = queries.join(earlier, ["vendor", "code", "kind", "d"], "left").join(today, ["run_id", "symbol"], "left")
    minimum = "CASE version " + " ".join(f"WHEN '{v}' THEN {n}" for v, n in MIN_BARS.items()) + " END"
    return out.selectExpr("run_id", "symbol", "version",
                          "CAST(coalesce(earlier, 0) + coalesce(today, 0) AS BIGINT) AS bars") \
        .withColumn("enough", F.expr(f"bars >= {minimum}"))


def universe_bar_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return universe_bar_coverage(feeds.bot_runs(spark, root), feeds.ticker_lists(spark, root),
                                 feeds.bar_feed(spark, root))


def run_last_prices(runs: DataFrame, lists: DataFrame, feed: DataFrame) -> DataFrame:
    """The newest close that each run could see for each listed symbol, beside that session's final close.

    What a run saw is the greatest (session, fetch) among the rows landed by its start. That
    is a running maximum, taken over whole days first and then within the run's own day, so
    neither a run nor a partition meets a series' whole history of fetches.
    """
    queries = run_queries(runs, lists, lists.count())
    rows = (session_date(feed).withColumnRenamed("symbol", "code")
            .join(queries.select("vendor", "code").distinct(), ["vendor", "code"], "left_semi")
            # A run does not look past its own UTC day, so a later session counts from its date on.
            .selectExpr("vendor", "code", "greatest(landed_at, timestamp_micros(unix_date(date) * 86400000000L)) AS t",
                        "struct(date, fetched_at, fetch_id, bar_ts, close) AS seen")
            .withColumn("d", F.expr(sql_local_date("t", "'UTC'"))))
    daily = rows.groupBy("vendor", "code", "d").agg(F.max("seen").alias("seen"))
    days = daily.unionByName(queries.select("vendor", "code", "d").distinct(), allowMissingColumns=True)
    before = (days.groupBy("vendor", "code", "d").agg(F.max("seen").alias("seen"))
              .withColumn("earlier", F.expr("max(seen) OVER (PARTITION BY vendor, code ORDER BY d "
                                            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")).drop("seen"))
    asks = queries.selectExpr("vendor", "code", "d", "started_at AS t", "run_id", "symbol", "kind")
    known = (dealt_by(rows.unionByName(asks, allowMissingColumns=True), feed.count(), "vendor", "code", "d")
             .withColumn("today", F.expr("max(seen) OVER (PARTITION BY vendor, code, d ORDER BY t, run_id IS NOT NULL "
                                         "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"))
             .where("run_id IS NOT NULL").drop("seen").join(before, ["vendor", "code", "d"])
             .withColumn("last", F.greatest("earlier", "today"))
             .withColumn("last", F.expr(f"CASE WHEN last.date >= {_per_kind('kind', lambda k: _window_start(k, 'd'))} THEN last END")))
    final = clean_bars(feed, values=("close",)).selectExpr("vendor", "symbol AS code", "date AS last_date", "close AS final_close")
    seen = known.selectExpr("run_id", "symbol", "vendor", "code", "last.date AS last_date",
                            "CASE WHEN NOT isnan(last.close) AND last.close > 0 THEN last.close END AS seen_close")
    return seen.join(final, ["vendor", "code", "last_date"], "left").selectExpr(
        "run_id", "symbol", "last_date", "seen_close", "final_close", "100 * (final_close / seen_close - 1) AS revision")


def run_last_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return run_last_prices(feeds.bot_runs(spark, root), feeds.ticker_lists(spark, root), feeds.bar_feed(spark, root))


# ---- reference SQL (DuckDB): the direct pairing of runs with bars --------------------

_QUERIES_SQL = """,
q AS (
  SELECT u.run_id, u.symbol, r.version, r.started_at, CAST(timezone('UTC', r.started_at) AS DATE) AS d,
         CASE WHEN r.version = 'v2' AND u.is_korean THEN 'kr_local' ELSE 'global' END AS vendor,
         CASE WHEN r.version = 'v2' AND u.is_korean THEN u.symbol ELSE u.ticker END AS code,
         CASE WHEN r.version = 'v1' THEN CAST(timezone('UTC', r.started_at) AS DATE) - INTERVAL 36 MONTH
              WHEN r.version = 'v3' THEN CAST(timezone('UTC', r.started_at) AS DATE) - INTERVAL 24 MONTH
              WHEN u.is_korean THEN CAST(timezone('UTC', r.started_at) AS DATE) - INTERVAL 400 DAY
              ELSE CAST(timezone('UTC', r.started_at) AS DATE) - INTERVAL 12 MONTH END AS lo
  FROM universe u JOIN bot_runs r USING (run_id)
)
"""

UNIVERSE_BAR_COVERAGE_SQL_TAIL = _QUERIES_SQL + """,
bars AS (
  SELECT vendor, symbol AS code, CAST(timezone(COALESCE(tz, 'UTC'), bar_ts) AS DATE) AS date,
         MIN(landed_at) AS landed
  FROM bar_feed GROUP BY ALL
)
SELECT q.run_id, q.symbol, q.version,
       CAST(COUNT(b.date) AS BIGINT) AS bars,
       COUNT(b.date) >= CASE q.version WHEN 'v1' THEN 50 WHEN 'v2' THEN 100 ELSE 60 END AS enough
FROM q LEFT JOIN bars b
  ON b.vendor = q.vendor AND b.code = q.code AND b.date BETWEEN q.lo AND q.d AND b.landed <= q.started_at
GROUP BY q.run_id, q.symbol, q.version
"""


UNIVERSE_BAR_COVERAGE_SQL = LIST_STATE_SQL + UNIVERSE_CTES_SQL + UNIVERSE_BAR_COVERAGE_SQL_TAIL

RUN_LAST_PRICES_SQL = LIST_STATE_SQL + UNIVERSE_CTES_SQL + _QUERIES_SQL + f""",
clean AS ({CLEAN_BARS_SQL}),
feed AS (SELECT *, CAST(timezone(COALESCE(tz, 'UTC'), bar_ts) AS DATE) AS date FROM bar_feed),
seen AS (
  SELECT q.run_id, q.symbol, q.vendor, q.code, f.date AS last_date,
         CASE WHEN isnan(f.close) OR f.close <= 0 THEN NULL ELSE f.close END AS seen_close
  FROM q LEFT JOIN feed f ON f.vendor = q.vendor AND f.symbol = q.code AND f.date BETWEEN q.lo AND q.d AND f.landed_at <= q.started_at
  QUALIFY ROW_NUMBER() OVER (PARTITION BY q.run_id, q.symbol
                             ORDER BY f.date DESC NULLS LAST, f.fetched_at DESC, f.fetch_id DESC, f.bar_ts DESC) = 1
)
SELECT s.run_id, s.symbol, s.last_date, s.seen_close, c.close AS final_close, 100 * (c.close / s.seen_close - 1) AS revision
FROM seen s LEFT JOIN clean c ON c.vendor = s.vendor AND c.symbol = s.code AND c.date = s.last_date
"""
