"""Indicator jobs over every (vendor, symbol) series of the clean bars.

All of them share one plan shape: the feed is reduced to clean bars (map-side
pre-aggregation on vendor, symbol and date), shuffled once on (vendor, symbol), sorted
by date, and every window of the job runs over that single sorted stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import indicators as ind
from tickwise.operators.windows import Series, dealt_by
from tickwise.sources.bars import CLEAN_BARS_SQL, clean_series
from tickwise.sources.feeds import bar_feed

SERIES_KEY = ["vendor", "symbol"]

SERIES = Series(SERIES_KEY)


def _bars(spark: SparkSession, root: str, *values: str) -> DataFrame:
    return dealt_by(clean_series(spark, root, *values), bar_feed(spark, root).count(), *SERIES_KEY)


def _out(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("vendor", "symbol", "date", *cols)


def daily_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_daily_return(_bars(spark, root, "close"), SERIES), "ret_1")


def momentum_5_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_momentum(_bars(spark, root, "close"), SERIES), "momentum_5")


def forward_return_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_forward_return(_bars(spark, root, "close"), SERIES), "target")


def intraday_label_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_intraday_label(_bars(spark, root, "open", "close"), SERIES), "intraday_ret", "cls")


def sma_20_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_sma(_bars(spark, root, "close"), SERIES), "sma_20")


def bollinger_20_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_bollinger(_bars(spark, root, "close"), SERIES), "mid", "upper", "lower", "pct_b")


def macd_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_macd(_bars(spark, root, "close"), SERIES), "macd")


def rsi_recursive_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_rsi_recursive(_bars(spark, root, "close"), SERIES), "rsi")


def rsi_adjusted_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_rsi_adjusted(_bars(spark, root, "close"), SERIES), "rsi")


def overnight_gap_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_overnight_gap(_bars(spark, root, "open", "close"), SERIES), "gap_plain", "gap_guarded")


def on_balance_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_obv(_bars(spark, root, "close", "volume"), SERIES), "obv", "obv_roc")


def volume_oscillator_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_volume_oscillator(_bars(spark, root, "volume"), SERIES), "ma5", "ma20", "vol_osc")


def volume_spike_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_volume_spike(_bars(spark, root, "volume"), SERIES), "ma60", "spike")


def distance_from_high_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(ind.with_distance_from_high(_bars(spark, root, "close"), SERIES), "high10", "dist")


def latest_bar_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Last bar's date, close and volume per series, and its number of dates."""
    last = F.struct("close", "volume")
    agg = (_bars(spark, root, "close", "volume").groupBy(*SERIES_KEY)
           .agg(F.max("date").alias("last_date"), F.max_by(last, "date").alias("b"),
                F.count(F.lit(1)).alias("rows")))
    return agg.select(*SERIES_KEY, "last_date", F.col("b.close").alias("last_close"),
                      F.col("b.volume").alias("last_volume"), "rows")


# ---- reference SQL (DuckDB) ----------------------------------------------------------

_SERIES = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
s AS (
  SELECT *,
         last_value(close IGNORE NULLS) OVER (PARTITION BY vendor, symbol ORDER BY date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
         ROW_NUMBER() OVER (PARTITION BY vendor, symbol ORDER BY date) - 1 AS i
  FROM clean
)
"""

_W = "OVER (PARTITION BY vendor, symbol ORDER BY date)"


def _full(expr: str, n: int, agg: str = "AVG") -> str:
    frame = f"OVER (PARTITION BY vendor, symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN COUNT({expr}) {frame} = {n} THEN {agg}({expr}) {frame} END"


DAILY_RETURNS_SQL = _SERIES + f"SELECT vendor, symbol, date, p / lag(p) {_W} - 1 AS ret_1 FROM s"

MOMENTUM_5_SQL = _SERIES + f"SELECT vendor, symbol, date, 100 * (p / lag(p, 5) {_W} - 1) AS momentum_5 FROM s"

FORWARD_RETURN_SQL = _SERIES + f"SELECT vendor, symbol, date, 100 * (lead(p) {_W} / p - 1) AS target FROM s"

INTRADAY_LABEL_SQL = _SERIES + f"""
, t AS (SELECT vendor, symbol, date,
               100 * (lead(close) {_W} - lead(open) {_W}) / (lead(open) {_W} + 1e-9) AS intraday_ret FROM s)
SELECT *, CASE WHEN intraday_ret > 0 THEN 1 ELSE 0 END AS cls FROM t
"""

SMA_20_SQL = _SERIES + f"SELECT vendor, symbol, date, {_full('close', 20)} AS sma_20 FROM s"

BOLLINGER_20_SQL = _SERIES + f"""
, b AS (SELECT vendor, symbol, date, close, {_full('close', 20)} AS mid,
               {_full('close', 20, 'STDDEV_SAMP')} AS sd FROM s)
SELECT vendor, symbol, date, mid, mid + 2 * sd AS upper, mid - 2 * sd AS lower,
       (close - (mid - 2 * sd)) / ((mid + 2 * sd) - (mid - 2 * sd) + 1e-9) AS pct_b
FROM b
"""

OVERNIGHT_GAP_SQL = _SERIES + f"""
SELECT vendor, symbol, date, 100 * (open / lag(close) {_W} - 1) AS gap_plain,
       100 * (open / (lag(close) {_W} + 1e-9) - 1) AS gap_guarded
FROM s
"""

ON_BALANCE_VOLUME_SQL = _SERIES + f"""
, t AS (SELECT *, COALESCE(sign(close - lag(close) {_W}) * volume, 0) AS term FROM s),
o AS (SELECT *, CAST(SUM(term) OVER (PARTITION BY vendor, symbol ORDER BY date
                                     ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS obv FROM t),
b AS (SELECT *, lag(obv, 5) {_W} AS base FROM o)
SELECT vendor, symbol, date, obv,
       CASE WHEN base IS NULL THEN NULL
            WHEN base <> 0 THEN 100 * (obv / base - 1)
            WHEN obv <> 0 THEN 0.0 END AS obv_roc
FROM b
"""

VOLUME_OSCILLATOR_SQL = _SERIES + f"""
, m AS (SELECT vendor, symbol, date, {_full('CAST(volume AS DOUBLE)', 5)} AS ma5,
               {_full('CAST(volume AS DOUBLE)', 20)} AS ma20 FROM s)
SELECT *, 100 * (ma5 - ma20) / (ma20 + 1e-9) AS vol_osc FROM m
"""

VOLUME_SPIKE_SQL = _SERIES + f"""
, m AS (SELECT vendor, symbol, date, volume, {_full('CAST(volume AS DOUBLE)', 60)} AS ma60 FROM s)
SELECT vendor, symbol, date, ma60, CASE WHEN volume > 2 * ma60 THEN 1 ELSE 0 END AS spike FROM m
"""

DISTANCE_FROM_HIGH_SQL = _SERIES + f"""
, m AS (SELECT vendor, symbol, date, close, {_full('close', 10, 'MAX')} AS high10 FROM s)
SELECT vendor, symbol, date, high10, 100 * (close / high10 - 1) AS dist FROM m
"""

LATEST_BAR_VALUES_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT vendor, symbol, MAX(date) AS last_date, arg_max_null(close, date) AS last_close,
       arg_max_null(volume, date) AS last_volume, COUNT(*) AS rows
FROM clean GROUP BY vendor, symbol
"""
