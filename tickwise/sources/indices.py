"""Clean index closes, the union-calendar panel, and trailing slices of it.

The index feed is small and does not grow with the data set (one row per index
session and fetch), so its derived tables are safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources import feeds
from tickwise.sources.bars import DEFAULT_AS_OF, sql_local_date, in_lookback

# Vendor index codes and the feature names the strategies use, in feature order.
INDEX_NAMES = {
    "^KS11": "KOSPI",
    "^GSPC": "SP500",
    "KRW=X": "EXCHANGE_RATE",
    "^VIX": "VIX",
    "^SOX": "SOX_SEMI",
}
PANEL_ORDER = ["KOSPI", "SP500", "EXCHANGE_RATE", "VIX", "SOX_SEMI"]


def index_closes(feed: DataFrame) -> DataFrame:
    """One close per (index_name, date): the latest fetch wins, a real close over a missing one."""
    codes = ", ".join(f"'{c}'" for c in INDEX_NAMES)
    names = " ".join(f"WHEN '{c}' THEN '{n}'" for c, n in INDEX_NAMES.items())
    rows = feed.where(f"index_code IN ({codes})").selectExpr(
        f"CASE index_code {names} END AS index_name",
        f"{sql_local_date('bar_ts', 'tz')} AS date",
        "CASE WHEN NOT isnan(close) THEN close END AS close",
        "fetched_at")
    best = "max_by(close, struct(fetched_at, close IS NOT NULL, close))"
    return rows.groupBy("index_name", "date").agg(F.expr(best).alias("close"))


def index_lookback(closes: DataFrame, as_of=DEFAULT_AS_OF, months: int = 36,
                   names: list[str] | None = None) -> DataFrame:
    names = names or PANEL_ORDER
    listed = ", ".join(f"'{n}'" for n in names)
    return closes.where(f"index_name IN ({listed}) AND {in_lookback('date', as_of, months=months)}")


def index_panel(closes: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Wide panel: one row per date any listed index has a row, null where one has none."""
    names = names or PANEL_ORDER
    wide = (closes.where(F.col("index_name").isin(names))
            .groupBy("date").pivot("index_name", names).agg(F.max("close")))
    return wide.select("date", *[F.col(n).alias(n.lower()) for n in names])


def index_closes_job(spark: SparkSession, root: str) -> DataFrame:
    return index_closes(feeds.index_feed(spark, root))


def index_panel_job(spark: SparkSession, root: str) -> DataFrame:
    return index_panel(index_closes_job(spark, root))


def index_lookback_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 36,
                       names: list[str] | None = None) -> DataFrame:
    return index_lookback(index_closes_job(spark, root), as_of, months, names)


def write_index_closes(closes: DataFrame, path: str) -> None:
    closes.write.mode("overwrite").parquet(path)


__all__ = ["INDEX_NAMES", "PANEL_ORDER", "index_closes", "index_panel", "index_lookback",
           "index_closes_job", "index_panel_job", "index_lookback_job", "write_index_closes"]


# ---- reference SQL (DuckDB) ----------------------------------------------------------

INDEX_CLOSES_SQL = """
WITH named AS (
  SELECT CASE index_code WHEN '^KS11' THEN 'KOSPI' WHEN '^GSPC' THEN 'SP500'
              WHEN 'KRW=X' THEN 'EXCHANGE_RATE' WHEN '^VIX' THEN 'VIX' WHEN '^SOX' THEN 'SOX_SEMI' END
           AS index_name,
         CAST(timezone(tz, bar_ts) AS DATE) AS date,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close, fetched_at
  FROM index_feed WHERE index_code IN ('^KS11', '^GSPC', 'KRW=X', '^VIX', '^SOX')
), latest AS (
  SELECT index_name, date, MAX(fetched_at) AS fetched_at FROM named GROUP BY ALL
)
SELECT n.index_name, n.date, MAX(n.close) AS close
FROM named n JOIN latest l USING (index_name, date, fetched_at)
GROUP BY ALL
"""

INDEX_PANEL_SQL = f"""
WITH c AS ({INDEX_CLOSES_SQL})
SELECT date,
       MAX(close) FILTER (WHERE index_name = 'KOSPI') AS kospi,
       MAX(close) FILTER (WHERE index_name = 'SP500') AS sp500,
       MAX(close) FILTER (WHERE index_name = 'EXCHANGE_RATE') AS exchange_rate,
       MAX(close) FILTER (WHERE index_name = 'VIX') AS vix,
       MAX(close) FILTER (WHERE index_name = 'SOX_SEMI') AS sox_semi
FROM c GROUP BY date
"""

INDEX_LOOKBACK_SQL = f"""
WITH c AS ({INDEX_CLOSES_SQL})
SELECT * FROM c WHERE date BETWEEN DATE '2026-12-31' - INTERVAL 36 MONTH AND DATE '2026-12-31'
"""
