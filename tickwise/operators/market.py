"""Market-wide series: index returns on the union calendar and the trend regime."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.windows import Series, add, ffill
from tickwise.sources.bars import DEFAULT_AS_OF
from tickwise.sources.indices import PANEL_ORDER, index_panel

# Markets whose regime gates the pullback strategy, and the index that measures each.
REGIME_INDEX = {"KR": "KOSPI", "US": "SP500"}


def panel_long(panel: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot a wide panel to (index_name, date, close), nulls kept for missing closes."""
    return panel.unpivot("date", [n.lower() for n in names], "index_name", "close") \
        .withColumn("index_name", F.upper("index_name"))


def market_returns(closes: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Daily fractional change of each index on the union calendar; missing becomes 0.

    A closed day carries the last close, so it returns 0 and the next return spans
    the gap. Returns one wide row per panel date.
    """
    names = names or PANEL_ORDER
    long = panel_long(index_panel(closes, names), names)
    s = Series(["index_name"])
    long = add(long, {"_p": ffill("close", s)})
    long = add(long, {"r": f"coalesce(try_divide(_p, lag(_p, 1) {s.ordered()}) - 1, 0.0)"})
    wide = long.groupBy("date").pivot("index_name", names).agg(F.first("r"))
    return wide.select("date", *[F.col(n).alias(n.lower()) for n in names])


def market_regime(closes: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3, n: int = 20) -> DataFrame:
    """Per market: false only when the last close is strictly below its ``n``-row mean.

    The panel is the union of the two benchmark calendars after ``as_of`` minus
    ``months`` up to ``as_of``, unfilled, so a gap in the last ``n`` rows or a short
    panel leaves the flag true.
    """
    end = F.lit(as_of).cast("date")
    names = list(REGIME_INDEX.values())
    window = closes.where(F.col("index_name").isin(names)
                          & (F.col("date") > F.add_months(end, -months)) & (F.col("date") <= end))
    long = panel_long(index_panel(window, names), names)
    recent = Window.partitionBy("index_name").orderBy(F.col("date").desc())
    tail = long.withColumn("_k", F.row_number().over(recent)).where(F.col("_k") <= n)
    stats = tail.groupBy("index_name").agg(
        F.max_by("close", "date").alias("last"),
        F.count(F.lit(1)).alias("rows"),
        F.count("close").alias("present"),
        F.avg("close").alias("ma"),
    )
    ma = F.when((F.col("rows") == n) & (F.col("present") == n), F.col("ma"))
    stats = stats.withColumn("trend_ok", F.coalesce(~(F.col("last") < ma), F.lit(True)))
    markets = F.create_map(*[F.lit(x) for kv in REGIME_INDEX.items() for x in kv[::-1]])
    flags = stats.select(markets[F.col("index_name")].alias("market"), "trend_ok")
    spark = closes.sparkSession
    all_markets = spark.createDataFrame([(m,) for m in REGIME_INDEX], "market string")
    return (all_markets.join(flags, "market", "left")
            .select("market", F.coalesce("trend_ok", F.lit(True)).alias("trend_ok")))
