"""Training rows of the three strategies, and the pullback strategy's volume screen.

Inputs are per-symbol bar slices (``symbol, date, open, close, volume``) that have
already been cut to the strategy's lookback, because exponential averages and the
running volume depend on the first row loaded. Every window here is partitioned by
symbol and ordered by date, so one shuffle of the slice serves the whole feature set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators import indicators as ind
from tickwise.operators.windows import Series, add, ffill

S = Series(["symbol"])

RETURN_PRICE_FEATURES = ["rsi", "gap", "dow", "macd", "momentum_5"]
RETURN_INDEX_FEATURES = ["kospi", "sp500", "vix", "sox_semi"]
RETURN_FEATURES = RETURN_PRICE_FEATURES + RETURN_INDEX_FEATURES
DIRECTION_FEATURES = ["sma_20", "macd", "momentum_5", "gap", "dow", "pct_b", "obv_roc", "vol_osc"]
PULLBACK_FEATURES = ["rsi", "macd", "dist", "spike"]

MIN_ROWS = {"v1": 16, "v2": 16, "v3": 50}


def _complete(df: DataFrame, cols: list[str], min_rows: int) -> DataFrame:
    """Rows where every column is present, for symbols with at least ``min_rows`` of them."""
    kept = df.where(" AND ".join(f"{c} IS NOT NULL" for c in cols))
    kept = add(kept, {"_rows": f"count(1) {S.whole()}"})
    return kept.where(f"_rows >= {min_rows}").drop("_rows")


def return_price_features(bars: DataFrame) -> DataFrame:
    """rsi (recursive), gap (plain), dow, macd, momentum_5 and the forward-return target."""
    df = ind.with_forward_return(bars, S)
    df = ind.with_rsi_recursive(df, S)
    df = ind.with_overnight_gap(df, S).withColumnRenamed("gap_plain", "gap")
    df = ind.with_weekday(df)
    df = ind.with_macd(df, S)
    df = ind.with_momentum(df, S)
    return df.select("symbol", "date", *RETURN_PRICE_FEATURES, "target")


def return_ensemble_features(bars: DataFrame, market: DataFrame, min_rows: int = MIN_ROWS["v1"]) -> DataFrame:
    """Price features joined by date to the index returns, then carried forward.

    ``market`` has one row per index-calendar date, so it is bounded by the lookback
    and broadcast. Every column, the target included, is carried forward over nulls
    within the symbol before incomplete rows are dropped.
    """
    price = return_price_features(bars)
    joined = price.join(F.broadcast(market.select("date", *RETURN_INDEX_FEATURES)), "date", "left")
    cols = RETURN_FEATURES + ["target"]
    filled = add(joined, {c: ffill(c, S) for c in cols}).select("symbol", "date", *cols)
    return _complete(filled, cols, min_rows).select("symbol", "date", *RETURN_FEATURES, "target")


def return_features_without_index(bars: DataFrame, min_rows: int = MIN_ROWS["v1"]) -> DataFrame:
    """The return ensemble's rows when no index data exists: no join, no carrying."""
    price = return_price_features(bars)
    cols = RETURN_PRICE_FEATURES + ["target"]
    return _complete(price, cols, min_rows).select("symbol", "date", *cols)


def direction_rows(bars: DataFrame) -> DataFrame:
    """All routed rows with the eight direction features and the intraday label."""
    df = ind.with_intraday_label(bars, S)
    df = ind.with_sma(df, S)
    df = ind.with_macd(df, S)
    df = ind.with_momentum(df, S)
    df = ind.with_overnight_gap(df, S).withColumnRenamed("gap_guarded", "gap")
    df = ind.with_weekday(df)
    df = ind.with_bollinger(df, S)
    df = ind.with_obv(df, S)
    df = ind.with_volume_oscillator(df, S)
    return df.select("symbol", "date", "close", *DIRECTION_FEATURES, "intraday_ret", "cls")


def direction_features(bars: DataFrame, min_rows: int = MIN_ROWS["v2"]) -> DataFrame:
    rows = direction_rows(bars)
    return _complete(rows, DIRECTION_FEATURES + ["intraday_ret"], min_rows) \
        .select("symbol", "date", *DIRECTION_FEATURES, "intraday_ret", "cls")


def with_spike_screen(bars: DataFrame, tail: int = 15) -> DataFrame:
    """Volume spike flags, plus per-symbol screen results over the last ``tail`` rows.

    Adds ``spike``, ``_i`` (row position), ``_n`` (rows of the symbol), ``spikes`` and
    ``last_spike_date``; a symbol passes the screen when ``spikes > 0``.
    """
    df = ind.ensure_index(ind.with_volume_spike(bars, S), S)
    df = add(df, {"_n": f"count(1) {S.whole()}"})
    in_tail = f"_i >= _n - {tail}"
    return add(df, {
        "spikes": f"sum(CASE WHEN {in_tail} THEN spike ELSE 0 END) {S.whole()}",
        "last_spike_date": f"max(CASE WHEN {in_tail} AND spike = 1 THEN date END) {S.whole()}",
    })


def spike_screen(bars: DataFrame) -> DataFrame:
    screened = with_spike_screen(bars)
    return (screened.where("_i = _n - 1 AND spikes > 0")
            .selectExpr("symbol", "CAST(spikes AS INT) AS spikes", "last_spike_date"))


def pullback_rows(bars: DataFrame) -> DataFrame:
    """Rows of screened symbols with rsi (adjusted), macd, dist, spike and target."""
    df = with_spike_screen(bars)
    df = df.where("spikes > 0")
    df = ind.with_rsi_adjusted(df, S)
    df = ind.with_macd(df, S)
    df = ind.with_distance_from_high(df, S)
    df = ind.with_forward_return(df, S)
    return df


def pullback_features(bars: DataFrame, min_rows: int = MIN_ROWS["v3"]) -> DataFrame:
    cols = PULLBACK_FEATURES + ["target"]
    return _complete(pullback_rows(bars), cols, min_rows).select("symbol", "date", *cols)


def pullback_watch(bars: DataFrame, low: float = -8.0, high: float = -3.0) -> DataFrame:
    """Screened symbols on their last row: distance below the ten-row high and the band flag."""
    df = ind.with_distance_from_high(with_spike_screen(bars), S)
    last = df.where("_i = _n - 1 AND spikes > 0")
    return last.selectExpr("symbol", "date AS last_date", "close AS last_close", "dist",
                           f"coalesce(dist BETWEEN {low!r} AND {high!r}, false) AS in_pullback")
