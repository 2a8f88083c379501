"""Technical indicators and labels over ordered bar series.

Each function adds columns to a DataFrame holding one or more series, given the
series ``s`` (partition keys and date order). Offsets count rows of the series, not
calendar days. All indicators that share ``s`` run after a single exchange and sort on
the series key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwise.functions.columns import EPS
from tickwise.operators.windows import (Series, add, ffill, full_frame, with_ewm_adjusted,
                                        with_ewm_recursive, with_row_index)

INDEX = "_i"


def span_alpha(span: float) -> float:
    return 2.0 / (span + 1.0)


def ensure_index(df: DataFrame, s: Series) -> DataFrame:
    return df if INDEX in df.columns else with_row_index(df, s, INDEX)


def with_carried_close(df: DataFrame, s: Series, name: str = "_p") -> DataFrame:
    """Close carried forward over nulls within the series (leading nulls stay)."""
    return df if name in df.columns else add(df, {name: ffill("close", s)})


def with_daily_return(df: DataFrame, s: Series) -> DataFrame:
    """``ret_1``: one-row fractional change of the carried close."""
    df = with_carried_close(df, s)
    return add(df, {"ret_1": f"try_divide(_p, lag(_p, 1) {s.ordered()}) - 1"})


def with_momentum(df: DataFrame, s: Series, k: int = 5, name: str = "momentum_5") -> DataFrame:
    """``k``-row change of the carried close, in percent."""
    df = with_carried_close(df, s)
    return add(df, {name: f"100 * (try_divide(_p, lag(_p, {k}) {s.ordered()}) - 1)"})


def with_forward_return(df: DataFrame, s: Series, name: str = "target") -> DataFrame:
    """Next-row close-to-close return in percent; null on the last row."""
    df = with_carried_close(df, s)
    return add(df, {name: f"100 * (try_divide(lead(_p, 1) {s.ordered()}, _p) - 1)"})


def with_intraday_label(df: DataFrame, s: Series) -> DataFrame:
    """Next row's open-to-close return in percent, and its class (1 up, else 0)."""
    o, c = f"lead(open, 1) {s.ordered()}", f"lead(close, 1) {s.ordered()}"
    df = add(df, {"intraday_ret": f"100 * try_divide({c} - {o}, {o} + {EPS!r})"})
    return add(df, {"cls": "CAST(CASE WHEN intraday_ret > 0 THEN 1 ELSE 0 END AS INT)"})


def with_overnight_gap(df: DataFrame, s: Series) -> DataFrame:
    """Gap from the previous row's close (not carried) to today's open, in percent."""
    prev = f"lag(close, 1) {s.ordered()}"
    return add(df, {"gap_plain": f"100 * (try_divide(open, {prev}) - 1)",
                    "gap_guarded": f"100 * (try_divide(open, {prev} + {EPS!r}) - 1)"})


def with_weekday(df: DataFrame) -> DataFrame:
    """``dow``: day of the week with Monday 0."""
    return add(df, {"dow": "CAST(weekday(date) AS INT)"})


def with_sma(df: DataFrame, s: Series, n: int = 20, name: str = "sma_20") -> DataFrame:
    return add(df, {name: full_frame("close", n, s)})


def with_bollinger(df: DataFrame, s: Series, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bands at ``k`` sample deviations over ``n`` rows, and the close's unclamped position."""
    df = add(df, {"mid": full_frame("close", n, s), "_sd": full_frame("close", n, s, "stddev_samp")})
    df = add(df, {"upper": f"mid + {k!r} * _sd", "lower": f"mid - {k!r} * _sd"})
    df = add(df, {"pct_b": f"try_divide(close - lower, upper - lower + {EPS!r})"})
    return df.drop("_sd")


def with_macd(df: DataFrame, s: Series, fast: int = 12, slow: int = 26) -> DataFrame:
    """Adjusted exponential average of the close, span ``fast`` minus span ``slow``."""
    averages = {"_fast": ("close", span_alpha(fast)), "_slow": ("close", span_alpha(slow))}
    df = with_ewm_adjusted(ensure_index(df, s), averages, s, INDEX)
    return add(df, {"macd": "_fast - _slow"}).drop("_fast", "_slow")


def with_gains(df: DataFrame, s: Series) -> DataFrame:
    """``_gain`` and ``_loss``: positive and negative parts of the close's change; null stays null."""
    if "_gain" in df.columns:
        return df
    d = f"(close - lag(close, 1) {s.ordered()})"
    return add(df, {"_gain": f"CASE WHEN {d} IS NOT NULL THEN greatest({d}, 0.0) END",
                    "_loss": f"CASE WHEN {d} IS NOT NULL THEN greatest(-{d}, 0.0) END"})


def with_rsi_recursive(df: DataFrame, s: Series, n: int = 14, name: str = "rsi") -> DataFrame:
    """RSI from recursively smoothed gains and losses (alpha ``1/n``)."""
    df = ensure_index(with_gains(df, s), s)
    df = with_ewm_recursive(df, {"_g": "_gain", "_l": "_loss"}, 1.0 / n, s, INDEX)
    rsi = "CASE WHEN _l = 0 AND _g > 0 THEN 100.0 WHEN _l > 0 THEN 100 - 100 / (1 + _g / _l) END"
    return add(df, {name: rsi}).drop("_g", "_l")


def with_rsi_adjusted(df: DataFrame, s: Series, n: int = 14, name: str = "rsi") -> DataFrame:
    """RSI from adjusted exponential averages of gains and losses, guarded by a small epsilon."""
    df = ensure_index(with_gains(df, s), s)
    df = with_ewm_adjusted(df, {"_g": ("_gain", 1.0 / n), "_l": ("_loss", 1.0 / n)}, s, INDEX)
    return add(df, {name: f"100 - 100 / (1 + _g / (_l + {EPS!r}))"}).drop("_g", "_l")


def with_obv(df: DataFrame, s: Series, k: int = 5) -> DataFrame:
    """Running on-balance volume and its ``k``-row percent change."""
    term = f"coalesce(signum(close - lag(close, 1) {s.ordered()}) * volume, 0.0)"
    df = add(df, {"obv": f"CAST(sum({term}) {s.running()} AS DOUBLE)"})
    b = f"lag(obv, {k}) {s.ordered()}"
    roc = (f"CASE WHEN {b} IS NULL THEN CAST(NULL AS DOUBLE) "
           f"WHEN {b} <> 0 THEN 100 * (try_divide(obv, {b}) - 1) "
           f"WHEN obv <> 0 THEN 0.0 END")
    return add(df, {"obv_roc": roc})


def with_volume_oscillator(df: DataFrame, s: Series, fast: int = 5, slow: int = 20) -> DataFrame:
    vol = "CAST(volume AS DOUBLE)"
    df = add(df, {"ma5": full_frame(vol, fast, s), "ma20": full_frame(vol, slow, s)})
    return add(df, {"vol_osc": f"100 * try_divide(ma5 - ma20, ma20 + {EPS!r})"})


def with_volume_spike(df: DataFrame, s: Series, n: int = 60, factor: float = 2.0) -> DataFrame:
    """1 when volume is strictly above ``factor`` times its ``n``-row mean; 0 otherwise."""
    df = add(df, {"ma60": full_frame("CAST(volume AS DOUBLE)", n, s)})
    return add(df, {"spike": f"CAST(CASE WHEN volume > {factor!r} * ma60 THEN 1 ELSE 0 END AS INT)"})


def with_distance_from_high(df: DataFrame, s: Series, n: int = 10) -> DataFrame:
    """Percent distance of the close below its ``n``-row highest close."""
    df = add(df, {"high10": full_frame("close", n, s, "max")})
    return add(df, {"dist": "100 * (try_divide(close, high10) - 1)"})
