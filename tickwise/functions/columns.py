"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Small guard added to denominators by the strategies' indicator formulas.
EPS = 1e-9

MICROS_PER_DAY = 86_400_000_000

# Default ticker lists used when a run's list cannot be read.
FALLBACK_TICKERS = {
    "v1": ["005930.KS", "000660.KS", "AAPL", "TSLA"],
    "v2": ["005930.KS", "000660.KS", "035420.KS", "068270.KS"],
    "v3": ["005930.KS", "000660.KS", "AAPL", "TSLA"],
}

DIGITS = "^[0-9]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: str | Column, tz: str | Column) -> Column:
    """Calendar date of an instant on the wall clock of the zone held in column ``tz``.

    Works from the epoch value, so the answer does not depend on the session zone.
    """
    shifted = F.from_utc_timestamp(col(ts), col(tz))
    return F.date_from_unix_date(F.floor(F.unix_micros(shifted) / MICROS_PER_DAY).cast("int"))


def zone_date(ts: str | Column, tz_name: str) -> Column:
    """Calendar date of an instant in a fixed zone or offset given as text."""
    shifted = F.from_utc_timestamp(col(ts), F.lit(tz_name))
    return F.date_from_unix_date(F.floor(F.unix_micros(shifted) / MICROS_PER_DAY).cast("int"))


def weekday(date: str | Column) -> Column:
    """Day of the week with Monday 0 and Sunday 6."""
    return F.weekday(col(date)).cast("int")


def finite_or_null(x: str | Column) -> Column:
    """NaN becomes null; Spark would otherwise treat NaN as larger than every number."""
    c = col(x)
    return F.when(~F.isnan(c), c)


def all_digits(s: str | Column) -> Column:
    """True when the text is non-empty and made only of ASCII digits."""
    return F.coalesce(col(s).rlike(DIGITS), F.lit(False))


def normalize_ticker(t: str | Column) -> Column:
    """Append ``.KS`` to an all-digit ticker (a bare Korean exchange code)."""
    c = col(t)
    return F.when(all_digits(c), F.concat(c, F.lit(".KS"))).otherwise(c)


def ticker_symbol(t: str | Column) -> Column:
    """The ticker with every literal ``.KS`` removed (case-sensitive)."""
    return F.replace(col(t), F.lit(".KS"), F.lit(""))


def korean_market(t: str | Column) -> Column:
    """Market whose regime applies: KR when the ticker is all digits or contains ``.KS``."""
    c = col(t)
    return F.when(all_digits(c) | c.contains(".KS"), F.lit("KR")).otherwise(F.lit("US"))


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; null and NaN stay null instead of becoming a bound."""
    return F.when(x.isNotNull() & ~F.isnan(x), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def format_price(p: str | Column, korean: str | Column) -> Column:
    """Korean prices: truncated integer with thousands commas; others: ``$`` and two decimals.

    The two-decimal form rounds the exact binary value, so 2.675 prints as 2.67.
    """
    price = col(p)
    kr = F.format_number(price.cast("long"), 0)
    us = F.concat(F.lit("$"), fixed(price, 2))
    return F.when(col(korean), kr).otherwise(us)


def fixed(x: Column, decimals: int) -> Column:
    """Fixed-point text without grouping, rounding the exact binary value half-even."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", x.cast("double"), F.lit(pattern))


def format_return(x: str | Column) -> Column:
    return F.concat(fixed(col(x), 2), F.lit("%"))


def format_confidence(x: str | Column) -> Column:
    return F.concat(fixed(col(x), 1), F.lit("점"))
