"""Window operators over ordered series (one series per partition key).

Every frame counts rows, not days. Rolling statistics are null until their frame is
full, exponential averages run over the whole series with no truncated frame, and all
of it is expressed as Spark SQL window aggregates so that one exchange and one sort per
series key serve every indicator. Expressions are written as SQL text and added a stage
at a time, which keeps plan construction cheap however many indicators a job needs.

Exponential averages are computed in closed form from running sums. The weight of
row ``i`` in an average at row ``t`` is ``w^(t-i)``, written as ``exp(e_i - e_t)`` with
``e_i`` growing along the series. To stay inside double range a series is cut into blocks
of at most ``BLOCK_SPAN`` exponent units, and each sum counts from the start of its block.
A row needs its own block's running sum and the previous block's total; anything older
weighs less than a double can tell apart. Series may be of any length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SPAN = 650.0

# Rows of a table for each task that runs windows over its series.
TASK_ROWS = 200_000


class Series:
    """Partition keys and order column of a set of series, rendered as SQL window clauses."""

    def __init__(self, keys: Sequence[str], order: str = "date"):
        self.keys = list(keys)
        self.order = order

    def _spec(self, frame: str = "") -> str:
        part = f"PARTITION BY {', '.join(self.keys)} ORDER BY {self.order}"
        return f"OVER ({part}{' ' + frame if frame else ''})"

    def ordered(self) -> str:
        return self._spec()

    def running(self) -> str:
        return self._spec("ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")

    def before(self) -> str:
        return self._spec("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    def trailing(self, n: int) -> str:
        return self._spec(f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW")

    def rows(self, start: int, end: int) -> str:
        lo = f"{-start} PRECEDING" if start < 0 else ("CURRENT ROW" if start == 0 else f"{start} FOLLOWING")
        hi = f"{-end} PRECEDING" if end < 0 else ("CURRENT ROW" if end == 0 else f"{end} FOLLOWING")
        return self._spec(f"ROWS BETWEEN {lo} AND {hi}")

    def whole(self) -> str:
        return f"OVER (PARTITION BY {', '.join(self.keys)})"


def dealt_by(df: DataFrame, table_rows: int, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` over one task per ``TASK_ROWS`` of the table they come from.

    The sorts and windows that follow hold many times the bytes that were shuffled, and
    adaptive execution merges partitions by those bytes. It merges none when their number
    is given, so a task's memory does not grow with the table.
    """
    return df.repartition(max(2, -(-table_rows // TASK_ROWS)), *keys)


def add(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add or replace columns given as SQL expressions, in one projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def full_frame(x: str, n: int, s: Series, agg: str = "avg") -> str:
    """``agg`` over the current and ``n-1`` previous rows, null unless all ``n`` are non-null."""
    frame = s.trailing(n)
    return f"CASE WHEN count({x}) {frame} = {n} THEN {agg}({x}) {frame} END"


def ffill(x: str, s: Series) -> str:
    """Last non-null value so far; leading nulls stay null."""
    return f"last({x}, true) {s.running()}"


def with_row_index(df: DataFrame, s: Series, name: str = "_i") -> DataFrame:
    """0-based position of each row in its series."""
    return add(df, {name: f"CAST(row_number() {s.ordered()} - 1 AS BIGINT)"})


def _weighted_sum(value: str, exponent: str, block: str, block_span: float, s: Series) -> str:
    """Sum of ``value * exp(exponent)`` up to each row, divided by ``exp`` of its block's start."""
    keys = ", ".join(s.keys)
    term = f"{value} * exp({exponent} - {block} * {block_span!r}D)"
    return (f"(sum({term}) OVER (PARTITION BY {keys}, {block} ORDER BY {s.order} "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + {math.exp(-block_span)!r}D * "
            f"coalesce(sum({term}) OVER (PARTITION BY {keys} ORDER BY {block} "
            f"RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0.0))")


def with_ewm_adjusted(df: DataFrame, averages: dict[str, tuple[str, float]], s: Series,
                      index: str = "_i") -> DataFrame:
    """Adjusted exponential averages: ``sum w^(t-i) x_i / sum w^(t-i)`` over non-null rows,
    for each ``out: (x, alpha)`` pair of ``averages``.

    ``index`` is the row position (null rows count). Null before the first non-null
    value; a null row repeats the previous average.
    """
    rates = {out: -math.log1p(-alpha) for out, (_, alpha) in averages.items()}
    rows = max(1, int(BLOCK_SPAN / max(rates.values())))
    if rows * min(rates.values()) < 40:
        raise ValueError("these decay rates differ too much to share blocks; average them in separate calls")
    df = add(df, {"_block": f"CAST(floor({index} / {rows}) AS BIGINT)"})
    own = {}
    for out, (x, _) in averages.items():
        exponent, span = f"{index} * {rates[out]!r}D", rows * rates[out]
        num = _weighted_sum(x, exponent, "_block", span, s)
        den = _weighted_sum(f"CASE WHEN {x} IS NOT NULL THEN 1.0D END", exponent, "_block", span, s)
        own[out] = f"CASE WHEN {x} IS NOT NULL THEN {num} / {den} END"
    return add(add(df, own), {out: ffill(out, s) for out in averages}).drop("_block")


def with_ewm_recursive(df: DataFrame, xs: dict[str, str], alpha: float, s: Series,
                       index: str = "_i") -> DataFrame:
    """Recursive exponential smoothing seeded with the first non-null value, for each
    ``out: x`` pair of ``xs``. The columns ``x`` must be null on the same rows.

    At a non-null ``x`` that follows the previous non-null value by ``g`` rows:
    ``y = (w^g y_prev + a x) / (w^g + a)``; on a null row ``y`` keeps its value.
    The recursion is linear, so ``y_t = sum_j c_j x_j exp(q_j - q_t)`` where ``q``
    is a running sum of ``ln(1 + a w^-g)`` and ``c_j`` is 1 for the seed and
    ``a / (w^g + a)`` after it.
    """
    rate = -math.log1p(-alpha)
    x = next(iter(xs.values()))
    df = add(df, {"_prev": f"last(CASE WHEN {x} IS NOT NULL THEN {index} END, true) {s.before()}"})
    gap = f"CAST({index} - _prev AS DOUBLE)"
    w_g = f"exp(-{gap} * {rate!r}D)"
    step = f"CASE WHEN {x} IS NOT NULL AND _prev IS NOT NULL THEN ln({w_g} + {alpha!r}D) + {gap} * {rate!r}D END"
    df = add(df, {"_coef": f"CASE WHEN {x} IS NULL THEN NULL WHEN _prev IS NULL THEN 1.0D "
                           f"ELSE {alpha!r}D / ({w_g} + {alpha!r}D) END",
                  "_q": f"coalesce(sum({step}) {s.running()}, 0.0D)"})
    df = add(df, {"_block": f"CAST(floor(_q / {BLOCK_SPAN!r}D) AS BIGINT)"})
    df = add(df, {out: f"{_weighted_sum(f'_coef * {x}', '_q', '_block', BLOCK_SPAN, s)} "
                       f"* exp(_block * {BLOCK_SPAN!r}D - _q)" for out, x in xs.items()})
    return df.drop("_prev", "_coef", "_q", "_block")
