"""Per-symbol scaling, sliding training windows, the chronological split and inference windows.

Statistics are taken per symbol with partition-wide window aggregates, so scaling
reuses the partitioning of the feature rows instead of joining a statistics table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.windows import Series, add

S = Series(["symbol"])


def scale_sql(x: str, s: Series = S, where: str | None = None) -> tuple[str, str]:
    """(mean, scale) of ``x`` over the symbol's rows (optionally only rows where ``where``).

    The scale is the population deviation, or 1 when the column is constant.
    """
    v = f"CAST({x} AS DOUBLE)" if where is None else f"CASE WHEN {where} THEN CAST({x} AS DOUBLE) END"
    mean = f"avg({v}) {s.whole()}"
    scale = f"CASE WHEN min({v}) {s.whole()} = max({v}) {s.whole()} THEN 1.0 ELSE stddev_pop({v}) {s.whole()} END"
    return mean, scale


def scaler_stats(rows: DataFrame, cols: list[str]) -> DataFrame:
    """One row per (symbol, column) with the mean and scale used to standardize it."""
    parts = []
    for c in cols:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(f"named_struct('column', '{c}', 'mean', avg({v}), 'scale', "
                     f"CASE WHEN min({v}) = max({v}) THEN 1.0 ELSE stddev_pop({v}) END)")
    per_symbol = rows.groupBy("symbol").agg(F.expr(f"array({', '.join(parts)})").alias("s"))
    return per_symbol.selectExpr("symbol", "inline(s)")


def standardize(rows: DataFrame, cols: list[str], suffix: str = "", where: str | None = None) -> DataFrame:
    """Replace (or add, with ``suffix``) each column by ``(x - mean) / scale`` per symbol.

    With ``where``, the statistics come from the rows that satisfy it only.
    """
    exprs = {}
    for c in cols:
        mean, scale = scale_sql(c, S, where)
        exprs[c + suffix] = f"(CAST({c} AS DOUBLE) - {mean}) / ({scale})"
    return add(rows, exprs)


def _vector(features: list[str]) -> str:
    return "array(" + ", ".join(f"CAST({c} AS DOUBLE)" for c in features) + ")"


def sliding_windows(rows: DataFrame, features: list[str], label: str, n: int) -> DataFrame:
    """For each row ``i >= n``: features of rows ``i-n .. i-1`` (oldest first) and row ``i``'s label.

    Rows are numbered per symbol by date among the given rows, so a window may span
    dates dropped earlier.
    """
    df = add(rows, {"_i": f"row_number() {S.ordered()} - 1",
                    "x": f"flatten(collect_list({_vector(features)}) {S.rows(-n, -1)})"})
    return df.where(f"_i >= {n}").selectExpr("symbol", "date", "x", f"CAST({label} AS DOUBLE) AS y")


def last_window(rows: DataFrame, features: list[str], n: int) -> DataFrame:
    """Each symbol's last ``n`` rows, flattened oldest first, and the date of the last one."""
    df = add(rows, {"_i": f"row_number() {S.ordered()} - 1",
                    "_n": f"count(1) {S.whole()}",
                    "x": f"flatten(collect_list({_vector(features)}) {S.rows(-(n - 1), 0)})"})
    return df.where(f"_i = _n - 1 AND _n >= {n}").selectExpr("symbol", "date AS end_date", "x")


def chronological_split(rows: DataFrame, n: int, train_fraction: float = 0.8) -> DataFrame:
    """Rank each symbol's windows by date; the first ``floor(fraction * count)`` are training rows."""
    df = add(rows, {"_i": f"row_number() {S.ordered()} - 1", "_n": f"count(1) {S.whole()}"})
    df = df.where(f"_i >= {n}")
    k, c = f"CAST(_i - {n - 1} AS INT)", f"CAST(_n - {n} AS INT)"
    return df.selectExpr("symbol", "date", f"{k} AS k", f"{c} AS c",
                         f"{k} <= floor({train_fraction!r} * {c}) AS is_train")
