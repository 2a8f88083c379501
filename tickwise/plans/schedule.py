"""One scheduled run end to end: gate, universe, forecasts as known then, and the payload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import scoring as sc
from tickwise.plans import publish
from tickwise.plans import strategies as st
from tickwise.plans.datasets import Folder
from tickwise.plans.runs import run_day_gate, run_universe
from tickwise.session import fresh_folder
from tickwise.sources import feeds
from tickwise.sources.bars import sql_local_date

def latest_scheduled_run(runs: DataFrame) -> DataFrame:
    """The most recent scheduled run that passes the weekday gate (one row)."""
    gated = run_day_gate(runs).join(runs.select("run_id", "trigger_kind"), "run_id")
    return gated.where("trigger_kind = 'schedule'").orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1)


def known_at_start(spark: SparkSession, root: str, run_id: int, as_of) -> tuple[Folder, DataFrame, str]:
    """What a run could read when it started, its universe, and the instant it started."""
    runs = feeds.bot_runs(spark, root).where(F.col("run_id") == run_id)
    universe = run_universe(runs, feeds.ticker_lists(spark, root))
    # The start instant as text with its offset, so the cutoff does not depend on any zone.
    started = runs.select(F.date_format("started_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("t")).first()["t"]
    return Folder(spark, root, as_of=as_of, cutoff=started, universe=universe), universe, started


RUN_SYMBOLS = ("run_id bigint, version string, symbol string, status string, reason string, last_close double, "
               "expected_return double, pred_price double, confidence double")


def latest_runs_stored(spark: SparkSession, root: str, out_dir: str, epochs: int | None = None) -> DataFrame:
    """Carry out each strategy's latest scheduled run and store all it yields under ``out_dir``.

    ``forecasts``, ``status`` and ``payloads`` hold what the strategy writes; ``run_symbols``
    has one row for every listed symbol: its forecast, or the reason for none. Each table
    has a folder for each run that is written as a whole, so running again, also after a stop
    midway, leaves the same rows.
    """
    runs = run_day_gate(feeds.bot_runs(spark, root).where("trigger_kind = 'schedule'"))
    latest = (runs.groupBy("version").agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"),
                                          F.expr(f"max({sql_local_date('started_at', "'UTC'")})").alias("day")))
    paths = []
    for run in latest.orderBy("version").collect():  # one row for each strategy
        folder, universe, _ = known_at_start(spark, root, run["run_id"], run["day"])
        version, key = run["version"], "symbol" if run["version"] == "v2" else "ticker"
        forecasts = st.run_strategy(folder, version, out_dir, epochs).where(sc.finite_scores())
        status = publish.read_status(spark, f"{out_dir}/status").where(
            (F.col("version") == version) & (F.col("as_of") == F.lit(str(run["day"])).cast("date")))
        values = ["last_close", "expected_return", "pred_price", "confidence"]
        rows = (universe.select("symbol", F.col(key).alias("_key"))
                .join(forecasts.select(F.col("symbol").alias("_key"), *values, F.lit(True).alias("_scored")), "_key", "left")
                .join(status.select(F.col("symbol").alias("_key"), "reason"), "_key", "left"))
        paths.append(f"{out_dir}/run_symbols/run_id={run['run_id']}")
        rows.select(F.lit(version).alias("version"), "symbol", F.when(F.col("_scored"), "forecast").otherwise("skipped").alias("status"),
                    F.when(F.col("_scored").isNull(), F.coalesce("reason", F.lit("short_history"))).alias("reason"),
                    *values).write.mode("overwrite").parquet(paths[-1])
    if not paths:
        return spark.createDataFrame([], RUN_SYMBOLS)
    return spark.read.schema(RUN_SYMBOLS).option("basePath", f"{out_dir}/run_symbols").parquet(*paths).select(
        *[name.split()[0] for name in RUN_SYMBOLS.split(", ")])


def latest_runs_stored_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_runs_stored(spark, root, fresh_folder(spark, "latest-runs"))


def scheduled_forecast_run(spark: SparkSession, root: str, run_id: int | None = None,
                           epochs: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Forecast and publish one run: ``run_id, version, started_at, symbols, payload``.

    A run outside Monday to Friday in Korea produces no row, and so does a run whose
    universe yields no forecast. The run's strategy reads only the bars landed and
    index closes fetched before it started, over its lookback ending on the run's
    UTC date. With ``out_dir`` the run also stores its forecasts, skip reasons and payload there.
    """
    runs = feeds.bot_runs(spark, root)
    chosen = runs.where(F.col("run_id") == run_id) if run_id is not None else latest_scheduled_run(runs)
    run = run_day_gate(chosen).withColumn("d", F.expr(sql_local_date("started_at", "'UTC'"))).first()
    schema = "run_id bigint, version string, started_at timestamp, symbols bigint, payload string"
    if run is None:
        return spark.createDataFrame([], schema)
    folder, universe, started = known_at_start(spark, root, run["run_id"], run["d"])
    if out_dir is None:
        forecasts = st.FORECASTS[run["version"]](folder, epochs)
    else:
        forecasts = st.run_strategy(folder, run["version"], out_dir, epochs)
    # v1 and v3 name symbols by global ticker, v2 by the normalized symbol.
    key = "symbol" if run["version"] == "v2" else "ticker"
    listed = universe.select(F.col(key).alias("symbol")).distinct()
    forecasts = forecasts.join(listed, "symbol", "left_semi")
    entries = sc.payload_entries(forecasts.select("version", "symbol", "pred_price", "expected_return", "confidence"))
    docs = entries.groupBy("version").agg(sc.payload_document().alias("payload"),
                                          F.count(F.lit(1)).alias("symbols"))
    return docs.select(
        F.lit(run["run_id"]).cast("bigint").alias("run_id"), "version",
        F.lit(started).cast("timestamp").alias("started_at"), "symbols", "payload")


def scheduled_forecast_run_job(spark: SparkSession, root: str) -> DataFrame:
    return scheduled_forecast_run(spark, root)
