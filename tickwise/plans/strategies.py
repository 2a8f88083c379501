"""The three strategies end to end: member models, scores, skip reasons and forecasts.

* v1, return ensemble: five attention regressors per symbol on 15-row windows of nine
  features; confidence falls with the members' disagreement.
* v2, direction classifier: three up-or-down classifiers per symbol on routed bars;
  expected return weighs the symbol's mean up and down moves.
* v3, screened pullback: one last-state regressor per symbol that passed the volume
  screen; confidence comes from a rule table with the market regime.

Feature windows are checkpointed to the shared checkpoint folder before training, so
an executor lost during the CPU-heavy training stage does not recompute the features.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.models import lstm
from tickwise.operators import dataset as ds
from tickwise.operators import features as fx
from tickwise.operators import scoring as sc
from tickwise.operators.training import train_members
from tickwise.operators.windows import add
from tickwise.plans import publish
from tickwise.plans.datasets import STRATEGIES, Folder
from tickwise.session import fresh_folder
from tickwise.sources.bars import universe_of_feed


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder named by ``spark.checkpoint.dir`` when one is set."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def _label_stats(rows: DataFrame, col: str) -> DataFrame:
    x = F.col(col)
    scale = F.when(F.min(x) == F.max(x), F.lit(1.0)).otherwise(F.stddev_pop(x))
    return rows.groupBy("symbol").agg(F.avg(x).alias("_mean"), scale.alias("_scale"))


def _unscale(members: DataFrame, stats: DataFrame) -> DataFrame:
    joined = members.join(stats, "symbol", "left")
    return joined.withColumn("prediction", F.col("prediction") * F.col("_scale") + F.col("_mean")) \
        .drop("_mean", "_scale")


# ---- v3: screened pullback -----------------------------------------------------------

def last_state_members(folder: Folder, epochs: int | None = None) -> DataFrame:
    s = STRATEGIES["v3"]
    feats = cut_lineage(folder.pullback_features())
    cols = fx.PULLBACK_FEATURES + ["target"]
    z = ds.standardize(feats, cols, suffix="_z")
    zf = [f"{c}_z" for c in fx.PULLBACK_FEATURES]
    train = ds.sliding_windows(z, zf, "target_z", s.window)
    query = ds.last_window(z, zf, s.window)
    members = train_members(train, query, lstm.LAST_STATE_REGRESSOR, 1, s.window, len(zf),
                            seed=3, epochs=epochs)
    return _unscale(members, _label_stats(feats, "target"))


def last_state_regressor_job(spark: SparkSession, root: str) -> DataFrame:
    members = last_state_members(Folder(spark, root))
    return members.where(F.col("error").isNull()).select("symbol", "prediction")


def forecast_pullback(folder: Folder, epochs: int | None = None, members: DataFrame | None = None) -> DataFrame:
    members = (members if members is not None else last_state_members(folder, epochs)).where(F.col("error").isNull())
    watch = fx.pullback_watch(folder.lookback("v3"))
    scored = sc.pullback_scores(watch, members.select("symbol", "prediction"), folder.regime())
    return scored.select(F.lit("v3").alias("version"), "symbol", "last_close", "expected_return",
                         "pred_price", "confidence")


def forecast_pullback_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return publish_strategy(Folder(spark, root), "v3", out_dir)


# ---- v2: direction classifier --------------------------------------------------------

def direction_members(folder: Folder, epochs: int | None = None) -> DataFrame:
    """Three classifiers per symbol; the query is the last 15 feature-complete routed rows."""
    s = STRATEGIES["v2"]
    rows = cut_lineage(fx.direction_rows(folder.lookback("v2")))
    feats = fx.DIRECTION_FEATURES
    rows = rows.where(" AND ".join(f"{c} IS NOT NULL" for c in feats))
    rows = rows.withColumn("_train", F.col("intraday_ret").isNotNull())
    rows = add(rows, {"_kept": f"count(CASE WHEN _train THEN 1 END) {ds.S.whole()}"})
    rows = rows.where(f"_kept >= {s.min_rows}")
    rows = ds.standardize(rows, feats, where="_train")
    train = ds.sliding_windows(rows.where("_train"), feats, "cls", s.window)
    query = ds.last_window(rows, feats, s.window)
    members = train_members(train, query, lstm.DIRECTION_CLASSIFIER, 3, s.window, len(feats),
                            seed=2, epochs=epochs)
    return members.withColumnRenamed("prediction", "prob")


def direction_classifier_members_job(spark: SparkSession, root: str) -> DataFrame:
    members = direction_members(Folder(spark, root))
    return members.where(F.col("error").isNull()).select("symbol", "member", "prob")


def forecast_direction(folder: Folder, epochs: int | None = None, members: DataFrame | None = None) -> DataFrame:
    members = (members if members is not None else direction_members(folder, epochs)).where(F.col("error").isNull())
    routed = folder.lookback("v2").select("symbol", "date", "close")
    scored = sc.direction_scores(members, sc.last_close(routed),
                                 sc.class_mean_return(folder.direction_features()))
    return scored.select(F.lit("v2").alias("version"), "symbol", "direction", "last_close",
                         "expected_return", "pred_price", "confidence")


def forecast_direction_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return publish_strategy(Folder(spark, root), "v2", out_dir)


# ---- v1: return ensemble -------------------------------------------------------------

def _return_features(folder: Folder) -> DataFrame:
    return folder.return_features() if folder.has_index() else folder.return_features_no_index()


def attention_members(folder: Folder, epochs: int | None = None, feats: DataFrame | None = None,
                          held_out: bool = False) -> DataFrame:
    """Five regressors per symbol; without any index close, the market features are left out.

    They predict from each symbol's last window or, with ``held_out``, for every ``date``
    of the last fifth of its windows, which training leaves out.
    """
    s = STRATEGIES["v1"]
    names = fx.RETURN_FEATURES if folder.has_index() else fx.RETURN_PRICE_FEATURES
    feats = feats if feats is not None else cut_lineage(_return_features(folder))
    z = ds.standardize(feats, names + ["target"])
    seqs = ds.sliding_windows(z, names, "target", s.window)
    split = ds.chronological_split(feats, s.window).select("symbol", "date", "is_train")
    seqs = seqs.join(split, ["symbol", "date"])
    train = seqs.where("is_train")
    query = seqs.where("NOT is_train").select("symbol", "date", "x") if held_out else ds.last_window(z, names, s.window)
    members = train_members(train, query, lstm.ATTENTION_REGRESSOR, 5, s.window, len(names), seed=1, epochs=epochs)
    return _unscale(members, _label_stats(feats, "target"))


def attention_regressor_members_job(spark: SparkSession, root: str) -> DataFrame:
    members = attention_members(Folder(spark, root))
    return members.where(F.col("error").isNull()).select("symbol", "member", "prediction")


def forecast_return_ensemble(folder: Folder, epochs: int | None = None,
                             members: DataFrame | None = None) -> DataFrame:
    members = members if members is not None else attention_members(folder, epochs)
    bars = folder.lookback("v1").select("symbol", "date", "close")
    scored = sc.return_ensemble_scores(members, sc.last_close(bars))
    return scored.select(F.lit("v1").alias("version"), "symbol", "last_close", "expected_return",
                         "pred_price", "confidence")


def forecast_return_ensemble_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return publish_strategy(Folder(spark, root), "v1", out_dir)


def forecast_return_no_index_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return publish_strategy(Folder(spark, root, with_index=False), "v1", out_dir)


def holdout_accuracy(folder: Folder, epochs: int | None = None) -> DataFrame:
    """How well the return ensemble forecasts the last fifth of each symbol's history, next to always forecasting 0.

    The last row's target is only carried forward from the row before, so it is no test.
    Symbols without a training or a test window are absent.
    """
    feats = cut_lineage(_return_features(folder))
    last = feats.groupBy("symbol").agg(F.max("date").alias("_last"))
    actual = (feats.join(last, "symbol").where("date < _last")
              .select("symbol", "date", F.col("target").alias("actual")))
    forecasts = (attention_members(folder, epochs, feats, held_out=True).groupBy("symbol", "date")
                 .agg(F.avg("prediction").alias("forecast"), F.count_if(F.col("prediction").isNull()).alias("_failed"))
                 .where("_failed = 0"))
    rows = forecasts.join(actual, ["symbol", "date"])
    return rows.groupBy("symbol").agg(
        F.count("*").alias("windows"), F.expr("avg(abs(forecast - actual))").alias("mae"),
        F.expr("avg(abs(actual))").alias("zero_mae"),
        F.expr("avg(CAST((forecast > 0) = (actual > 0) AS DOUBLE))").alias("hit_rate"),
        F.expr("avg(CAST(actual > 0 AS DOUBLE))").alias("up_rate"))


def holdout_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    return holdout_accuracy(Folder(spark, root).reduced())


# ---- skip reasons --------------------------------------------------------------------

def symbol_status(folder: Folder, versions: tuple[str, ...] = ("v1", "v2", "v3")) -> DataFrame:
    """For every strategy and symbol: 'ok', or the first reason it does not reach training."""
    bars = folder.bars()
    out = []
    for version in versions:
        s = STRATEGIES[version]
        if version == "v2":
            window = folder.lookback_unfiltered("v2")
            universe = _routed_universe(bars)
        else:
            window = folder.lookback_unfiltered(version)
            universe = bars.where(F.col("vendor") == "global").select("symbol").distinct()
        counts = window.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"))
        feats = {"v1": _return_features, "v2": Folder.direction_features,
                 "v3": Folder.pullback_features}[version](folder)
        ready = feats.select("symbol").distinct().withColumn("_ready", F.lit(True))
        st = universe.join(counts, "symbol", "left").join(ready, "symbol", "left")
        st = st.withColumn("bars", F.coalesce("bars", F.lit(0)).cast("long"))
        reason = F.when(F.col("bars") < s.min_bars, F.lit("short_history"))
        if version == "v3":
            screened = fx.spike_screen(folder.lookback("v3")).select("symbol", F.lit(True).alias("_spike"))
            st = st.join(screened, "symbol", "left")
            reason = reason.when(F.col("_spike").isNull(), F.lit("no_spike"))
        reason = reason.when(F.col("_ready").isNull(), F.lit("few_rows"))
        st = st.withColumn("reason", reason)
        out.append(st.select(F.lit(version).alias("version"), "symbol", "bars",
                             F.when(F.col("reason").isNull(), "ok").otherwise("skipped").alias("status"),
                             "reason"))
    return reduce(DataFrame.unionByName, out)


def _routed_universe(bars: DataFrame) -> DataFrame:
    return universe_of_feed(bars).select("symbol").distinct()


def symbol_status_job(spark: SparkSession, root: str) -> DataFrame:
    folder = Folder(spark, root).reduced()
    # One strategy at a time: tasks of a union over equal partitions would hold the windows of all.
    return reduce(DataFrame.unionByName, [cut_lineage(symbol_status(folder, (version,))) for version in STRATEGIES])


# ---- a full strategy run -------------------------------------------------------------

MEMBERS = {"v1": attention_members, "v2": direction_members, "v3": last_state_members}
FORECASTS = {"v1": forecast_return_ensemble, "v2": forecast_direction, "v3": forecast_pullback}


def skip_reasons(folder: Folder, version: str, members: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Every symbol of the strategy's universe: 'ok', or the first reason it has no forecast.

    Reasons before training come from ``symbol_status``. After it, ``no_price`` means that the
    last bar has no close, and ``model_failed`` that a member ended in an error or the
    forecast is not finite.
    """
    before = symbol_status(folder, (version,))
    failed = members.where(F.col("error").isNotNull()).select("symbol", F.lit(True).alias("_failed")).distinct()
    priced = sc.last_close(folder.lookback_unfiltered(version))
    scored = forecasts.where(sc.finite_scores()).select("symbol", F.lit(True).alias("_scored"))
    st = before.join(priced, "symbol", "left").join(failed, "symbol", "left").join(scored, "symbol", "left")
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.col("last_close").isNull(), F.lit("no_price"))
              .when(F.col("_failed").isNotNull() | F.col("_scored").isNull(), F.lit("model_failed")))
    st = st.withColumn("reason", reason)
    return st.select("version", "symbol", "bars",
                     F.when(F.col("reason").isNull(), "ok").otherwise("skipped").alias("status"), "reason")


def run_strategy(folder: Folder, version: str, out_dir: str, epochs: int | None = None) -> DataFrame:
    """Train, score and publish one strategy under ``out_dir``.

    Member predictions are written first and read back, so training runs once and
    later stages never recompute it. Forecasts and skip reasons replace only those of this
    version and ``as_of``; the payload of the version is rewritten.
    """
    folder, spark, out = folder.reduced(), folder.spark, out_dir.rstrip("/")
    members_path = f"{out}/members/version={version}/as_of={folder.as_of}"
    trained = MEMBERS[version](folder, epochs)
    trained.write.mode("overwrite").parquet(members_path)
    members = spark.read.schema(trained.schema).parquet(members_path)
    forecasts = FORECASTS[version](folder, epochs, members=members)
    publish.write_forecasts(forecasts, f"{out}/forecasts", version, folder.as_of)
    written = publish.read_forecasts(spark, f"{out}/forecasts").where(
        (F.col("version") == version) & (F.col("as_of") == F.lit(str(folder.as_of)).cast("date")))
    publish.write_status(skip_reasons(folder, version, members, written), f"{out}/status", version, folder.as_of)
    publish.write_payload(written, f"{out}/payloads", version)
    return written


def publish_strategy(folder: Folder, version: str, out_dir: str | None = None) -> DataFrame:
    """Carry out a strategy run under ``out_dir``, or a new folder, and return its stored forecasts."""
    written = run_strategy(folder, version, out_dir or fresh_folder(folder.spark, f"run-{version}"))
    return written.select("version", "symbol", *["direction"] * (version == "v2"), "last_close", "expected_return",
                          "pred_price", "confidence")


def strategy_skip_reasons_job(spark: SparkSession, root: str, out_dir: str | None = None,
                              epochs: int | None = None) -> DataFrame:
    """Carry out all strategies and return the symbols that each leaves without a forecast, with the first reason."""
    folder, out = Folder(spark, root).reduced(), out_dir or fresh_folder(spark, "strategies")
    for version in MEMBERS:
        run_strategy(folder, version, out, epochs)
    status = publish.read_status(spark, f"{out}/status").where(F.col("as_of") == F.lit(str(folder.as_of)).cast("date"))
    return status.where("reason IS NOT NULL").select("version", "symbol", "reason")
