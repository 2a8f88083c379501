"""What registered runs store: every listed symbol once, payloads of exactly the forecasts, reruns in place."""

import json
import os

import numpy as np
import pytest

from tickwise.operators import dataset as ds
from tickwise.operators import features as fx
from tickwise.plans import datasets, feed_reports, strategies
from tickwise.plans.datasets import Folder


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_failed_models_and_missing_prices_are_named(spark, root):
    folder = Folder(spark, root).reduced()
    ready = [r.symbol for r in strategies.symbol_status(folder, ("v1",)).where("status = 'ok'").orderBy("symbol").collect()]
    members = spark.createDataFrame([(ready[0], 0, None, "training_failed: made up")], "symbol string, member int, prediction double, error string")
    scored = spark.createDataFrame([(s, 1.0, 1.0, float("nan") if s == ready[1] else 1.0) for s in ready],
                                   "symbol string, pred_price double, expected_return double, confidence double")
    found = {r.symbol: r.reason for r in strategies.skip_reasons(folder, "v1", members, scored).collect()}
    assert [found[s] for s in ready] == ["model_failed"] * 2 + [None] * (len(ready) - 2)
    folder._bars = folder._reduced = folder.bars().selectExpr("vendor", "symbol", "date", "open", "high", "low",
                                                              f"if(symbol = '{ready[0]}' and date > '2026-10-01', null, close) as close", "volume")
    assert {r.symbol: r.reason for r in strategies.skip_reasons(folder, "v1", members, scored).collect()}[ready[0]] == "no_price"


def test_one_scan_of_the_feed_serves_all_windows(spark, root):
    plan = strategies.symbol_status(Folder(spark, root).reduced())._jdf.queryExecution().optimizedPlan().toString()
    assert "fetched_at" in plan and "landed_at" not in plan and "fetch_id" not in plan


def test_payloads_and_quarantine_are_written(spark, root, tmp_path):
    payloads = datasets.forecast_payload_job(spark, root, f"{tmp_path}/payloads").collect()
    assert payloads and all(json.loads(p.payload) for p in payloads)
    bad = feed_reports.bar_quarantine_job(spark, root, f"{tmp_path}/q").count()
    assert bad == spark.read.parquet(f"{tmp_path}/q/quarantine").count() and spark.read.parquet(f"{tmp_path}/q/bars").count() > 0


def test_holdout_windows_and_errors(spark, root):
    folder = Folder(spark, root).reduced()
    found = {r.symbol: r for r in strategies.holdout_accuracy(folder, epochs=1).collect()}
    feats = folder.return_features().toPandas().sort_values(["symbol", "date"])
    split = ds.chronological_split(folder.return_features(), 15).where("NOT is_train").toPandas()
    members = strategies.attention_members(folder, 1, held_out=True).toPandas()
    forecast = members.groupby(["symbol", "date"]).prediction.mean()
    assert found and set(members.date) <= set(split.date)
    for symbol, rows in feats.groupby("symbol"):
        tests = rows[rows.date.isin(split[split.symbol == symbol].date) & (rows.date < rows.date.max())]
        if len(rows) < 18 or not len(tests):
            assert symbol not in found
            continue
        guess, actual, row = np.array([forecast[symbol, d] for d in tests.date]), tests.target.to_numpy(), found[symbol]
        assert row.windows == len(tests)
        assert np.allclose([row.mae, row.zero_mae, row.hit_rate, row.up_rate],
                           [abs(guess - actual).mean(), abs(actual).mean(), ((guess > 0) == (actual > 0)).mean(), (actual > 0).mean()])


def test_return_ensemble_without_index_closes(spark, root):
    folder = Folder(spark, root, with_index=False).reduced()
    members = strategies.attention_members(folder, epochs=1).where("error IS NULL").select("symbol").distinct().count()
    assert members > 0 and not folder.has_index() and len(fx.RETURN_PRICE_FEATURES) == 5
