"""A full strategy run writes forecasts, skip reasons and a payload, and reruns in place."""

import json
import os
import tempfile

from tickwise.plans import strategies
from tickwise.plans.datasets import Folder


def test_pullback_run_publishes_and_replaces(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="strategy-", dir="/tmp")
    folder = Folder(spark, root)
    first = strategies.run_strategy(folder, "v3", out, epochs=2)
    n = first.count()
    assert n > 0
    strategies.run_strategy(Folder(spark, root), "v3", out, epochs=2)
    table = spark.read.parquet(os.path.join(out, "forecasts"))
    assert table.count() == n
    status = spark.read.parquet(os.path.join(out, "status"))
    assert status.where("status = 'ok'").count() == n
    docs = spark.read.json(os.path.join(out, "payloads")).collect()
    assert len(docs) == 1 and len(json.loads(docs[0].payload)) >= 1


def test_scores_of_ready_members(spark):
    # made-up predictions for the symbols with bars; one ensemble is incomplete
    folder = Folder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    closes = {r.symbol: r.close for r in folder.lookback("v1").where("close IS NOT NULL")
              .groupBy("symbol").agg({"date": "max"}).withColumnRenamed("max(date)", "date")
              .join(folder.lookback("v1"), ["symbol", "date"]).collect()}
    whole, part = sorted(closes)[:2]
    rows = [(whole, m, 0.01 * m, None) for m in range(5)] + [(part, m, 0.01, None) for m in range(4)] \
        + [(part, 4, None, "training_failed")]
    members = spark.createDataFrame(rows, "symbol string, member int, prediction double, error string")
    got = strategies.forecast_return_ensemble(folder, members=members).collect()
    assert [r.symbol for r in got] == [whole]
    assert abs(got[0].expected_return - 0.02) < 1e-12  # percent
    assert abs(got[0].pred_price - closes[whole] * 1.0002) < 1e-6
