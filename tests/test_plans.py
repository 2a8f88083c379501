"""Plan shape: partitioned windows, no Python in feature stages, one exchange per series key."""

import contextlib
import io
import re

import pytest

from tickwise.plans import coverage, datasets, series


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


FEATURE_JOBS = [series.macd_job, series.rsi_recursive_job, series.bollinger_20_job,
                datasets.features_return_ensemble_job, datasets.features_direction_job,
                datasets.features_pullback_job, datasets.training_sequences_job,
                coverage.universe_bar_coverage_job]


@pytest.mark.parametrize("job", FEATURE_JOBS, ids=lambda j: j.__name__)
def test_windows_are_partitioned_and_stay_in_the_jvm(spark, data_root, job):
    text = plan_text(job(spark, data_root))
    assert "SinglePartition" not in text
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in text


@pytest.mark.parametrize("job", [series.macd_job, series.on_balance_volume_job, series.distance_from_high_job],
                         ids=lambda j: j.__name__)
def test_indicator_jobs_shuffle_once_per_key(spark, data_root, job):
    text = plan_text(job(spark, data_root))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert len(exchanges) == 2, exchanges          # clean-bar dedupe, then the series key
    assert "FileScan parquet" in text and "landed_at" not in text.split("FileScan parquet")[1].split("]")[0]


def test_lookback_pushes_vendor_and_time_to_the_scan(spark, data_root):
    from tickwise.sources.bars import bars_lookback_job
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        bars_lookback_job(spark, data_root).explain("formatted")
    pushed = [line for line in out.getvalue().splitlines() if "PushedFilters" in line][0]
    assert "EqualTo(vendor,global)" in pushed and "GreaterThanOrEqual(bar_ts" in pushed
