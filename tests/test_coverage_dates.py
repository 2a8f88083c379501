"""Window starts near month ends: the first run day after a bar date, against a search."""

import pytest
from pyspark.sql import functions as F

from tickwise.plans.coverage import WINDOWS, _first_run_day, _window_start


@pytest.mark.parametrize("kind", sorted(WINDOWS))
def test_first_run_day_is_the_least_day_whose_window_starts_after(spark, kind):
    xs = spark.sql("SELECT explode(sequence(DATE'2023-01-01', DATE'2024-12-31')) AS x")
    got = xs.select("x", F.expr(_first_run_day(kind, "x")).alias("d"))
    days = spark.sql("SELECT explode(sequence(DATE'2023-01-01', DATE'2028-03-01')) AS d")
    starts = days.select("d", F.expr(_window_start(kind, "d")).alias("lo"))
    # smallest d with lo(d) > x, by direct search (lo is non-decreasing in d)
    searched = xs.join(starts, F.col("lo") > F.col("x")).groupBy("x").agg(F.min("d").alias("d"))
    diff = got.alias("g").join(searched.alias("s"), "x").where(F.col("g.d") != F.col("s.d"))
    assert got.count() == searched.count() == 731
    assert diff.count() == 0
