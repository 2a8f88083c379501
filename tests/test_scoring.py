"""Scoring rules and payload formatting on hand-made member rows."""

import json

from tickwise.functions.columns import format_confidence, format_price, format_return


def test_price_and_score_text(spark):
    df = spark.createDataFrame([(71234.99, True, 2.675, 92.45), (2.675, False, -0.125, 62.25)],
                               "p double, kr boolean, r double, c double")
    got = df.select(format_price("p", "kr").alias("p"), format_return("r").alias("r"),
                    format_confidence("c").alias("c")).collect()
    assert [tuple(x) for x in got] == [("71,234", "2.67%", "92.5점"), ("$2.67", "-0.12%", "62.2점")]
