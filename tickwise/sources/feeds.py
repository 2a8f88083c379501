"""Read the raw feed tables of a data folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table (``bar_feed``, ``index_feed``, ``bot_runs``, ``ticker_lists``, ``uploads``)."""
    return spark.read.schema(schemas.FEEDS[name]).parquet(table_path(root, name))


def bar_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "bar_feed")


def index_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "index_feed")


def bot_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "bot_runs")


def ticker_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "ticker_lists")


def uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "uploads")
