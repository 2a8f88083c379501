"""Reading tables and cutting lineage, shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import fresh_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    What follows starts from these files, so a lost executor costs one task and not
    the work behind it.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
