"""Inputs of the corpus jobs, and tables written between their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripple.session import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no recomputation of the steps before.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
