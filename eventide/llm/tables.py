"""Reading tables and storing intermediate results of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import new_run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and
    every later reader sees the same rows.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
