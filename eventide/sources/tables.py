"""Readers for the event tables, always with a declared schema.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``; a dataset may be a single file or a folder of files,
partitioned or not. Nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import schema as S
from ..session import configure, hadoop_fs


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())

# Stored and incoming tables of a folder, with their schemas.
TABLES: dict[str, StructType] = {
    "web_users": S.USERS,
    "web_sessions": S.SESSIONS,
    "event_log": S.EVENTS,
    "broken_events": S.STORED_DEAD_LETTERS,
    "user_batch": S.USER_BATCH,
    "session_batch": S.SESSION_BATCH,
    "raw_events": S.RAW_EVENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of its files, with the declared schema.

    A dataset that is a folder streams its files as they appear; a dataset
    that is one file streams from the folder of tables, filtered to it.
    """
    configure(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def read_events_table(spark: SparkSession, path: str) -> DataFrame:
    """An events table written by this library: Parquet partitioned by event_month."""
    configure(spark)
    return spark.read.schema(S.EVENTS).option("basePath", path).parquet(path)


def read_dead_letter_table(spark: SparkSession, path: str) -> DataFrame:
    """A dead-letter table written by this library, in one part per run."""
    configure(spark)
    return spark.read.schema(S.DEAD_LETTERS).parquet(path).select(*S.DEAD_LETTERS.names)


class Tables:
    """The tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure(spark)
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
