"""The stored daily summary behind a dashboard: events, users and sessions per
UTC day and event type, kept as a table partitioned by day so a refresh
replaces only the days that received events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure
from .warehouse import months_in

SUMMARY_SCHEMA = "event_type string, events long, users long, sessions long, added long, day date"
SUMMARY_COLUMNS = ["day", "event_type", "events", "users", "sessions", "added"]


def _day() -> Column:
    return F.to_date("occurred_at").alias("day")


def daily_summary(events: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct sessions per day and event type.

    Events are first counted per user and session, so the exact distinct
    counts work on one row for each, however many events a busy session has.
    """
    per_session = events.groupBy(_day(), "event_type", "user_id", "session_id").agg(F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("day", "event_type").agg(
        F.sum("n").alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("session_id").alias("sessions"),
    )


def _write_days(summary: DataFrame, path: str) -> None:
    """Write whole days: those in ``summary`` replace the stored ones, other
    stored days stay as they are."""
    (
        summary.select(*SUMMARY_COLUMNS)
        .repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def write_summary(events: DataFrame, path: str) -> None:
    """Store the summary of all events."""
    _write_days(daily_summary(events).withColumn("added", F.lit(0).cast("long")), path)


def events_of_days(events: DataFrame, appended: DataFrame) -> DataFrame:
    """The ``events`` of all days on which ``appended`` has rows. The months of
    those days let a month-partitioned table skip the rest."""
    in_months = F.col("event_month").isin(*months_in(appended))
    return events.where(in_months).join(appended.select(_day()).distinct(), F.to_date("occurred_at") == F.col("day"), "left_semi")


def refresh_summary(spark: SparkSession, path: str, events: DataFrame, appended: DataFrame) -> DataFrame:
    """Bring the stored summary up to date after ``appended`` rows joined
    ``events``, and return all of it; ``added`` counts the appended rows."""
    configure(spark)
    added = appended.groupBy(_day(), "event_type").agg(F.count(F.lit(1)).alias("added"))
    rebuilt = daily_summary(events_of_days(events, appended)).join(added, ["day", "event_type"], "left")
    _write_days(rebuilt.withColumn("added", F.coalesce("added", F.lit(0))), path)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(*SUMMARY_COLUMNS).orderBy("day", "event_type")
