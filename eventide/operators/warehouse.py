"""The tables of a pipeline and the writes that keep them laid out.

A :class:`Warehouse` is the rows stored before, read where they are, plus a
folder holding what its runs append: ``users``, ``sessions``, ``events``
(Parquet partitioned by ``event_month``) and ``dead_letters``. Jobs only ever
append to that folder, so stored tables are never copied or changed, and the
staging and quarantine tables of a run sit next to it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.columns import month_of, month_start
from ..session import configure, path_exists
from ..sources.tables import read_dead_letter_table, read_events_table, read_table
from .references import flag_missing


def write_events(events: DataFrame, path: str, mode: str = "append", rebalance: bool = False) -> None:
    """Write events to a month-partitioned table, each row to the month of its
    event time, rows ordered by time inside every file so per-file min/max
    statistics on ``occurred_at`` let range filters skip files.

    Bulk writes keep the input's partitioning: each task writes its rows of
    each month, with no extra shuffle. ``rebalance`` suits small appends
    scattered over many tasks: rows are regrouped by month first, and
    adaptive execution splits a month too large for one task and merges small
    ones, so an append adds a few files near the advisory size instead of
    one small file per task and month."""
    rows = events.select(*S.EVENT_COLUMNS)
    if rebalance:
        rows = rows.hint("rebalance", "event_month")
    (
        rows.sortWithinPartitions("event_month", "occurred_at")
        .write.mode(mode)
        .partitionBy("event_month")
        .parquet(path)
    )


@dataclass
class Warehouse:
    """The tables of a pipeline: rows stored before (read in place, never
    copied or changed) plus the rows this warehouse's runs append.

    ``base_dir`` is a folder of stored tables (``web_users``,
    ``web_sessions``, ``event_log``, ``broken_events``) or None. Each table
    reads as the union of its stored rows and the rows appended under
    ``root``; jobs only ever append under ``root``. With ``owns_events``, the
    events table under ``root`` already holds the stored events, as retention
    needs, and is read alone.
    """

    spark: SparkSession
    root: str
    base_dir: str | None = None
    owns_events: bool = False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _stored(self, name: str) -> DataFrame | None:
        return None if self.base_dir is None else read_table(self.spark, self.base_dir, name)

    def _own(self, name: str, schema, read) -> DataFrame:
        """Rows appended under ``root``; a table nothing was appended to yet
        reads as empty."""
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return read(self.path(name))

    def users(self) -> DataFrame:
        own = self._own("users", S.USERS, self.spark.read.schema(S.USERS).parquet)
        stored = self._stored("web_users")
        return own if stored is None else stored.unionByName(own)

    def sessions(self) -> DataFrame:
        own = self._own("sessions", S.SESSIONS, self.spark.read.schema(S.SESSIONS).parquet)
        stored = self._stored("web_sessions")
        return own if stored is None else stored.unionByName(own)

    def stored_events(self) -> DataFrame | None:
        """The events stored before, which no run changes; None if the table under ``root`` holds them."""
        stored = None if self.owns_events else self._stored("event_log")
        return None if stored is None else stored.select(*S.EVENT_COLUMNS)

    def appended_events(self) -> DataFrame:
        """The events table under ``root``."""
        return self._own("events", S.EVENTS, lambda p: read_events_table(self.spark, p))

    def events(self) -> DataFrame:
        own, stored = self.appended_events(), self.stored_events()
        return own if stored is None else stored.unionByName(own)

    def dead_letters(self) -> DataFrame:
        own = self._own("dead_letters", S.DEAD_LETTERS, lambda p: read_dead_letter_table(self.spark, p))
        stored = self._stored("broken_events")
        if stored is None:
            return own
        # Stored dead letters keep their serial ids, as text, with no feed position.
        return stored.select(
            F.col("id").cast("string").alias("id"),
            F.lit(None).cast("long").alias("feed_offset"),
            "raw_json",
            "error_message",
            "received_at",
        ).unionByName(own)

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def create_if_absent(self) -> "Warehouse":
        """Create the four tables, empty, where they do not exist yet."""
        empty = {
            "users": (S.USERS, "users"),
            "sessions": (S.SESSIONS, "sessions"),
            "dead_letters": (S.DEAD_LETTERS, "dead_letters/run=none"),
        }
        for name, (schema, folder) in empty.items():
            if not self.exists(name):
                self.spark.createDataFrame([], schema).write.parquet(self.path(folder))
        if not self.exists("events"):
            write_events(self.spark.createDataFrame([], S.EVENTS), self.path("events"), "overwrite")
        return self

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, root: str, owns_events: bool = False) -> "Warehouse":
        """A warehouse whose existing rows are the stored tables of
        ``tables_dir``, read where they are; new rows go under ``root``,
        whose tables come into being with their first append."""
        configure(spark)
        return cls(spark, root, tables_dir, owns_events)


def months_in(df: DataFrame, column: str = "event_month") -> list[date]:
    """The distinct months of a DataFrame. One value per calendar month, so
    the list is bounded by the time span of the data, not its size."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


class KeyConflict(Exception):
    """Rows sharing an event key differ in some column."""


def append_events(
    spark: SparkSession,
    batch: DataFrame,
    events_path: str,
    sessions: DataFrame,
    users: DataFrame,
    staging_path: str,
) -> DataFrame:
    """Append typed events, checking keys and references first.

    Rows of unknown sessions or users are left out (orphans). Copies of one
    row are written once (repeats); rows that share ``(event_id,
    occurred_at)`` but differ elsewhere, also from a stored row, abort the
    append before anything is written. Returns one row: appended, repeats,
    orphans.

    Keys and digests of the rows decide all of this. Payloads are only
    regrouped for keys that the batch holds several times.
    """
    configure(spark)
    rows = batch.select(*S.EVENT_COLUMNS).withColumn("event_month", month_start(F.col("occurred_at")))
    flagged = flag_missing(flag_missing(rows, sessions, "session_id", "_no_session"), users, "user_id", "_no_user")
    # Written once, so that the checks, the write and the counts see the same rows.
    flagged.withColumn("orphan", F.col("_no_session") | F.col("_no_user")).drop("_no_session", "_no_user").write.mode(
        "overwrite"
    ).parquet(staging_path)
    staged = spark.read.parquet(staging_path)

    key = ["event_month", "event_id", "occurred_at"]
    fresh = staged.where(~F.col("orphan")).drop("orphan")
    versions = _versions(fresh)
    known = None
    if path_exists(spark, events_path):
        known = read_events_table(spark, events_path).where(F.col("event_month").isin(*months_in(fresh)))
        versions = versions.unionByName(_versions(known.join(fresh.select(*key), key, "left_semi")))
    keys = versions.groupBy(*key).agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("copies").alias("copies"))
    if not keys.where("low <> high").isEmpty():
        raise KeyConflict("rows sharing (event_id, occurred_at) differ; nothing was written")

    repeated = spark.read.schema("event_month date, event_id string, occurred_at timestamp").parquet(
        _written(keys.where("copies > 1").select(*key), f"{staging_path}-repeated-keys")
    )
    once = fresh.join(repeated, key, "left_anti")
    several = fresh.join(repeated, key, "left_semi").dropDuplicates(key)
    if known is not None:
        several = several.join(known.select(*key), key, "left_anti")
    before = 0 if known is None else read_events_table(spark, events_path).count()
    write_events(once.unionByName(several), events_path)
    appended = read_events_table(spark, events_path).count() - before
    orphans = staged.where("orphan").count()
    return spark.createDataFrame(
        [(appended, staged.count() - orphans - appended, orphans)], "appended long, repeats long, orphans long"
    )


def _versions(rows: DataFrame) -> DataFrame:
    """Per event key, the number of rows and the smallest and largest digest of a whole row; equal rows give equal ones."""
    digest = F.md5(F.to_json(F.struct(*S.EVENT_COLUMNS)))
    return rows.groupBy("event_month", "event_id", "occurred_at").agg(
        F.min(digest).alias("low"), F.max(digest).alias("high"), F.count(F.lit(1)).alias("copies")
    )


def _written(rows: DataFrame, path: str) -> str:
    rows.write.mode("overwrite").parquet(path)
    return path


#: A laid-out table has at least this many files, so that filters have something to skip.
MIN_LAYOUT_FILES = 32


def layout_events(events: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Rewrite events for lookups by time range, type and user, changing no
    value: rows go to the partition of their stored ``event_month``.

    Files are cut by month, then type, then user (``event_id`` breaks ties, so
    even one busy user can be split), which lets their min/max statistics skip
    files for any of the three. Inside a file rows are in time order, so a time
    range skips row groups. Parquet Bloom filters help user lookups further.
    """
    # Named explicitly, as Spark would otherwise merge the parts of a small table.
    files = max(MIN_LAYOUT_FILES, -(-events.count() // rows_per_file))
    (
        events.select(*S.EVENT_COLUMNS)
        .repartitionByRange(files, "event_month", "event_type", "user_id", "event_id")
        .sortWithinPartitions("event_month", "occurred_at")
        .write.mode("errorifexists")
        .option("parquet.bloom.filter.enabled#user_id", "true")
        .partitionBy("event_month")
        .parquet(path)
    )


# How the catalog names the partition of rows without a month.
NO_MONTH = ("null", "__HIVE_DEFAULT_PARTITION__")


def drop_months_before(spark: SparkSession, table: str, cutoff: datetime) -> list[date]:
    """Retention for a catalog table partitioned by ``event_month``: drop every
    month lying wholly before ``cutoff``. The month holding the cutoff is kept
    whole, and so are rows without a month. Months that ingestion added to the
    table's folder are registered first, so they count too. Spark removes the
    data of dropped partitions of a managed table; rows are never deleted one
    by one. Returns the dropped months."""
    keep_from = month_of(cutoff)
    spark.catalog.recoverPartitions(table)
    values = [row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    months = [date.fromisoformat(v) for v in values if v not in NO_MONTH]
    dropped = sorted(m for m in months if m < keep_from)
    if dropped:
        specs = ", ".join(f"PARTITION (event_month = DATE'{m.isoformat()}')" for m in dropped)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    return dropped


APPEND_EVENTS_SQL = """
WITH flagged AS (
  SELECT e.*,
         NOT EXISTS (SELECT 1 FROM web_sessions s WHERE s.session_id = e.session_id)
         OR NOT EXISTS (SELECT 1 FROM web_users u WHERE u.user_id = e.user_id) AS orphan
  FROM event_log e
)
SELECT CAST((SELECT count(*) FROM (SELECT DISTINCT event_id, session_id, user_id, event_type, occurred_at,
                                          properties, event_month FROM flagged WHERE NOT orphan)) AS BIGINT) AS appended,
       CAST(count(*) FILTER (WHERE NOT orphan)
            - (SELECT count(*) FROM (SELECT DISTINCT event_id, session_id, user_id, event_type, occurred_at,
                                            properties, event_month FROM flagged WHERE NOT orphan)) AS BIGINT) AS repeats,
       CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphans
FROM flagged
"""

LAYOUT_EVENT_TABLE_SQL = """
SELECT event_id, session_id, user_id, event_type, occurred_at, properties, event_month
FROM event_log
"""
