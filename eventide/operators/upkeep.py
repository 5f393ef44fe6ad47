"""Upkeep of stored tables: merge small files, erase users, clear settled dead letters.

Spark replaces whole parts of a table, such as a month, and leaves the others
untouched. The rows that replace a part are written to a folder of their own
first, so a job that was stopped midway can finish when it runs again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..session import hadoop_fs, path_exists
from ..sources.tables import read_events_table
from .ingest import IngestRun
from .warehouse import months_in

MONTH_ROWS = [c for c in S.EVENT_COLUMNS if c != "event_month"]
TARGET_FILE_BYTES = 128 * 1024 * 1024
MERGES = "event_month date, attempt int, files long, bytes long"


def month_path(events_path: str, month: date) -> str:
    return f"{events_path}/event_month={month.isoformat()}"


def month_files(spark: SparkSession, events_path: str, month: date) -> tuple[int, int]:
    """The number of data files that hold a month, and their size in bytes."""
    fs, folder = hadoop_fs(spark, month_path(events_path, month))
    _, files = hadoop_fs(spark, f"{month_path(events_path, month)}/*.parquet")
    return len(fs.globStatus(files)), fs.getContentSummary(folder).getLength()


def _replace(spark: SparkSession, path: str, staged: str, files: int) -> None:
    """Put the rows of ``staged`` in place of those in ``path``."""
    spark.read.parquet(staged).coalesce(files).write.mode("overwrite").parquet(path)


def compact_months(spark: SparkSession, events_path: str, state_dir: str, target: int = TARGET_FILE_BYTES) -> None:
    """Merge the small files of each month of an events table, changing no row.

    A month is merged into as few files as ``target`` bytes each allow, in time
    order; months that already have so few, or that nothing was appended to
    since they were merged, are left alone. ``state_dir`` keeps the merged rows
    and a record of finished merges. If a run was stopped, the next one first
    finishes the month that was being replaced; nothing may be appended to the
    table in between.
    """
    done_path = f"{state_dir}/finished"
    done = spark.read.schema(MERGES).parquet(done_path).collect() if path_exists(spark, done_path) else []  # some per month
    for month in months_in(read_events_table(spark, events_path)):
        finished = [r for r in done if r.event_month == month]
        _compact(spark, events_path, month, f"{state_dir}/{month}-{len(finished)}", finished, done_path, target)
    for month in _stopped(spark, events_path, state_dir, done):
        attempt = sum(r.event_month == month for r in done)
        _compact(spark, events_path, month, f"{state_dir}/{month}-{attempt}", [], done_path, target)


def _stopped(spark: SparkSession, events_path: str, state_dir: str, done: list) -> list[date]:
    """Months whose merged rows were written but whose files are gone, as a run was stopped between the two."""
    fs, pattern = hadoop_fs(spark, f"{state_dir}/*-*-*-*/_SUCCESS")
    merged = [f.getPath().getParent().getName().rsplit("-", 1) for f in fs.globStatus(pattern) or []]
    held = set(months_in(read_events_table(spark, events_path)))
    ready = {(date.fromisoformat(month), int(attempt)) for month, attempt in merged}
    return sorted(m for m, attempt in ready if m not in held and attempt >= sum(r.event_month == m for r in done))


def _compact(spark, events_path: str, month: date, staged: str, finished: list, done_path: str, target: int) -> None:
    path = month_path(events_path, month)
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        files, size = month_files(spark, events_path, month)
        wanted = max(1, -(-size // target))
        if files <= wanted or any((r.files, r.bytes) == (files, size) for r in finished):
            return
        rows = spark.read.schema(S.EVENTS).parquet(path).select(*MONTH_ROWS)
        ordered = rows.repartitionByRange(wanted, "occurred_at", "event_id").sortWithinPartitions("occurred_at")
        ordered.write.mode("overwrite").parquet(staged)
    merged = len(spark.read.parquet(staged).inputFiles())
    _replace(spark, path, staged, merged)
    record = (month, int(staged.rsplit("-", 1)[1]), *month_files(spark, events_path, month))
    spark.createDataFrame([record], MERGES).write.mode("append").parquet(done_path)


def file_counts(spark: SparkSession, events_path: str) -> DataFrame:
    """``event_month, files``: the number of data files of each month."""
    months = months_in(read_events_table(spark, events_path))
    return spark.createDataFrame([(m, month_files(spark, events_path, m)[0]) for m in months], "event_month date, files long")


# --- deletion requests ---------------------------------------------------------

def _plain_id(text: Column) -> Column:
    return F.lower(F.replace(text, F.lit("-"), F.lit("")))


def erase_users(spark: SparkSession, root: str, requests: DataFrame, run_dir: str) -> DataFrame:
    """Remove all rows that hold or name the users of ``requests (user_id)``
    from the tables ``users``, ``sessions``, ``events`` and ``dead_letters``
    under ``root``, and return a receipt per user.

    An event goes if it has such a user or one of their sessions, a dead letter
    if its text names one of either, in any case and with or without hyphens.
    Tables and event months without such rows are not rewritten. ``run_dir``
    keeps what is removed by id only, and the rows that stay while they are put
    in place. A second run removes nothing.
    """

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{run_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run_dir}/{name}")

    tables = {name: spark.read.parquet(f"{root}/{name}") for name in ("users", "sessions", "dead_letters")}
    events = read_events_table(spark, f"{root}/events")
    erased = kept(requests.select("user_id").where("user_id IS NOT NULL").distinct(), "erased-users")
    owned = tables["sessions"].join(erased, "user_id").groupBy("user_id", "session_id").agg(F.count(F.lit(1)).alias("n"))
    owned = kept(owned, "erased-sessions")

    # Who an event concerns follows from its session and user alone, so those are counted first.
    counted = events.groupBy("event_month", "session_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    owner = owned.select("session_id", F.col("user_id").alias("owner")).distinct()
    own = erased.select("user_id", F.col("user_id").alias("self"))
    concerned = F.array_distinct(F.array_compact(F.array("owner", "self")))
    hit = kept(
        counted.join(owner, "session_id", "left").join(own, "user_id", "left").select("event_month", "n", F.explode(concerned).alias("user_id")),
        "erased-events",
    )
    names = erased.select("user_id", _plain_id(F.col("user_id")).alias("name")).union(
        owned.select("user_id", _plain_id(F.col("session_id")))
    )
    words = F.array_distinct(F.transform(F.regexp_extract_all("raw_json", F.lit("[A-Za-z0-9-]+"), F.lit(0)), _plain_id))
    named = tables["dead_letters"].select("id", F.explode(words).alias("name")).join(names, "name").select("id", "user_id").distinct()
    named = kept(named, "erased-dead-letters")
    receipt = kept(
        erased.join(owned.groupBy("user_id").agg(F.sum("n").alias("sessions")), "user_id", "left")
        .join(hit.groupBy("user_id").agg(F.sum("n").alias("events")), "user_id", "left")
        .join(named.groupBy("user_id").agg(F.count(F.lit(1)).alias("dead_letters")), "user_id", "left")
        .fillna(0),
        "receipt",
    )

    for month in months_in(hit):
        rows = events.where(F.col("event_month") == month).select(*MONTH_ROWS)
        staying = rows.join(owned.select("session_id").distinct(), "session_id", "left_anti").join(erased, "user_id", "left_anti")
        kept(staying.select(*MONTH_ROWS).sortWithinPartitions("occurred_at"), f"staying/{month}")
        _replace(spark, month_path(f"{root}/events", month), f"{run_dir}/staying/{month}", month_files(spark, f"{root}/events", month)[0])
    removed = {"dead_letters": (named, "id"), "sessions": (erased, "user_id"), "users": (erased, "user_id")}
    for name, (gone, key) in removed.items():
        table = tables[name]
        if not table.join(gone, key, "left_semi").isEmpty():
            kept(table.join(gone, key, "left_anti").select(*table.columns), f"staying/{name}")
            _replace(spark, f"{root}/{name}", f"{run_dir}/staying/{name}", len(table.inputFiles()))
    return receipt


# --- dead letters --------------------------------------------------------------

def clear_settled(dead_letters: DataFrame, replay: IngestRun, path: str) -> DataFrame:
    """Write to ``path`` the dead letters without those that ``replay``
    settled, and return the rest with what is wrong with each.

    A dead letter is settled if its event is stored, by the replay or from
    before. Their ids are recorded next to ``path``.
    """
    spark = dead_letters.sparkSession
    outcome = replay.classified().select("id", "status", "fields")
    outcome.where(F.col("status").isin("accepted", "skipped")).select("id").write.parquet(f"{path}-settled")
    open_ = outcome.where(F.col("status").isin("invalid", "orphaned"))
    reason = F.when(F.col("status") == "orphaned", "orphan").otherwise("invalid")
    rest = dead_letters.join(open_.select("id", reason.alias("reason"), "fields"), "id")
    rest.select(*dead_letters.columns, "reason", "fields").write.parquet(path)
    return spark.read.parquet(path).select("id", "raw_json", "received_at", "reason", "fields")
