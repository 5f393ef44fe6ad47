"""Ingestion of raw payloads into the events and dead-letter tables.

Every raw row ends in exactly one of three places:

* **accepted**: valid, its session and user exist, and its key
  ``(event_id, occurred_at)`` is new: it is appended to the events table;
* **rejected**: invalid (``error_fields`` non-empty) or an orphan (unknown
  session or user): it is appended, verbatim, to the dead-letter table;
* **skipped**: valid and known, but its key is already stored or held by an
  earlier row (smaller feed position) of the same input.

Nothing stops on a bad row. The classification is staged (written) once and
both sinks and the counts read the staged rows, so they agree with each other
and the lineage of the joins is cut before the writes. Ids generated for
events without ``event_id`` and for dead letters are digests of the raw row,
so a rerun or a replayed micro-batch produces the same ids.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.columns import digest_uuid, month_start
from ..session import configure
from .references import flag_missing
from .validate import validated
from .warehouse import Warehouse, months_in, write_events

STATUSES = ("accepted", "invalid", "orphaned", "skipped")

EVENT_KEY = ["event_month", "event_id", "occurred_at"]

CLASSIFIED_COLUMNS = [
    "feed_offset", "received_at", "raw_json", "status", "event_id", "session_id", "user_id",
    "event_type", "occurred_at", "properties", "event_month", "error_message", "dead_letter_id", "fields",
]


def classify(
    validated_rows: DataFrame,
    events: DataFrame,
    users: DataFrame,
    sessions: DataFrame,
    key: str = "feed_offset",
    id_label: str = "event",
    months: list | None = None,
    more_keys: DataFrame | None = None,
) -> DataFrame:
    """Give each validated row a status, its final event columns and, when it
    is rejected, a dead-letter id, a message and the ``fields`` at fault.

    ``events`` is the stored events table; only the months in ``months`` are
    read from it (all when None). ``more_keys``, made by :func:`laid_out_keys`,
    holds the keys of stored events that are not in ``events``.
    ``validated_rows`` should be staged, as it is read several times. ``key``
    names its unique column.
    """
    has_id = F.coalesce(F.col("event_id"), digest_uuid(F.lit(id_label), F.col(key), F.col("raw_json")))
    rows = validated_rows.withColumns(
        {
            "event_id": F.when(F.col("valid"), has_id).otherwise(F.col("event_id")),
            "event_month": F.when(F.col("valid"), month_start(F.col("occurred_at"))),
        }
    )
    stored_keys = [events.select(*EVENT_KEY)] + ([] if more_keys is None else [more_keys])
    if months is not None:
        stored_keys = [keys.where(F.col("event_month").isin(*months)) for keys in stored_keys]
    kept_out = _kept_out(rows.where("valid"), stored_keys, users, sessions, key)
    invalid = F.concat(F.lit("invalid: "), F.array_join("error_fields", ", "))
    orphaned = F.concat(F.lit("orphan: "), F.array_join(F.transform("missing", lambda m: F.concat(F.lit("missing:"), m)), ", "))
    status = F.when(~F.col("valid"), "invalid").when(F.size("missing") > 0, "orphaned").when(F.col("missing").isNotNull(), "skipped")
    rejected_id = digest_uuid(F.lit("dead-letter"), F.col(key), F.col("received_at"), F.col("raw_json"))
    return (
        rows.join(kept_out, key, "left")
        .withColumn("status", status.otherwise("accepted"))
        .withColumn("error_message", F.when(F.col("status") == "invalid", invalid).when(F.col("status") == "orphaned", orphaned))
        .withColumn("fields", F.when(F.col("status") == "invalid", F.col("error_fields")).when(F.col("status") == "orphaned", F.col("missing")))
        .withColumn("dead_letter_id", F.when(F.col("status").isin("invalid", "orphaned"), rejected_id))
        .select(*[key if c == "feed_offset" else c for c in CLASSIFIED_COLUMNS])
    )


def laid_out_keys(events: DataFrame) -> DataFrame:
    """The keys of stored events, dealt out and sorted as a join on them needs.

    Kept on the executors' disks from first use until ``unpersist``, so that
    many batches can be compared with a large table while only the keys of the
    batch move.
    """
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = events.select(*EVENT_KEY).repartition(parts, *EVENT_KEY)
    return keys.sortWithinPartitions(*EVENT_KEY).persist(StorageLevel.DISK_ONLY)


def _kept_out(valid: DataFrame, stored_keys: list[DataFrame], users: DataFrame, sessions: DataFrame, key: str) -> DataFrame:
    """The valid rows that don't become events: ``key`` and ``missing``, the
    references that don't exist, or none of them where the event key is taken.

    Works on identifiers and times alone. Most rows pass, so what is joined
    back to the payloads is small.
    """
    ids = valid.select(key, *EVENT_KEY, "session_id", "user_id")
    ids = flag_missing(flag_missing(ids, sessions, "session_id", "no_session"), users, "user_id", "no_user")
    missing = F.array_compact(F.array(F.when(F.col("no_session"), "session_id"), F.when(F.col("no_user"), "user_id")))
    ids = ids.select(key, *EVENT_KEY, missing.alias("missing"))
    known = ids.where(F.size("missing") == 0)
    # The earliest row of each key wins unless the key is stored. Taking the
    # minimum per key folds a hot key inside each task; the winners then meet
    # the rows on their position, which spreads evenly.
    winners = known.groupBy(*EVENT_KEY).agg(F.min(key).alias(key))
    for keys in stored_keys:
        winners = winners.join(keys, EVENT_KEY, "left_anti")
    beaten = known.join(winners, key, "left_anti")
    return ids.where(F.size("missing") > 0).unionByName(beaten).select(key, "missing")


@dataclass
class IngestRun:
    """The staged classification of one run and views over it."""

    spark: SparkSession
    staged_path: str
    key: str = "feed_offset"

    def classified(self) -> DataFrame:
        return self.spark.read.parquet(self.staged_path)

    def accepted(self) -> DataFrame:
        return self.classified().where(F.col("status") == "accepted").select(self.key, *S.EVENT_COLUMNS)

    def dead_letters(self) -> DataFrame:
        return self.classified().where(F.col("status").isin("invalid", "orphaned")).select(
            F.col("dead_letter_id").alias("id"),
            F.col(self.key).alias("feed_offset") if self.key == "feed_offset" else F.lit(None).cast("long").alias("feed_offset"),
            "raw_json",
            "error_message",
            "received_at",
        )

    def counts(self) -> DataFrame:
        """One row: input_rows, accepted, rejected, invalid, orphaned, skipped."""
        c = self.classified()
        n = {s: F.count(F.when(F.col("status") == s, F.lit(1))) for s in STATUSES}
        return c.agg(
            F.count(F.lit(1)).alias("input_rows"),
            n["accepted"].alias("accepted"),
            (n["invalid"] + n["orphaned"]).alias("rejected"),
            n["invalid"].alias("invalid"),
            n["orphaned"].alias("orphaned"),
            n["skipped"].alias("skipped"),
        )


def stage_validated(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Validate the raw rows and write the result, so the JSON is parsed once
    however many branches read it."""
    validated(raw).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_raw(spark: SparkSession, raw: DataFrame, warehouse: Warehouse, run_dir: str) -> IngestRun:
    """Validate ``raw`` (feed_offset, received_at, raw_json), append accepted
    events and dead letters to the warehouse, and return the staged run."""
    configure(spark)
    v = stage_validated(spark, raw, f"{run_dir}/validated")
    months = months_in(v.where("valid").select(month_start(F.col("occurred_at")).alias("m")), "m")
    classified = classify(v, warehouse.events(), warehouse.users(), warehouse.sessions(), months=months)
    staged = f"{run_dir}/classified"
    classified.write.mode("overwrite").parquet(staged)
    run = IngestRun(spark, staged)
    write_events(run.accepted(), warehouse.path("events"), rebalance=True)
    write_dead_letters(run.dead_letters(), warehouse.path("dead_letters"), uuid.uuid4().hex)
    return run


def write_dead_letters(dead: DataFrame, path: str, run: str) -> None:
    """Store the dead letters of one run in a part of the table of their own.
    Writing them again replaces that part, so a replay adds no second copy and
    nobody has to read earlier dead letters."""
    dead.write.mode("overwrite").parquet(f"{path}/run={run}")
