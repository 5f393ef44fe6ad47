"""Reports kept up to date while events arrive as a stream.

Each report adds up all rows read so far, without a watermark (late rows still
update their group). Its result is published after every micro-batch under ``batch_id=N`` in a result folder. Writing a whole batch's
result under its own id makes a replayed batch overwrite, not duplicate, its
output; the current result is the one of the largest batch id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import hour_start, pct_half_up
from ..plans import reports as R
from ..session import configure, hadoop_fs


@dataclass
class Published:
    """A result folder written one micro-batch at a time."""

    spark: SparkSession
    path: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def batch_ids(self) -> list[int]:
        """Ids of the published batches, from the folder names alone."""
        fs, root = hadoop_fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch_id="):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    def latest(self) -> DataFrame:
        """The result of the last published batch; only its folder is read."""
        ids = self.batch_ids()
        if not ids:
            raise ValueError(f"nothing published under {self.path}")
        return self.spark.read.parquet(f"{self.path}/batch_id={ids[-1]}")

    def remove(self, batch_id: int) -> None:
        """Delete one published batch; callers only pass batches they wrote
        themselves."""
        fs, path = hadoop_fs(self.spark, f"{self.path}/batch_id={batch_id}")
        fs.delete(path, True)

    def history(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


def _run(query_writer, checkpoint: str, available_now: bool) -> None:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    writer.start().awaitTermination()


def stream_events_by_type(spark: SparkSession, events: DataFrame, state_dir: str, available_now: bool = True) -> Published:
    """Per-type totals and shares of every row read so far.

    The running totals are the streaming state (one row per type); each
    micro-batch receives all of them (complete mode) and publishes the
    shares, computed over those few rows.
    """
    configure(spark)
    out = Published(spark, f"{state_dir}/result")
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("total"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        grand = F.sum("total").over(Window.partitionBy())
        out.write(batch.select("event_type", "total", pct_half_up(F.col("total"), grand).alias("pct")), batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{state_dir}/checkpoint", available_now)
    return out


def latest_events_by_type(result: Published) -> DataFrame:
    return result.latest().select("event_type", "total", "pct").orderBy(F.desc("total"), "event_type")


def stream_hourly_counts(spark: SparkSession, events: DataFrame, state_dir: str, available_now: bool = True) -> Published:
    """Running counts per (UTC hour, type).

    Update mode emits only the groups a micro-batch changed, with their new
    totals. Each batch publishes those changes and a merged snapshot: the
    previous batch's snapshot with the changed groups replaced. A snapshot
    holds one row per hour and type, so its size follows the time span, not
    the data. A replayed batch rebuilds its snapshot from the one before it,
    so that one is kept; older snapshots and change sets written by the same
    query are removed as it goes.
    """
    configure(spark)
    changes = Published(spark, f"{state_dir}/changes")
    snapshots = Published(spark, f"{state_dir}/result")
    counts = events.groupBy(hour_start(F.col("occurred_at")).alias("hour"), "event_type").agg(
        F.count(F.lit(1)).alias("total")
    )

    written: list[int] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        changes.write(batch, batch_id)
        changed = spark.read.parquet(f"{changes.path}/batch_id={batch_id}")
        earlier = [i for i in snapshots.batch_ids() if i < batch_id]
        merged = changed
        if earlier:
            previous = spark.read.parquet(f"{snapshots.path}/batch_id={earlier[-1]}")
            merged = previous.join(changed.select("hour", "event_type"), ["hour", "event_type"], "left_anti").unionByName(changed)
        snapshots.write(merged, batch_id)
        # Keep the previous snapshot, which a replay of this batch starts
        # from; drop older snapshots and change sets this query wrote itself.
        for old in [i for i in written if i < batch_id - 1]:
            snapshots.remove(old)
            changes.remove(old)
            written.remove(old)
        written.append(batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(publish), f"{state_dir}/checkpoint", available_now)
    return snapshots


def current_hourly_counts(result: Published) -> DataFrame:
    return result.latest().select("hour", "event_type", "total").orderBy("hour", "event_type")


#: Parts in which the totals per user are stored; a batch rewrites those that hold users of its events.
USER_PARTS = 64
PART = "part int"
TOTALS = "user_id string, country string, platform string, total_events long, error_count long"
STANDINGS = f"{PART}, batch long, {TOTALS}, error_rate_pct double"


@dataclass
class UserTotals:
    """Events and errors per user, kept up to date one micro-batch at a time.

    Users are dealt over :data:`USER_PARTS` parts. A batch writes new totals for
    the parts that it touches under its own id. Its standings, the ``k`` first
    users of every part with the batch that wrote the part, carry the others
    over, so the first ``k`` of all users are found without reading their totals.
    A replayed batch starts from the standings before it and writes the same again;
    what only earlier batches needed is removed, if this object wrote it.
    """

    spark: SparkSession
    path: str
    k: int

    def __post_init__(self) -> None:
        self.standings = Published(self.spark, f"{self.path}/standings")
        self.own: set[int] = set()
        self.replaced: dict[int, list[str]] = {}  # folders that a batch was the last to need

    def _clean(self, batch_id: int) -> None:
        for done in [i for i in self.replaced if i < batch_id]:
            for folder in self.replaced.pop(done):
                fs, path = hadoop_fs(self.spark, folder)
                fs.delete(path, True)

    def add(self, rates: DataFrame, batch_id: int) -> DataFrame:
        """Add the counts of one batch, a row per user, and return the standings after it."""
        self._clean(batch_id)
        counts = rates.drop("error_rate_pct").withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(USER_PARTS)).cast("int"))
        added_path = f"{self.path}/added/batch_id={batch_id}"
        counts.write.mode("overwrite").parquet(added_path)
        added = self.spark.read.schema(f"{TOTALS}, {PART}").parquet(added_path)
        touched = [row.part for row in added.select("part").distinct().collect()]  # a part's number each
        earlier = [i for i in self.standings.batch_ids() if i < batch_id][-1:]
        before = self.spark.createDataFrame([], STANDINGS)
        if earlier:
            before = self.spark.read.schema(STANDINGS).parquet(f"{self.standings.path}/batch_id={earlier[0]}")
        known = before.where(F.col("part").isin(touched)).select("part", "batch").distinct().collect()

        root = f"{self.path}/totals"
        folders = {f"{root}/batch_id={row.batch}/part={row.part}": row.batch for row in known}
        rows = added
        if folders:
            stored = self.spark.read.schema(f"{TOTALS}, {PART}").option("basePath", root).parquet(*folders)
            rows = added.unionByName(stored.select(added.columns))
        summed = rows.groupBy("part", "user_id").agg(
            *[F.first(c).alias(c) for c in ("country", "platform")],
            *[F.sum(c).alias(c) for c in ("total_events", "error_count")],
        )
        new_path = f"{root}/batch_id={batch_id}"
        summed.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(new_path)

        new = self.spark.read.schema(f"{TOTALS}, {PART}").parquet(new_path)
        rated = new.withColumn("error_rate_pct", pct_half_up(F.col("error_count"), F.col("total_events")))
        order = Window.partitionBy("part").orderBy(F.desc("error_rate_pct"), F.desc("total_events"), "user_id")
        first = rated.withColumn("place", F.row_number().over(order)).where(F.col("place") <= self.k).drop("place")
        kept = before.where(~F.col("part").isin(touched))
        self.standings.write(kept.unionByName(first.withColumn("batch", F.lit(batch_id).cast("long"))), batch_id)
        self.own.add(batch_id)
        needed = [f for f, batch in folders.items() if batch in self.own]
        needed += [f"{self.standings.path}/batch_id={i}" for i in earlier if i in self.own]
        self.replaced[batch_id] = [*needed, added_path]
        return self.spark.read.schema(STANDINGS).parquet(f"{self.standings.path}/batch_id={batch_id}")


def stream_error_rate_top_users(
    spark: SparkSession,
    events: DataFrame,
    users: DataFrame,
    sessions: DataFrame,
    state_dir: str,
    k: int = 10,
    available_now: bool = True,
) -> Published:
    """The k users with the highest error share over every row read so far.

    Each micro-batch is counted per session and user as the batch report does,
    and added to stored totals, of which only the parts with users of the batch
    are read and rewritten. Users and sessions are taken as they are when their
    events arrive.
    """
    configure(spark)
    out = Published(spark, f"{state_dir}/result")
    totals = UserTotals(spark, f"{state_dir}/users", k)

    def publish(batch: DataFrame, batch_id: int) -> None:
        standings = totals.add(R.user_error_rates(users, sessions, batch), batch_id)
        out.write(R.rank_by_error_rate(standings.drop("part", "batch"), k), batch_id)

    _run(events.writeStream.foreachBatch(publish), f"{state_dir}/checkpoint", available_now)
    return out


def latest_top_users(result: Published) -> DataFrame:
    return result.latest().orderBy(F.desc("error_rate_pct"), F.desc("total_events"), F.asc("user_id"))


# Once the whole table has been read, each streamed report equals its batch
# report over the table.
STREAM_EVENTS_BY_TYPE_SQL = R.EVENTS_BY_TYPE_SQL
STREAM_HOURLY_COUNTS_SQL = R.EVENTS_HOURLY_ALL_SQL
STREAM_ERROR_RATE_TOP_USERS_SQL = R.ERROR_RATE_TOP_USERS_SQL
