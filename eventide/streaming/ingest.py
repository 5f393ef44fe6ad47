"""Continuous ingestion of a raw payload stream.

The stream is any streaming DataFrame of ``(feed_offset, received_at,
raw_json)``. Each micro-batch goes through the batch ingestion steps inside
``foreachBatch``: validate, classify against the stored tables, stage the
classification, then append to the events and dead-letter tables.

Exactly-once results over an at-least-once sink:

* the classification of micro-batch N is staged under ``batch=N`` and
  reused when the batch is replayed after a failure, so a replay classifies
  its rows exactly as the first attempt did, even if that attempt had
  already appended some rows;
* a replay appends events only where their key is not stored yet; a first
  attempt need not look, so it reads the stored keys once;
* the dead letters of each micro-batch are a part of the table that a replay
  replaces.

No watermark is used: late and future-dated events are kept.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.columns import month_start
from ..operators.ingest import IngestRun, classify, laid_out_keys, stage_validated, write_dead_letters
from ..operators.warehouse import Warehouse, months_in, write_events
from ..session import configure, path_exists
from ..sources.feed import read_feed_ranges, rows_between

COUNTS = ("input_rows", "accepted", "rejected", "skipped")


@dataclass
class StreamIngest:
    """A streaming ingestion into ``warehouse``; ``state_dir`` holds the
    checkpoint and the staged micro-batches."""

    spark: SparkSession
    warehouse: Warehouse
    state_dir: str
    #: Rows of each micro-batch finished by this object, by what became of them.
    done: list[dict[str, int]] = field(default_factory=list)
    #: Keys of the events stored before, laid out for the micro-batches of bounded runs.
    stored_keys: DataFrame | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.state_dir}/checkpoint"

    @property
    def staged_root(self) -> str:
        return f"{self.state_dir}/classified"

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.staged_root}/batch={batch_id}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        configure(spark)
        staged = self._batch_path(batch_id)
        replayed = path_exists(spark, f"{staged}/_SUCCESS")
        if not replayed:
            v = stage_validated(spark, batch, f"{self.state_dir}/validated/batch={batch_id}")
            months = months_in(v.where("valid").select(month_start(F.col("occurred_at")).alias("m")), "m")
            wh, keys = self.warehouse, self.stored_keys
            events = wh.events() if keys is None else wh.appended_events()
            classified = classify(v, events, wh.users(), wh.sessions(), months=months, more_keys=keys)
            classified.write.mode("overwrite").parquet(staged)
        run = IngestRun(spark, staged)
        fresh = run.accepted()
        if replayed:
            keys = ["event_month", "event_id", "occurred_at"]
            stored = self.warehouse.events().where(F.col("event_month").isin(*months_in(fresh))).select(*keys)
            fresh = fresh.join(stored, keys, "left_anti")
        write_events(fresh, self.warehouse.path("events"), rebalance=True)
        self.after_events_written(batch_id)
        part = f"{crc32(self.state_dir.encode()):08x}-{batch_id}"
        write_dead_letters(run.dead_letters(), self.warehouse.path("dead_letters"), part)
        self.done.append(run.counts().select(*COUNTS).first().asDict())

    def after_events_written(self, batch_id: int) -> None:
        """Called between the two sink writes of a micro-batch."""

    def run_until_done(self, stream: DataFrame) -> None:
        """Process everything available now, then stop."""
        self._start(stream, self.process).awaitTermination()

    def _start(self, stream: DataFrame, process):
        writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", self.checkpoint)
        return writer.trigger(availableNow=True).start()

    def run_bounded(self, feed: DataFrame, ends: list[int], duration_s: float = 0, total: int = 0) -> dict[str, int]:
        """One run over ``feed`` in the batches that end at the positions ``ends``.

        The run stops after the first batch at which it has written ``total``
        events or has taken ``duration_s``, or when the feed is used up; 0
        lifts either limit. A batch is always finished, and the next run takes
        up the one after it. Returns the run's number of batches and counts.

        The keys of the events stored before are laid out once and serve later
        runs too; :meth:`close` gives up their space.
        """
        started, first = time.monotonic(), len(self.done)
        stream = read_feed_ranges(self.spark, ends)
        if self.stored_keys is None and (stored := self.warehouse.stored_events()) is not None:
            self.stored_keys = laid_out_keys(stored)

        def process(batch: DataFrame, batch_id: int) -> None:
            for after, upto in batch.collect():  # one range
                # A range may lie in one or two files, so its rows are dealt out before they are validated.
                self.process(rows_between(feed, after, upto).repartition("feed_offset"), batch_id)

        while True:
            before = len(self.done)
            self._start(stream, process).awaitTermination()  # hands out one batch
            run = {name: sum(batch[name] for batch in self.done[first:]) for name in COUNTS}
            late = duration_s and time.monotonic() - started >= duration_s
            if len(self.done) == before or late or (total and run["accepted"] >= total):
                return {"batches": len(self.done) - first, **run}

    def close(self) -> None:
        """Give up the space that bounded runs hold between their batches."""
        if self.stored_keys is not None:
            self.stored_keys.unpersist()
            self.stored_keys = None

    def accepted(self) -> DataFrame:
        """Events this stream appended, with their feed positions. Events of a
        micro-batch that was staged but not yet written are left out."""
        if not path_exists(self.spark, self.staged_root):
            return self.spark.createDataFrame([], self.warehouse.events().schema).select(
                F.lit(None).cast("long").alias("feed_offset"), *S.EVENT_COLUMNS
            )
        staged = self.spark.read.parquet(self.staged_root).where(F.col("status") == "accepted")
        keys = ["event_month", "event_id", "occurred_at"]
        stored = self.warehouse.events().where(F.col("event_month").isin(*months_in(staged))).select(*keys)
        return staged.join(stored, keys, "left_semi").select("feed_offset", *S.EVENT_COLUMNS)

    def dead_letters(self) -> DataFrame:
        """Dead letters this stream appended (those with a feed position)."""
        return self.warehouse.dead_letters().where(F.col("feed_offset").isNotNull())
