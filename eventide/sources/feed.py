"""The raw feed as a stream of batches with a set number of rows.

The stream's offsets are feed positions. It carries one row per micro-batch,
the range of positions to take next, and the rows themselves are read by Spark,
so no payload passes through the source. A checkpoint thus holds the last
position that was taken, and a later run goes on after it.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

#: Positions are counted in so many ranges, then ranked inside those that end a batch.
RANGES = 65_536


def batch_ends(feed: DataFrame, batch_size: int, position: str = "feed_offset") -> list[int]:
    """The last position of each batch of ``batch_size`` rows, in feed order; the last batch takes what is left.

    Ranges of positions are counted first, so rows are only ranked within a
    range, and the driver receives one number per batch.
    """
    at = F.col(position)
    low, high, total = feed.agg(F.min(at), F.max(at), F.count(at)).first()
    if not total:
        return []
    width = (high - low) // RANGES + 1
    ranged = feed.where(at.isNotNull()).select(at.alias("at"), F.floor((at - low) / width).alias("range"))
    counts = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.orderBy("range"))  # one row per range, RANGES at most
    ending = counts.select("range", (upto - F.col("n")).alias("before"), upto.alias("upto")).where(
        (F.floor(F.col("upto") / batch_size) > F.floor(F.col("before") / batch_size)) | (F.col("upto") == total)
    )
    rank = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy("at"))
    ends = ranged.join(F.broadcast(ending), "range").select("at", rank.alias("rank"))
    return sorted(r["at"] for r in ends.where((F.col("rank") % batch_size == 0) | (F.col("rank") == total)).collect())


def _feed_ranges() -> type[DataSource]:
    """The source behind :func:`read_feed_ranges`.

    Classes made in a function travel to Spark's Python processes whole, so
    those need not have this library installed.
    """

    class FeedRangeReader(SimpleDataSourceStreamReader):
        def __init__(self, ends: list[int]):
            self.ends = ends

        def initialOffset(self) -> dict:
            return {"position": None}

        def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
            after = start["position"]
            next_batch = 0 if after is None else bisect_right(self.ends, after)
            if next_batch == len(self.ends):
                return iter([]), start
            end = {"position": self.ends[next_batch]}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
            return iter([] if start == end else [(start["position"], end["position"])])

    class FeedRanges(DataSource):
        @classmethod
        def name(cls) -> str:
            return "feed-ranges"

        def schema(self) -> str:
            return "after bigint, upto bigint"

        def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
            return FeedRangeReader(json.loads(self.options["ends"]))

    return FeedRanges


def read_feed_ranges(spark: SparkSession, ends: list[int]) -> DataFrame:
    """A stream of one row ``(after, upto)`` per micro-batch: the next of the batches that end at ``ends``."""
    spark.dataSource.register(_feed_ranges())
    return spark.readStream.format("feed-ranges").option("ends", json.dumps(ends)).load()


def rows_between(feed: DataFrame, after: int | None, upto: int, position: str = "feed_offset") -> DataFrame:
    """The feed's rows after one position and up to another."""
    rows = feed.where(F.col(position) <= upto)
    return rows if after is None else rows.where(F.col(position) > after)
