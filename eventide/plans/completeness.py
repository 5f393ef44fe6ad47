"""How complete a day's events are some time after the day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import pct_half_up
from ..operators.validate import validated

#: When a day is looked at, counted from its end: the nightly run, a day later and a week later.
CHECKS = {"pct_2h": timedelta(hours=2), "pct_1d": timedelta(days=1), "pct_7d": timedelta(days=7)}


def report_completeness(raw: DataFrame) -> DataFrame:
    """Per UTC day, its valid events and the share of them that had arrived at each check.

    An event sent several times counts once, from its first arrival. A share is
    null where the feed can't tell: the day began before its first arrival, or
    the check lies after its last.
    """
    feed = raw.agg(F.min("received_at").alias("feed_from"), F.max("received_at").alias("feed_to"))  # one row
    valid = validated(raw).where("valid")
    key = F.coalesce("event_id", F.col("feed_offset").cast("string"))  # a row without id is an event of its own
    events = valid.groupBy(key.alias("event_id"), "occurred_at").agg(F.min("received_at").alias("arrived_at"))
    day = F.to_date("occurred_at")
    end = F.date_add(day, 1).cast("timestamp")
    arrived = [F.count_if(F.col("arrived_at") <= end + F.lit(after)).alias(name) for name, after in CHECKS.items()]
    days = events.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("events"), *arrived)
    begins, ends = F.col("day").cast("timestamp"), F.date_add("day", 1).cast("timestamp")
    shares = [
        F.when((begins >= F.col("feed_from")) & (ends + F.lit(after) <= F.col("feed_to")), pct_half_up(F.col(name), F.col("events"))).alias(name)
        for name, after in CHECKS.items()
    ]
    return days.join(F.broadcast(feed), F.lit(True)).select("day", "events", *shares).orderBy("day")
