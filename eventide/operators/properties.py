"""Events whose properties are stored field by field, for lookups by value.

The events table keeps properties as JSON text, which every lookup must parse.
Here they are a VARIANT, which Spark writes as one Parquet column per common
field. A lookup then reads the fields that it names, and no text is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import json as J
from ..session import configure

KEPT = [c for c in S.EVENT_COLUMNS if c != "properties"]


def write_property_table(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store events with ``fields``, their properties as a VARIANT, by month.

    Rows are sorted by type, because each file has columns for the fields that
    its rows share. Properties that aren't a JSON object give null.
    """
    text = F.col("properties")
    parsed = J.parse(text)
    (
        events.select(*KEPT, F.when(J.is_object(text, parsed), parsed).alias("fields"))
        .repartitionByRange("event_month", "event_type", "event_id")
        .sortWithinPartitions("event_month", "event_type", "occurred_at")
        .write.mode(mode)
        .partitionBy("event_month")
        .parquet(path)
    )


def read_property_table(spark: SparkSession, path: str) -> DataFrame:
    configure(spark)
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in S.EVENTS if f.name in KEPT]
    return spark.read.schema(", ".join([*columns, "fields variant"])).option("basePath", path).parquet(path)


def with_properties(table: DataFrame, event_type: str, pattern: dict) -> DataFrame:
    """The events of a type whose properties hold every key of ``pattern`` with an equal scalar value."""
    return table.where((F.col("event_type") == event_type) & J.holds(F.col("fields"), pattern))


def errors_with_code(table: DataFrame, code: str) -> DataFrame:
    """Where and to whom an error code happened: one row per error event, with its page."""
    return with_properties(table, "error", {"error_code": code}).select(
        "event_id", "session_id", "user_id", "occurred_at", J.field_as(F.col("fields"), "page_url", "string").alias("page_url")
    )


ERRORS_WITH_CODE_SQL = """
SELECT event_id, session_id, user_id, occurred_at, json_extract_string(properties, '$.page_url') AS page_url
FROM event_log
WHERE event_type = 'error' AND json_type(properties, '$.error_code') = 'VARCHAR'
  AND json_extract_string(properties, '$.error_code') = '500'
"""
