"""Working with the dead-letter table: find payloads by JSON equality, group
repeats, summarise causes, and replay repaired payloads.

Payloads are compared as JSON values through :func:`normal_form`: key order,
spacing and escapes do not matter and numbers compare by value; text that is
not JSON only equals byte-identical text. Comparisons are group-bys and
equi-joins on that normal form, never pairwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.columns import month_start
from ..session import configure
from .ingest import IngestRun, classify
from .validate import validated
from .warehouse import Warehouse, months_in, write_events


def with_normal_form(dead_letters: DataFrame) -> DataFrame:
    return dead_letters.withColumn("_nf", J.normal_form(F.col("raw_json")))


def dead_letter_repeats(dead_letters: DataFrame) -> DataFrame:
    """One row per payload stored two or more times: its smallest id, the
    number of rows, and the first and last arrival."""
    return (
        with_normal_form(dead_letters)
        .groupBy("_nf")
        .agg(
            F.min("id").alias("first_id"),
            F.count(F.lit(1)).alias("rows"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("rows") > 1)
        .select("first_id", "rows", "first_received_at", "last_received_at")
        .orderBy("first_id")
    )


def dead_letter_lookup(dead_letters: DataFrame, payload: Column | str | None = None) -> DataFrame:
    """Every dead letter equal as JSON to a payload.

    With no payload given, the payload is the first repeated one: among
    payloads stored more than once, the one whose smallest id is smallest
    (or, when none repeats, the payload of the smallest id). It is chosen by
    a top-1 over the grouped payloads, not on the driver.
    """
    nf = with_normal_form(dead_letters)
    if payload is None:
        groups = nf.groupBy("_nf").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        target = (
            groups.orderBy((F.col("_rows") > 1).desc(), F.asc("_first"))
            .limit(1)
            .select("_nf")
        )
    else:
        text = F.lit(payload) if isinstance(payload, str) else payload
        target = dead_letters.sparkSession.range(1).select(J.normal_form(text).alias("_nf"))
    return nf.join(target, "_nf", "left_semi").select("id", "raw_json", "error_message", "received_at").orderBy("id")


def write_digests(dead_letters: DataFrame, path: str) -> None:
    """Store dead letters with ``digest``, which is equal for payloads that are equal as JSON.

    Each payload is parsed once, here. Rows lie in the order of their digests,
    with Bloom filters, so a lookup reads only the row groups that may match.
    """
    (
        dead_letters.withColumn("digest", F.sha2(J.normal_form(F.col("raw_json")), 256))
        .repartitionByRange("digest", "id")  # the id parts the copies of a frequent payload
        .sortWithinPartitions("digest")
        .write.option("parquet.bloom.filter.enabled#digest", "true")
        .parquet(path)
    )


def payload_digest(spark: SparkSession, payload: str) -> str:
    """The digest under which :func:`write_digests` stores payloads equal to this one."""
    one = spark.createDataFrame([(payload,)], "payload string")
    return one.select(F.sha2(J.normal_form(F.col("payload")), 256)).first()[0]


def first_repeated(digested: DataFrame) -> str | None:
    """The digest of the first payload stored more than once; if none is, of the smallest id. None for an empty table."""
    groups = digested.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
    found = groups.orderBy((F.col("rows") > 1).desc(), "first").first()
    return found and found.digest


def with_digest(digested: DataFrame, digest: str | None) -> DataFrame:
    return digested.where(F.col("digest") == F.lit(digest)).select("id", "raw_json", "error_message", "received_at").orderBy("id")


def dead_letter_error_summary(dead_letters: DataFrame) -> DataFrame:
    """Rows per exact error message, distinct payload texts among them, and
    the first and last arrival. The distinct count is planned as a grouping
    on (message, payload) first, so a frequent message is spread over tasks."""
    return (
        dead_letters.groupBy("error_message")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("raw_json").alias("distinct_payloads"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .orderBy(F.desc("rows"), F.asc("error_message"))
    )


DEAD_LETTER_ERROR_SUMMARY_SQL = """
SELECT error_message, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT raw_json) AS BIGINT) AS distinct_payloads,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM broken_events
GROUP BY error_message
ORDER BY rows DESC, error_message
"""


def repair_event_type_and_currency(text: Column) -> Column:
    """A repair for common client mistakes, applied to a JSON object text:
    a string ``event_type`` loses white space around it, lower-cased, hyphens and spaces
    become underscores and ``pageview`` becomes ``page_view``; an explicit
    null ``currency`` is removed so the default applies. Other text is
    returned unchanged."""
    parsed = J.parse(text)
    fields = F.try_variant_get(parsed, "$", "map<string,variant>")
    tag = J.field(parsed, "event_type")
    fixed = F.regexp_replace(F.lower(F.regexp_replace(J.as_type(tag, "string"), r"^\s+|\s+\z", "")), r"[- ]", "_")
    fixed = F.when(fixed == "pageview", F.lit("page_view")).otherwise(fixed)
    tag_is_text = J.kind(tag) == "string"
    kept = F.map_filter(
        fields,
        lambda k, v: ~((k == "currency") & F.is_variant_null(v)) & ~((k == "event_type") & tag_is_text),
    )
    new_tag = F.try_variant_get(F.to_variant_object(F.struct(fixed.alias("event_type"))), "$", "map<string,variant>")
    repaired = F.when(tag_is_text, F.map_concat(kept, new_tag)).otherwise(kept)
    return F.when(J.is_object(text, parsed), F.to_json(repaired)).otherwise(text)


def replay_dead_letters(
    spark: SparkSession,
    dead_letters: DataFrame,
    warehouse: Warehouse,
    run_dir: str,
    repair: Callable[[Column], Column] = repair_event_type_and_currency,
) -> IngestRun:
    """Repair stored dead letters, validate them again (arrival time is the
    dead letter's ``received_at``) and append those that now pass, and whose
    session, user and key check out as in ingestion, to the events table.

    The replayed ids are recorded in ``replayed`` next to the run; dead
    letters that still fail stay where they are.
    """
    configure(spark)
    repaired = dead_letters.select("id", "received_at", repair(F.col("raw_json")).alias("raw_json"))
    validated(repaired).write.mode("overwrite").parquet(f"{run_dir}/validated")
    v = spark.read.parquet(f"{run_dir}/validated")
    months = months_in(v.where("valid").select(month_start(F.col("occurred_at")).alias("m")), "m")
    classify(
        v, warehouse.events(), warehouse.users(), warehouse.sessions(), key="id", id_label="replay", months=months
    ).write.mode("overwrite").parquet(f"{run_dir}/classified")
    run = IngestRun(spark, f"{run_dir}/classified", key="id")
    write_events(run.accepted(), warehouse.path("events"), rebalance=True)
    run.accepted().select("id", "event_id", "occurred_at").write.mode("overwrite").parquet(f"{run_dir}/replayed")
    return run
