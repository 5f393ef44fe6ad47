"""Set-based integrity checks: each returns the violating rows.

Parquet tables enforce no NOT NULL, CHECK, key or reference constraint, so
the rules of the tables are checked as joins and aggregations over whole
tables. Reference checks are anti-joins; a missing side never multiplies
rows because the parent keys are made unique first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import json as J
from ..functions.columns import month_start
from .dimensions import complete_users, load_users
from .references import flag_missing


def _rules(*pairs: tuple[str, Column]) -> Column:
    """Array of the rule names whose condition holds."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def user_batch_violations(user_batch: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """(batch_row, user_id, rule) for each rule an incoming user row breaks
    after defaults are filled: a null key, a null or out-of-domain platform."""
    completed = complete_users(user_batch, as_of)
    rules = _rules(
        ("not_null:user_id", F.col("user_id").isNull()),
        ("not_null:platform", F.col("platform").isNull()),
        ("not_allowed:platform", F.col("platform").isNotNull() & ~F.col("platform").isin(*S.PLATFORMS)),
    )
    return completed.select("batch_row", "user_id", F.explode(rules).alias("rule"))


EVENT_LOG_NOT_NULL = S.EVENT_COLUMNS


def event_log_violations(events: DataFrame) -> DataFrame:
    """(event_id, occurred_at, rule) per stored row and broken rule: nulls,
    an unknown type, a month column that is not the UTC month of the event
    time, properties that are not a JSON object."""
    parsed = J.parse(F.col("properties"))
    rules = _rules(
        *[(f"not_null:{c}", F.col(c).isNull()) for c in EVENT_LOG_NOT_NULL],
        ("not_allowed:event_type", F.col("event_type").isNotNull() & ~F.col("event_type").isin(*S.EVENT_TYPES)),
        (
            "wrong_month:event_month",
            F.col("event_month").isNotNull()
            & F.col("occurred_at").isNotNull()
            & (F.col("event_month") != month_start(F.col("occurred_at"))),
        ),
        ("not_object:properties", F.col("properties").isNotNull() & ~J.is_object(F.col("properties"), parsed)),
    )
    return events.select("event_id", "occurred_at", F.explode(rules).alias("rule"))


def duplicate_event_keys(events: DataFrame) -> DataFrame:
    """Keys (event_id, occurred_at) held by two or more rows, with how many
    of those rows differ.

    Rows are first counted per key and version, so identical copies of a hot
    key combine map-side; the second aggregation sees one row per distinct
    version of each key. A version is the SHA-256 digest of the other columns,
    so their text is never shuffled.
    """
    others = F.to_json(F.struct(*[c for c in S.EVENT_COLUMNS if c not in ("event_id", "occurred_at")]))
    version = F.unhex(F.sha2(others, 256)).alias("version")
    per_version = events.groupBy("event_id", "occurred_at", version).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_version.groupBy("event_id", "occurred_at")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select("event_id", "occurred_at", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"))
    )


def _batch_key_report(table_name: str, batch: DataFrame, stored: DataFrame, key: str, columns: list[str]) -> DataFrame:
    values = F.struct(*[F.col(c) for c in columns])
    b = batch.select(F.col(key).alias("key"), values.alias("v"))
    s = stored.select(F.col(key).alias("key"), values.alias("v"), F.lit(True).alias("stored"))
    # One row per (key, version): batch copies and the stored row together.
    both = b.select("key", "v", F.lit(1).alias("in_batch"), F.lit(False).alias("stored")).unionByName(
        s.select("key", "v", F.lit(0).alias("in_batch"), "stored")
    )
    per_version = both.groupBy("key", "v").agg(
        F.sum("in_batch").alias("batch_rows"), F.max("stored").alias("stored")
    )
    per_key = per_version.groupBy("key").agg(
        F.sum("batch_rows").alias("batch_rows"),
        F.max("stored").alias("stored"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_key.where(
        (F.col("batch_rows") > 0) & ((F.col("batch_rows") > 1) | F.col("stored"))
    ).select(
        F.lit(table_name).alias("table_name"),
        "key",
        F.col("batch_rows").cast("long").alias("batch_rows"),
        F.col("stored"),
        (F.col("versions") > 1).alias("conflicting"),
    )


def duplicate_batch_keys(
    user_batch: DataFrame, users: DataFrame, session_batch: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Batch keys repeated inside their batch or already stored, flagging
    whether the rows differ in any other column as sent (nulls compare
    equal). Versions are grouped as structs, where null equals null."""
    user_cols = ["created_at", "country", "platform"]
    session_cols = ["user_id", "started_at", "user_agent"]
    return _batch_key_report("users", user_batch, users, "user_id", user_cols).unionByName(
        _batch_key_report("sessions", session_batch, sessions, "session_id", session_cols)
    )


def orphan_sessions(
    sessions: DataFrame, session_batch: DataFrame, users: DataFrame, user_batch: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Stored and incoming sessions whose user is in neither the stored users
    nor the users the batch inserts."""
    known = load_users(users, user_batch, as_of).table.select("user_id")
    stored = sessions.select(
        F.lit("stored").alias("source"), "session_id", "user_id", F.lit(None).cast("long").alias("batch_row")
    )
    batch = session_batch.select(F.lit("batch").alias("source"), "session_id", "user_id", "batch_row")
    return stored.unionByName(batch).join(known, "user_id", "left_anti").select(
        "source", "session_id", "user_id", "batch_row"
    )


def orphan_events(events: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """(event, rule) for every stored event whose session or user is missing.

    Missing keys are found from the events' distinct keys and joined back,
    so event rows are not shuffled by a possibly hot session or user.
    """
    rows = events.select("event_id", "occurred_at", "session_id", "user_id")
    flagged = flag_missing(flag_missing(rows, sessions, "session_id", "_no_session"), users, "user_id", "_no_user")
    rules = _rules(("missing:session_id", F.col("_no_session")), ("missing:user_id", F.col("_no_user")))
    return flagged.select(
        "event_id", "occurred_at", "session_id", "user_id", F.explode(rules).alias("rule")
    )


def session_user_mismatch(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Stored events whose own user differs from their session's user.

    The distinct (session, event user) pairs are compared with the sessions
    first; only the mismatching pairs are joined back to the event rows.
    """
    owners = sessions.select("session_id", F.col("user_id").alias("session_user_id")).dropDuplicates(["session_id"])
    pairs = events.select("session_id", F.col("user_id").alias("event_user_id")).distinct()
    mismatched = pairs.join(owners, "session_id").where(F.col("event_user_id") != F.col("session_user_id"))
    return (
        events.select("event_id", "occurred_at", "session_id", F.col("user_id").alias("event_user_id"))
        .join(mismatched, ["session_id", "event_user_id"])
        .select("event_id", "occurred_at", "session_id", "event_user_id", "session_user_id")
    )


USER_BATCH_VIOLATIONS_SQL = """
SELECT batch_row, user_id, 'not_null:user_id' AS rule FROM user_batch WHERE user_id IS NULL
UNION ALL
SELECT batch_row, user_id, 'not_null:platform' FROM user_batch WHERE platform IS NULL
UNION ALL
SELECT batch_row, user_id, 'not_allowed:platform' FROM user_batch
WHERE platform IS NOT NULL AND platform NOT IN ('web', 'mobile', 'api')
"""

EVENT_LOG_VIOLATIONS_SQL = """
SELECT event_id, occurred_at, rule FROM (
  SELECT event_id, occurred_at, 'not_null:event_id' AS rule FROM event_log WHERE event_id IS NULL
  UNION ALL SELECT event_id, occurred_at, 'not_null:session_id' FROM event_log WHERE session_id IS NULL
  UNION ALL SELECT event_id, occurred_at, 'not_null:user_id' FROM event_log WHERE user_id IS NULL
  UNION ALL SELECT event_id, occurred_at, 'not_null:event_type' FROM event_log WHERE event_type IS NULL
  UNION ALL SELECT event_id, occurred_at, 'not_null:occurred_at' FROM event_log WHERE occurred_at IS NULL
  UNION ALL SELECT event_id, occurred_at, 'not_null:properties' FROM event_log WHERE properties IS NULL
  UNION ALL SELECT event_id, occurred_at, 'not_null:event_month' FROM event_log WHERE event_month IS NULL
  UNION ALL SELECT event_id, occurred_at, 'not_allowed:event_type' FROM event_log
    WHERE event_type NOT IN ('page_view', 'click', 'purchase', 'signup', 'error')
  UNION ALL SELECT event_id, occurred_at, 'wrong_month:event_month' FROM event_log
    WHERE event_month <> CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE)
  UNION ALL SELECT event_id, occurred_at, 'not_object:properties' FROM event_log
    WHERE properties IS NOT NULL AND coalesce(json_type(try_cast(properties AS JSON)), '') <> 'OBJECT'
)
"""

DUPLICATE_EVENT_KEYS_SQL = """
SELECT event_id, occurred_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (event_id, session_id, user_id, event_type, occurred_at, properties, event_month)) AS BIGINT)
         AS distinct_rows
FROM event_log
GROUP BY event_id, occurred_at
HAVING count(*) > 1
"""

_BATCH_KEYS_SQL = """
SELECT '{table}' AS table_name, k.key, CAST(k.batch_rows AS BIGINT) AS batch_rows,
       s.key IS NOT NULL AS stored, v.versions > 1 AS conflicting
FROM (SELECT {key} AS key, count(*) AS batch_rows FROM {batch} GROUP BY {key}) k
LEFT JOIN (SELECT DISTINCT {key} AS key FROM {stored}) s ON s.key = k.key
JOIN (
  SELECT key, count(DISTINCT ({cols})) AS versions FROM (
    SELECT {key} AS key, {cols} FROM {batch} UNION ALL SELECT {key} AS key, {cols} FROM {stored}
  ) GROUP BY key
) v ON v.key = k.key
WHERE k.batch_rows > 1 OR s.key IS NOT NULL
"""

DUPLICATE_BATCH_KEYS_SQL = (
    _BATCH_KEYS_SQL.format(table="users", key="user_id", batch="user_batch", stored="web_users",
                           cols="created_at, country, platform")
    + "UNION ALL"
    + _BATCH_KEYS_SQL.format(table="sessions", key="session_id", batch="session_batch", stored="web_sessions",
                             cols="user_id, started_at, user_agent")
)

ORPHAN_SESSIONS_SQL = """
WITH known AS (
  SELECT user_id FROM web_users
  UNION SELECT user_id FROM user_batch WHERE platform IN ('web', 'mobile', 'api') AND user_id IS NOT NULL
)
SELECT 'stored' AS source, session_id, user_id, CAST(NULL AS BIGINT) AS batch_row FROM web_sessions s
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = s.user_id)
UNION ALL
SELECT 'batch', session_id, user_id, batch_row FROM session_batch s
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = s.user_id)
"""

ORPHAN_EVENTS_SQL = """
SELECT event_id, occurred_at, session_id, user_id, 'missing:session_id' AS rule FROM event_log e
WHERE NOT EXISTS (SELECT 1 FROM web_sessions s WHERE s.session_id = e.session_id)
UNION ALL
SELECT event_id, occurred_at, session_id, user_id, 'missing:user_id' FROM event_log e
WHERE NOT EXISTS (SELECT 1 FROM web_users u WHERE u.user_id = e.user_id)
"""

SESSION_USER_MISMATCH_SQL = """
SELECT e.event_id, e.occurred_at, e.session_id, e.user_id AS event_user_id, s.user_id AS session_user_id
FROM event_log e JOIN web_sessions s ON s.session_id = e.session_id
WHERE e.user_id <> s.user_id
"""
