"""Loading users and sessions: insert a batch, skipping keys already stored.

The stored row always wins. Inside a batch the earliest valid row per key
(smallest ``batch_row``) is inserted and later repeats are skipped. Invalid
users (bad platform) and orphan sessions (unknown user) are quarantined with
the rule they break instead of stopping the load.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S

USER_COLUMNS = [f.name for f in S.USERS.fields]
SESSION_COLUMNS = [f.name for f in S.SESSIONS.fields]


@dataclass
class LoadResult:
    """``table``: the table after the insert; ``inserted``: the new rows;
    ``quarantined``: rejected batch rows with ``batch_row`` and ``rule``."""

    table: DataFrame
    inserted: DataFrame
    quarantined: DataFrame


def complete_users(batch: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Fill omitted values: country 'KR', created_at the insert time."""
    return batch.withColumns(
        {
            "country": F.coalesce(F.col("country"), F.lit(S.DEFAULT_COUNTRY)),
            "created_at": F.coalesce(F.col("created_at"), F.lit(as_of or S.now()).cast("timestamp")),
        }
    )


def complete_sessions(batch: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return batch.withColumn("started_at", F.coalesce(F.col("started_at"), F.lit(as_of or S.now()).cast("timestamp")))


def _first_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The row with the smallest batch_row of each key.

    The minimum per key is a partial aggregate, so a key repeated many times
    is folded inside each task; the winning rows are found again by a join on
    key and batch_row, which spreads evenly. Rows equal in batch_row are
    copies, so one copy is kept.
    """
    firsts = rows.groupBy(key).agg(F.min("batch_row").alias("batch_row"))
    return rows.join(firsts, [key, "batch_row"], "left_semi").dropDuplicates([key])


def load_users(stored: DataFrame, batch: DataFrame, as_of: datetime | None = None) -> LoadResult:
    completed = complete_users(batch, as_of)
    rule = (
        F.when(F.col("user_id").isNull(), F.lit("not_null:user_id"))
        .when(F.col("platform").isNull(), F.lit("not_null:platform"))
        .when(~F.col("platform").isin(*S.PLATFORMS), F.lit("not_allowed:platform"))
    )
    checked = completed.withColumn("rule", rule)
    quarantined = checked.where(F.col("rule").isNotNull())
    candidates = checked.where(F.col("rule").isNull()).join(stored.select("user_id"), "user_id", "left_anti")
    inserted = _first_per_key(candidates, "user_id").select(*USER_COLUMNS)
    table = stored.select(*USER_COLUMNS).unionByName(inserted)
    return LoadResult(table, inserted, quarantined)


def load_sessions(
    stored: DataFrame, batch: DataFrame, users: DataFrame, as_of: datetime | None = None
) -> LoadResult:
    """``users`` is the users table after its own load, so sessions of users
    inserted by the same run are not orphans."""
    completed = complete_sessions(batch, as_of)
    known = users.select("user_id").distinct().withColumn("_known", F.lit(True))
    checked = completed.join(known, "user_id", "left").withColumn(
        "rule", F.when(F.col("_known").isNull(), F.lit("missing:user_id"))
    ).drop("_known")
    quarantined = checked.where(F.col("rule").isNotNull())
    candidates = checked.where(F.col("rule").isNull()).join(stored.select("session_id"), "session_id", "left_anti")
    inserted = _first_per_key(candidates, "session_id").select(*SESSION_COLUMNS)
    table = stored.select(*SESSION_COLUMNS).unionByName(inserted)
    return LoadResult(table, inserted, quarantined)


LOAD_USERS_SQL = """
WITH completed AS (
  SELECT user_id, coalesce(created_at, TIMESTAMPTZ '2026-04-23 00:00:00+00') AS created_at,
         coalesce(country, 'KR') AS country, platform, batch_row
  FROM user_batch
),
candidates AS (
  SELECT * FROM completed c
  WHERE platform IN ('web', 'mobile', 'api') AND user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM web_users u WHERE u.user_id = c.user_id)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_row) = 1
)
SELECT user_id, created_at, country, platform FROM web_users
UNION ALL
SELECT user_id, created_at, country, platform FROM candidates
"""

LOAD_SESSIONS_SQL = f"""
WITH users AS ({LOAD_USERS_SQL}),
completed AS (
  SELECT session_id, user_id, coalesce(started_at, TIMESTAMPTZ '2026-04-23 00:00:00+00') AS started_at,
         user_agent, batch_row
  FROM session_batch
),
candidates AS (
  SELECT * FROM completed c
  WHERE EXISTS (SELECT 1 FROM users u WHERE u.user_id = c.user_id)
    AND NOT EXISTS (SELECT 1 FROM web_sessions s WHERE s.session_id = c.session_id)
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY batch_row) = 1
)
SELECT session_id, user_id, started_at, user_agent FROM web_sessions
UNION ALL
SELECT session_id, user_id, started_at, user_agent FROM candidates
"""
