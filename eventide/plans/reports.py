"""The reports: traffic mix, hourly trends, error-rate rankings, time-bounded
type counts, partition sizes and recent rows.

Each report is a function from DataFrames to a lazy DataFrame. Aggregations
run as partial (map-side) plus final hash aggregates, so a hot session or user
is combined inside each task before anything is shuffled. Time-bounded
reports add ``event_month`` bounds next to the ``occurred_at`` bounds, so a
month-partitioned table prunes whole partitions.

Each ``*_SQL`` constant states what the report next to it returns, in DuckDB
SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.columns import hour_label, hour_start, pct_half_up, time_range_filter
from ..functions.json import json_contains


# --- traffic mix -----------------------------------------------------------

def events_by_type(events: DataFrame) -> DataFrame:
    """Rows per event type and each type's share of all rows, largest first.

    The grand total is a window over the grouped rows (one per type), so the
    window's single partition holds only as many rows as there are types.
    """
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("total"))
    grand = F.sum("total").over(Window.partitionBy())
    return (
        counts.select("event_type", "total", pct_half_up(F.col("total"), grand).alias("pct"))
        .orderBy(F.desc("total"), F.asc("event_type"))
    )


EVENTS_BY_TYPE_SQL = """
WITH c AS (SELECT event_type, count(*) AS total FROM event_log GROUP BY event_type),
     t AS (SELECT sum(total) AS grand FROM c)
SELECT event_type, CAST(total AS BIGINT) AS total,
       CAST((2000 * total + grand) // (2 * grand) AS DOUBLE) / 10 AS pct
FROM c, t
ORDER BY total DESC, event_type
"""


# --- hourly trends ---------------------------------------------------------

def events_hourly(events: DataFrame, since: datetime | None = None) -> DataFrame:
    """Rows per (UTC hour, event type).

    With ``since``, only rows at or after it count, with no upper bound, so
    future-dated rows are kept; results are then ordered by hour, then count
    descending. Without it, all rows count, ordered by hour and type.
    """
    if since is not None:
        events = events.where(time_range_filter(F.col("occurred_at"), F.col("event_month"), lower=since))
    out = events.groupBy(hour_start(F.col("occurred_at")).alias("hour"), "event_type").agg(
        F.count(F.lit(1)).alias("total")
    )
    if since is not None:
        return out.orderBy("hour", F.desc("total"), "event_type")
    return out.orderBy("hour", "event_type")


def events_hourly_24h(events: DataFrame, as_of: datetime | None = None, hours: int = 24) -> DataFrame:
    return events_hourly(events, since=(as_of or S.now()) - timedelta(hours=hours))


EVENTS_HOURLY_24H_SQL = """
SELECT date_trunc('hour', occurred_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, event_type, count(*) AS total
FROM event_log
WHERE occurred_at >= TIMESTAMPTZ '2026-04-22 00:00:00+00'
GROUP BY 1, 2
ORDER BY hour, total DESC, event_type
"""

EVENTS_HOURLY_ALL_SQL = """
SELECT date_trunc('hour', occurred_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, event_type, count(*) AS total
FROM event_log
GROUP BY 1, 2
ORDER BY hour, event_type
"""


def _type_count_columns() -> list[Column]:
    return [
        F.count(F.when(F.col("event_type") == t, F.lit(1))).alias(t) for t in S.EVENT_TYPES
    ]


def events_hourly_matrix(events: DataFrame, since: datetime | None = None) -> DataFrame:
    """One row per hour with events: a display label and one zero-filled count
    column per event type.

    The five columns are conditional counts in one aggregation, which is what
    a pivot over known values compiles to, without a pass to find the values.
    Rows of any other type keep their hour but add to no column.
    """
    if since is not None:
        events = events.where(time_range_filter(F.col("occurred_at"), F.col("event_month"), lower=since))
    return (
        events.groupBy(hour_start(F.col("occurred_at")).alias("hour"))
        .agg(*_type_count_columns())
        .select("hour", hour_label(F.col("hour")).alias("hour_label"), *S.EVENT_TYPES)
        .orderBy("hour")
    )


def events_hourly_matrix_24h(events: DataFrame, as_of: datetime | None = None, hours: int = 24) -> DataFrame:
    return events_hourly_matrix(events, since=(as_of or S.now()) - timedelta(hours=hours))


_MATRIX_SQL = """
SELECT h AT TIME ZONE 'UTC' AS hour,
       strftime(h, '%m/%d %H:%M') AS hour_label,
       CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS page_view,
       CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS click,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase,
       CAST(count(*) FILTER (WHERE event_type = 'signup') AS BIGINT) AS signup,
       CAST(count(*) FILTER (WHERE event_type = 'error') AS BIGINT) AS error
FROM (SELECT date_trunc('hour', occurred_at AT TIME ZONE 'UTC') AS h, event_type FROM event_log {where})
GROUP BY h
ORDER BY h
"""
EVENTS_HOURLY_MATRIX_SQL = _MATRIX_SQL.format(where="")
EVENTS_HOURLY_MATRIX_24H_SQL = _MATRIX_SQL.format(
    where="WHERE occurred_at >= TIMESTAMPTZ '2026-04-22 00:00:00+00'"
)


# --- error rates -----------------------------------------------------------

def session_counts(events: DataFrame) -> DataFrame:
    """Events and error events per session."""
    return events.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("event_type") == "error", F.lit(1))).alias("e"),
    )


def rates_from_session_counts(per_session: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per-user totals and error rate from per-session counts ``(session_id,
    n, e)``, each session counted for its owner."""
    per_user = (
        per_session.join(sessions.select("session_id", "user_id"), "session_id")
        .groupBy("user_id")
        .agg(F.sum("n").alias("total_events"), F.sum("e").alias("error_count"))
    )
    return per_user.join(users.select("user_id", "country", "platform"), "user_id").select(
        "user_id",
        "country",
        "platform",
        F.col("total_events").cast("long").alias("total_events"),
        F.col("error_count").cast("long").alias("error_count"),
        pct_half_up(F.col("error_count"), F.col("total_events")).alias("error_rate_pct"),
    )


def rank_by_error_rate(rates: DataFrame, k: int = 10) -> DataFrame:
    """``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each
    task keeps k rows, and no full sort happens."""
    return rates.orderBy(F.desc("error_rate_pct"), F.desc("total_events"), F.asc("user_id")).limit(k)


def user_error_rates(users: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Event and error counts per user, each event counted for its session's user.

    Events are first counted per session: the partial aggregate collapses a
    hot session inside every task, and the joins then see one row per session
    instead of one per event. Events of unknown sessions, and sessions of
    unknown users, drop out at the inner joins.
    """
    return rates_from_session_counts(session_counts(events), users, sessions)


def error_rate_top_users(users: DataFrame, sessions: DataFrame, events: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the highest rounded error rate, then volume, then id."""
    return rank_by_error_rate(user_error_rates(users, sessions, events), k)


def error_rate_chart_rows(users: DataFrame, sessions: DataFrame, events: DataFrame, k: int = 10, threshold: float = 10.0) -> DataFrame:
    """The top-k rows with a two-line bar label and a high-error flag."""
    top = error_rate_top_users(users, sessions, events, k)
    return top.select(
        "user_id",
        "platform",
        "total_events",
        "error_count",
        "error_rate_pct",
        F.concat(F.substring("user_id", 1, 8), F.lit("…\n("), F.col("platform"), F.lit(")")).alias("user_short"),
        (F.col("error_rate_pct") >= F.lit(threshold)).alias("high_error"),
    ).orderBy(F.desc("error_rate_pct"), F.desc("total_events"), F.asc("user_id"))


USER_ERROR_RATES_SQL = """
SELECT u.user_id, u.country, u.platform,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE e.event_type = 'error') AS BIGINT) AS error_count,
       CAST((2000 * count(*) FILTER (WHERE e.event_type = 'error') + count(*)) // (2 * count(*)) AS DOUBLE) / 10
         AS error_rate_pct
FROM web_users u
JOIN web_sessions s ON s.user_id = u.user_id
JOIN event_log e ON e.session_id = s.session_id
GROUP BY u.user_id, u.country, u.platform
"""

ERROR_RATE_TOP_USERS_SQL = f"""
SELECT * FROM ({USER_ERROR_RATES_SQL}) r
ORDER BY error_rate_pct DESC, total_events DESC, user_id
LIMIT 10
"""

ERROR_RATE_CHART_ROWS_SQL = f"""
SELECT user_id, platform, total_events, error_count, error_rate_pct,
       substr(user_id, 1, 8) || '…' || chr(10) || '(' || platform || ')' AS user_short,
       error_rate_pct >= 10 AS high_error
FROM ({ERROR_RATE_TOP_USERS_SQL}) t
ORDER BY error_rate_pct DESC, total_events DESC, user_id
"""


# --- time-bounded type counts ----------------------------------------------

def type_counts(events: DataFrame, since: datetime | None = None, until: datetime | None = None) -> DataFrame:
    """Rows per event type with ``since <= occurred_at < until``; either bound
    may be left open."""
    if since is not None or until is not None:
        events = events.where(
            time_range_filter(F.col("occurred_at"), F.col("event_month"), lower=since, upper=until)
        )
    return (
        events.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("event_type"))
    )


def type_counts_last(events: DataFrame, lookback: timedelta, as_of: datetime | None = None) -> DataFrame:
    as_of = as_of or S.now()
    return type_counts(events, since=as_of - lookback, until=as_of)


_TYPE_COUNTS_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS count
FROM event_log
{where}
GROUP BY event_type
ORDER BY count DESC, event_type
"""
TYPE_COUNTS_24H_SQL = _TYPE_COUNTS_SQL.format(
    where="WHERE occurred_at >= TIMESTAMPTZ '2026-04-22 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-04-23 00:00:00+00'"
)
TYPE_COUNTS_90D_SQL = _TYPE_COUNTS_SQL.format(
    where="WHERE occurred_at >= TIMESTAMPTZ '2026-01-23 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-04-23 00:00:00+00'"
)
TYPE_COUNTS_ALL_SQL = _TYPE_COUNTS_SQL.format(where="")


# --- partitions and recent rows --------------------------------------------

def rows_per_month(events: DataFrame) -> DataFrame:
    """Rows per stored ``event_month``; on a partitioned table only partition
    values are read."""
    return (
        events.groupBy("event_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("event_month")
    )


ROWS_PER_MONTH_SQL = """
SELECT event_month, CAST(count(*) AS BIGINT) AS rows
FROM event_log GROUP BY event_month ORDER BY event_month
"""


def latest_events(events: DataFrame, k: int = 100) -> DataFrame:
    """The k latest events by event time (future-dated rows first), ties by
    the other columns; planned as a top-k, never a full sort.

    Months are taken from the newest backwards until they hold k rows, so a
    month-partitioned table reads no older ones. Counting them reads no column
    but the month."""
    months = events.where("event_month IS NOT NULL").groupBy("event_month").count().collect()
    held, oldest = 0, None
    for month, rows in sorted(months, reverse=True):
        held, oldest = held + rows, month
        if held >= k:
            break
    if held >= k:
        events = events.where((F.col("event_month") >= F.lit(oldest)) | F.col("event_month").isNull())
    return events.select(*S.EVENT_COLUMNS).orderBy(
        F.desc("occurred_at"), "event_id", "session_id", "user_id", "event_type", "properties"
    ).limit(k)


LATEST_EVENTS_SQL = """
SELECT event_id, session_id, user_id, event_type, occurred_at, properties, event_month
FROM event_log
ORDER BY occurred_at DESC, event_id, session_id, user_id, event_type, properties
LIMIT 100
"""


def latest_dead_letters(dead_letters: DataFrame, k: int = 100) -> DataFrame:
    return dead_letters.select("id", "raw_json", "error_message", "received_at").orderBy(
        F.desc("received_at"), F.asc("id")
    ).limit(k)


LATEST_DEAD_LETTERS_SQL = """
SELECT id, raw_json, error_message, received_at
FROM broken_events ORDER BY received_at DESC, id LIMIT 100
"""


# --- JSON containment ------------------------------------------------------

def properties_contains(events: DataFrame, event_type: str = "page_view", pattern: dict | None = None) -> DataFrame:
    """Count rows of one type whose properties hold every key of ``pattern``
    with an equal scalar value (JSON containment on a flat object).

    The cheap type test runs first, so only rows of that type are parsed.
    """
    pattern = {"url": "/home"} if pattern is None else pattern
    matched = events.where(F.col("event_type") == event_type).where(
        json_contains(F.col("properties"), pattern)
    )
    return matched.agg(F.count(F.lit(1)).alias("rows"))


PROPERTIES_CONTAINS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows
FROM event_log
WHERE event_type = 'page_view'
  AND json_type(try_cast(properties AS JSON)) = 'OBJECT'
  AND json_type(try_cast(properties AS JSON), '$.url') = 'VARCHAR'
  AND json_extract_string(try_cast(properties AS JSON), '$.url') = '/home'
"""


# --- activity, revenue and error drill-down --------------------------------

def session_activity(events: DataFrame) -> DataFrame:
    """Per session: events, errors, first and last event time and the event
    types seen. A partial aggregate folds a busy session inside each task; the
    type set holds at most one entry per type."""
    return events.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "error", F.lit(1))).alias("error_events"),
        F.min("occurred_at").alias("first_event_at"),
        F.max("occurred_at").alias("last_event_at"),
        F.sort_array(F.collect_set("event_type")).alias("event_types"),
    )


SESSION_ACTIVITY_SQL = """
SELECT session_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'error') AS BIGINT) AS error_events,
       min(occurred_at) AS first_event_at, max(occurred_at) AS last_event_at,
       list_sort(list_distinct(list(event_type))) AS event_types
FROM event_log GROUP BY session_id
"""


def purchase_revenue_daily(typed: DataFrame) -> DataFrame:
    """Purchases and their summed amount per UTC day and currency, from
    events with typed properties; purchases without a readable amount (below
    10^22) or currency are left out. Amounts are summed as decimals, so the
    order of rows cannot change a cent, and revenue is rounded to cents."""
    purchases = typed.withColumn("amount", F.col("amount").try_cast("decimal(28,6)")).where(
        (F.col("event_type") == "purchase") & F.col("amount").isNotNull() & F.col("currency").isNotNull()
    )
    return (
        purchases.groupBy(F.to_date("occurred_at").alias("day"), "currency")
        .agg(F.count(F.lit(1)).alias("purchases"), F.round(F.sum("amount"), 2).cast("double").alias("revenue"))
        .orderBy("day", "currency")
    )


def error_codes_by_page(typed: DataFrame) -> DataFrame:
    """Error events per page and error code, most frequent first."""
    errors = typed.where(
        (F.col("event_type") == "error") & F.col("page_url").isNotNull() & F.col("error_code").isNotNull()
    )
    return (
        errors.groupBy("page_url", "error_code")
        .agg(F.count(F.lit(1)).alias("errors"), F.max("occurred_at").alias("last_seen_at"))
        .orderBy(F.desc("errors"), "page_url", "error_code")
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Per UTC day: sessions with a page view, with a click at or after that
    day's first page view, and with a purchase at or after that first click,
    with the click and purchase shares of viewing sessions.

    Each step is one row per (session, day): the first view time is a partial
    aggregate, and later steps join event rows to those one-row-per-key
    tables (small, so broadcast once measured) before aggregating again.
    Nothing collects the events of a session.
    """
    day = F.to_date("occurred_at").alias("day")
    keyed = events.select("session_id", day, "event_type", "occurred_at")
    viewed = keyed.where(F.col("event_type") == "page_view").groupBy("session_id", "day").agg(
        F.min("occurred_at").alias("viewed_at")
    )
    clicked = (
        keyed.where(F.col("event_type") == "click")
        .join(viewed, ["session_id", "day"])
        .where(F.col("occurred_at") >= F.col("viewed_at"))
        .groupBy("session_id", "day")
        .agg(F.min("occurred_at").alias("clicked_at"))
    )
    purchased = (
        keyed.where(F.col("event_type") == "purchase")
        .join(clicked, ["session_id", "day"])
        .where(F.col("occurred_at") >= F.col("clicked_at"))
        .select("session_id", "day")
        .distinct()
        .withColumn("purchased", F.lit(True))
    )
    steps = viewed.join(clicked, ["session_id", "day"], "left").join(purchased, ["session_id", "day"], "left")
    per_day = steps.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions_viewed"),
        F.count("clicked_at").alias("sessions_clicked"),
        F.count("purchased").alias("sessions_purchased"),
    )
    return per_day.select(
        "day",
        "sessions_viewed",
        "sessions_clicked",
        "sessions_purchased",
        pct_half_up(F.col("sessions_clicked"), F.col("sessions_viewed")).alias("click_pct"),
        pct_half_up(F.col("sessions_purchased"), F.col("sessions_viewed")).alias("purchase_pct"),
    ).orderBy("day")


CONVERSION_FUNNEL_SQL = """
WITH e AS (
  SELECT session_id, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day, event_type, occurred_at FROM event_log
),
v AS (SELECT session_id, day, min(occurred_at) AS viewed_at FROM e WHERE event_type = 'page_view' GROUP BY 1, 2),
c AS (
  SELECT e.session_id, e.day, min(e.occurred_at) AS clicked_at
  FROM e JOIN v USING (session_id, day)
  WHERE e.event_type = 'click' AND e.occurred_at >= v.viewed_at GROUP BY 1, 2
),
p AS (
  SELECT DISTINCT e.session_id, e.day
  FROM e JOIN c USING (session_id, day)
  WHERE e.event_type = 'purchase' AND e.occurred_at >= c.clicked_at
),
d AS (
  SELECT v.day, count(*) AS viewed, count(c.clicked_at) AS clicked, count(p.session_id) AS purchased
  FROM v LEFT JOIN c USING (session_id, day) LEFT JOIN p USING (session_id, day)
  GROUP BY v.day
)
SELECT day, CAST(viewed AS BIGINT) AS sessions_viewed, CAST(clicked AS BIGINT) AS sessions_clicked,
       CAST(purchased AS BIGINT) AS sessions_purchased,
       CAST((2000 * clicked + viewed) // (2 * viewed) AS DOUBLE) / 10 AS click_pct,
       CAST((2000 * purchased + viewed) // (2 * viewed) AS DOUBLE) / 10 AS purchase_pct
FROM d ORDER BY day
"""
