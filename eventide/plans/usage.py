"""Usage reports: active users, retention, signup channels, page statistics,
page-to-page steps, error incidents and one user's errors.

Reports about users count an event for the user who owns its session, so
events of unknown sessions or users don't count. Events are reduced to one row
per session (and day, week or hour) before they meet the sessions table, which
folds a busy session inside every task and keeps the joins small.

Each ``*_SQL`` constant states what the report next to it returns, in DuckDB
SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.columns import hour_start, pct_half_up, time_range_filter
from ..operators.validate import TYPED_EVENTS_SQL, typed_events


def with_owner(per_session: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rows keyed by ``session_id`` with their session's ``user_id`` and that
    user's ``platform``; rows of unknown sessions or users drop out."""
    return per_session.join(sessions.select("session_id", "user_id"), "session_id").join(
        users.select("user_id", "platform"), "user_id"
    )


def _active(users: DataFrame, sessions: DataFrame, events: DataFrame, period: Column, name: str) -> DataFrame:
    """One row per user and period holding at least one of the user's events."""
    per_session = events.select("session_id", period.alias(name)).distinct()
    return with_owner(per_session, users, sessions).select("user_id", name).distinct()


# --- active users ------------------------------------------------------------

ACTIVITY_SPANS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def active_users_daily(users: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct users active on each UTC day and in the 7 and 30 days ending
    with it, for every day from the first to the last active one.

    A user active on day ``d`` counts in a span of ``n`` days from ``d`` until
    ``n`` days later or until the next active day, where counting starts anew.
    So each active day adds one on its own date and takes one off where it
    stops counting, and running totals over the calendar give exact distinct
    counts without repeating every user for each day of a span.
    """
    by_user = Window.partitionBy("user_id").orderBy("day")
    active = _active(users, sessions, events, F.to_date("occurred_at"), "day").withColumn(
        "next_day", F.lead("day").over(by_user)
    )
    starts = F.struct(F.col("day").alias("on"), *[F.lit(1).alias(name) for name in ACTIVITY_SPANS])
    ends = [
        F.struct(
            F.least(F.date_add("day", span), "next_day").alias("on"),
            *[F.lit(-1 if name == other else 0).alias(other) for other in ACTIVITY_SPANS],
        )
        for name, span in ACTIVITY_SPANS.items()
    ]
    changes = (
        active.select(F.explode(F.array(starts, *ends)).alias("c"))
        .groupBy(F.col("c.on").alias("day"))
        .agg(*[F.sum(f"c.{name}").alias(name) for name in ACTIVITY_SPANS])
    )
    calendar = active.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(
        F.col("first").isNotNull()
    ).select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    return (
        calendar.join(changes, "day", "left")
        .select("day", *[F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(name) for name in ACTIVITY_SPANS])
        .orderBy("day")
    )


_OWNED_EVENTS_SQL = """
  SELECT u.user_id, u.platform, e.event_id, e.event_type, e.occurred_at, e.occurred_at AT TIME ZONE 'UTC' AS at_utc
  FROM event_log e JOIN web_sessions s ON s.session_id = e.session_id JOIN web_users u ON u.user_id = s.user_id
"""

ACTIVE_USERS_DAILY_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(at_utc AS DATE) AS day FROM ({_OWNED_EVENTS_SQL})),
     d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM a)
SELECT d.day, CAST(count(DISTINCT a.user_id) FILTER (WHERE a.day = d.day) AS BIGINT) AS daily_users,
       CAST(count(DISTINCT a.user_id) FILTER (WHERE a.day > d.day - 7) AS BIGINT) AS weekly_users,
       CAST(count(DISTINCT a.user_id) AS BIGINT) AS monthly_users
FROM d LEFT JOIN a ON a.day <= d.day AND a.day > d.day - 30
GROUP BY d.day ORDER BY d.day
"""


# --- retention ---------------------------------------------------------------

def user_retention_weekly(users: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Per week of first activity (weeks begin on Monday, UTC) and week since:
    the users of that cohort and how many of them were active. Every cohort
    runs to the last week with any activity, weeks without users included."""
    week = F.to_date(F.date_trunc("week", "occurred_at"))
    active = _active(users, sessions, events, week, "week").withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    counts = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    last = counts.agg(F.max("week").alias("last_week"))  # one row
    cohorts = counts.where("week = cohort_week").select("cohort_week", F.col("active_users").alias("cohort_users"))
    grid = cohorts.join(F.broadcast(last), F.col("cohort_week") <= F.col("last_week")).select(
        "cohort_week",
        "cohort_users",
        F.explode(F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))).alias("week"),
    )
    active_users = F.coalesce("active_users", F.lit(0))
    return (
        grid.join(counts, ["cohort_week", "week"], "left")
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("long").alias("week_number"),
            "cohort_users",
            active_users.alias("active_users"),
            pct_half_up(active_users, F.col("cohort_users")).alias("retained_pct"),
        )
        .orderBy("cohort_week", "week_number")
    )


USER_RETENTION_WEEKLY_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', at_utc) AS DATE) AS week FROM ({_OWNED_EVENTS_SQL})),
     f AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
     c AS (SELECT cohort_week, count(*) AS n FROM f GROUP BY cohort_week),
     g AS (SELECT cohort_week, n, unnest(range(0, 1 + (SELECT max(week) FROM a) - cohort_week, 7)) // 7 AS k FROM c),
     r AS (SELECT cohort_week, (week - cohort_week) // 7 AS k, count(*) AS m FROM a JOIN f USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_week, CAST(g.k AS BIGINT) AS week_number, CAST(n AS BIGINT) AS cohort_users,
       CAST(coalesce(m, 0) AS BIGINT) AS active_users,
       CAST((2000 * coalesce(m, 0) + n) // (2 * n) AS DOUBLE) / 10 AS retained_pct
FROM g LEFT JOIN r USING (cohort_week, k)
ORDER BY cohort_week, week_number
"""


# --- signup channels ---------------------------------------------------------

def signup_channels(users: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Users per method of their first signup, and those who bought at or
    after it. A user bought after signing up exactly when their last purchase
    is not before the signup, so two extremes per session decide it."""
    signups = typed_events(events.where(F.col("event_type") == "signup")).select(
        "session_id", F.struct("occurred_at", "event_id", "method").alias("signup"), F.lit(None).cast("timestamp").alias("bought_at")
    )
    purchases = events.where(F.col("event_type") == "purchase").select(
        "session_id", F.lit(None).cast(signups.schema["signup"].dataType).alias("signup"), F.col("occurred_at").alias("bought_at")
    )
    extremes = [F.min("signup").alias("signup"), F.max("bought_at").alias("bought_at")]
    per_session = signups.unionByName(purchases).groupBy("session_id").agg(*extremes)
    per_user = with_owner(per_session, users, sessions).groupBy("user_id").agg(*extremes).where("signup IS NOT NULL")
    bought = F.count(F.when(F.col("bought_at") >= F.col("signup.occurred_at"), F.lit(1)))
    return (
        per_user.groupBy(F.col("signup.method").alias("method"))
        .agg(F.count(F.lit(1)).alias("users"), bought.alias("buyers"))
        .withColumn("buyer_pct", pct_half_up(F.col("buyers"), F.col("users")))
        .orderBy(F.desc("users"), "method")
    )


SIGNUP_CHANNELS_SQL = f"""
WITH o AS ({_OWNED_EVENTS_SQL}),
     m AS (SELECT DISTINCT event_id, occurred_at, method FROM ({TYPED_EVENTS_SQL}) WHERE event_type = 'signup'),
     f AS (SELECT user_id, occurred_at, method
           FROM (SELECT DISTINCT user_id, event_id, occurred_at FROM o WHERE event_type = 'signup')
           JOIN m USING (event_id, occurred_at)
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY occurred_at, event_id) = 1),
     b AS (SELECT method, EXISTS (SELECT 1 FROM o WHERE o.user_id = f.user_id AND o.event_type = 'purchase'
                                  AND o.occurred_at >= f.occurred_at) AS buyer FROM f)
SELECT method, CAST(count(*) AS BIGINT) AS users, CAST(count(*) FILTER (WHERE buyer) AS BIGINT) AS buyers,
       CAST((2000 * count(*) FILTER (WHERE buyer) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS buyer_pct
FROM b GROUP BY method ORDER BY users DESC, method NULLS FIRST
"""


# --- pages -------------------------------------------------------------------

def page_report(events: DataFrame) -> DataFrame:
    """Views, sessions, median view time, clicks and errors per page.

    The median is exact: equal durations of a page are counted first, and the
    middle positions are found in the running total of those counts. A popular
    page thus costs one row per distinct duration, not one per view.
    """
    typed = typed_events(events.where(F.col("event_type").isin("page_view", "click", "error"))).withColumn(
        "page", F.when(F.col("event_type") == "page_view", F.col("url")).otherwise(F.col("page_url"))
    ).where("page IS NOT NULL")
    is_view = F.col("event_type") == "page_view"
    totals = typed.groupBy("page").agg(
        F.count(F.when(is_view, F.lit(1))).alias("views"),
        F.countDistinct(F.when(is_view, F.col("session_id"))).alias("sessions"),
        F.count(F.when(F.col("event_type") == "click", F.lit(1))).alias("clicks"),
        F.count(F.when(F.col("event_type") == "error", F.lit(1))).alias("errors"),
    )
    by_page = Window.partitionBy("page")
    durations = (
        typed.where(is_view & F.col("duration_ms").isNotNull())
        .groupBy("page", "duration_ms")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("upto", F.sum("n").over(by_page.orderBy("duration_ms")))
        .withColumn("timed", F.sum("n").over(by_page))
    )
    lower = F.min(F.when(F.col("upto") * 2 >= F.col("timed"), F.col("duration_ms")))
    upper = F.min(F.when(F.col("upto") * 2 > F.col("timed"), F.col("duration_ms")))
    medians = durations.groupBy("page").agg(((lower + upper) / 2).alias("median_duration_ms"))
    return totals.join(medians, "page", "left").select(
        "page",
        "views",
        "sessions",
        "median_duration_ms",
        "clicks",
        (F.col("clicks") / F.nullif("views", F.lit(0))).alias("clicks_per_view"),
        "errors",
    ).orderBy(F.desc("views"), "page")


PAGE_REPORT_SQL = f"""
SELECT page, CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS views,
       CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS sessions,
       CAST(median(duration_ms) FILTER (WHERE event_type = 'page_view') AS DOUBLE) AS median_duration_ms,
       CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
       count(*) FILTER (WHERE event_type = 'click')
         / nullif(CAST(count(*) FILTER (WHERE event_type = 'page_view') AS DOUBLE), 0) AS clicks_per_view,
       CAST(count(*) FILTER (WHERE event_type = 'error') AS BIGINT) AS errors
FROM (SELECT *, CASE WHEN event_type = 'page_view' THEN url ELSE page_url END AS page FROM ({TYPED_EVENTS_SQL})
      WHERE event_type IN ('page_view', 'click', 'error'))
WHERE page IS NOT NULL GROUP BY page ORDER BY views DESC, page
"""


def page_transitions(events: DataFrame) -> DataFrame:
    """How often each page follows another within a session; the last view of
    a session steps to null. Copies of an event count once.

    Sessions are cut into hours, so a session that never ends is still spread
    over many tasks. Steps inside an hour come from a window over that hour;
    steps between hours join the last view of one to the first of the next,
    which takes one row per session and hour.
    """
    views = (
        typed_events(events.where(F.col("event_type") == "page_view"))
        .where("url IS NOT NULL")
        .select("session_id", hour_start(F.col("occurred_at")).alias("hour"), F.struct("occurred_at", "event_id", "url").alias("view"))
    )
    in_hour = Window.partitionBy("session_id", "hour").orderBy("view.occurred_at", "view.event_id")
    following = F.lead("view").over(in_hour)
    same_event = (F.col("next.occurred_at") == F.col("view.occurred_at")) & F.col("next.event_id").eqNullSafe(F.col("view.event_id"))
    within = views.withColumn("next", following).where(F.col("next").isNotNull() & ~same_event).select(
        F.col("view.url").alias("from_url"), F.col("next.url").alias("to_url")
    )
    hours = views.groupBy("session_id", "hour").agg(F.min("view").alias("first"), F.max("view").alias("last"))
    between = hours.select(
        F.col("last.url").alias("from_url"),
        F.lead("first.url").over(Window.partitionBy("session_id").orderBy("hour")).alias("to_url"),
    )
    steps = within.unionByName(between).groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("steps"))
    from_total = F.sum("steps").over(Window.partitionBy("from_url"))
    return steps.withColumn("share_pct", pct_half_up(F.col("steps"), from_total)).orderBy(
        "from_url", F.desc("steps"), "to_url"
    )


PAGE_TRANSITIONS_SQL = f"""
WITH v AS (SELECT DISTINCT session_id, event_id, occurred_at, url FROM ({TYPED_EVENTS_SQL})
           WHERE event_type = 'page_view' AND url IS NOT NULL),
     s AS (SELECT url AS from_url, lead(url) OVER (PARTITION BY session_id ORDER BY occurred_at, event_id) AS to_url FROM v),
     c AS (SELECT from_url, to_url, count(*) AS steps FROM s GROUP BY 1, 2),
     t AS (SELECT *, sum(steps) OVER (PARTITION BY from_url) AS n FROM c)
SELECT from_url, to_url, CAST(steps AS BIGINT) AS steps, CAST((2000 * steps + n) // (2 * n) AS DOUBLE) / 10 AS share_pct
FROM t ORDER BY from_url, steps DESC, to_url NULLS FIRST
"""


# --- errors ------------------------------------------------------------------

def platform_error_incidents(
    users: DataFrame, sessions: DataFrame, events: DataFrame, threshold_pct: float = 10.0
) -> DataFrame:
    """Per platform, the longest runs of consecutive UTC hours whose rounded
    error share is at least ``threshold_pct``. An hour without events ends a
    run. Consecutive hours share the difference between their number and their
    rank, so a run is a group of equal differences."""
    is_error = F.when(F.col("event_type") == "error", F.lit(1))
    per_session = events.groupBy("session_id", hour_start(F.col("occurred_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count(is_error).alias("e")
    )
    bad_hours = (
        with_owner(per_session, users, sessions)
        .groupBy("platform", "hour")
        .agg(F.sum("n").alias("n"), F.sum("e").alias("e"))
        .where(pct_half_up(F.col("e"), F.col("n")) >= threshold_pct)
    )
    rank = F.row_number().over(Window.partitionBy("platform").orderBy("hour"))
    return (
        bad_hours.withColumn("run", F.unix_seconds("hour") / 3600 - rank)
        .groupBy("platform", "run")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.count(F.lit(1)).alias("hours"),
            F.sum("n").alias("total_events"),
            F.sum("e").alias("error_count"),
        )
        .drop("run")
        .orderBy("platform", "first_hour")
    )


PLATFORM_ERROR_INCIDENTS_SQL = f"""
WITH h AS (SELECT platform, date_trunc('hour', at_utc) AS hour, count(*) AS n, count(*) FILTER (WHERE event_type = 'error') AS e
           FROM ({_OWNED_EVENTS_SQL}) GROUP BY 1, 2),
     b AS (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY platform ORDER BY hour)) AS run
           FROM h WHERE (2000 * e + n) // (2 * n) >= 100)
SELECT platform, min(hour) AS first_hour, max(hour) AS last_hour, CAST(count(*) AS BIGINT) AS hours,
       CAST(sum(n) AS BIGINT) AS total_events, CAST(sum(e) AS BIGINT) AS error_count
FROM b GROUP BY platform, run ORDER BY platform, first_hour
"""


def busiest_user(events: DataFrame, event_type: str) -> str | None:
    """The user with the most rows of a type, ties to the smaller id."""
    top = (
        events.where(F.col("event_type") == event_type)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "user_id")
        .first()
    )
    return None if top is None else top["user_id"]


def user_history(
    events: DataFrame,
    user_id: str,
    event_type: str,
    lookback: timedelta = timedelta(days=90),
    as_of: datetime | None = None,
) -> DataFrame:
    """One user's rows of a type in the time before ``as_of``, newest first.
    All three filters reach the scan, so an events table written by
    ``layout_events`` skips months, files and row groups that can't match."""
    as_of = as_of or S.now()
    in_range = time_range_filter(F.col("occurred_at"), F.col("event_month"), lower=as_of - lookback, upper=as_of)
    return (
        events.where(in_range & (F.col("event_type") == event_type) & (F.col("user_id") == user_id))
        .select(*S.EVENT_COLUMNS)
        .orderBy(F.desc("occurred_at"), "event_id")
    )


USER_ERROR_HISTORY_SQL = """
SELECT event_id, session_id, user_id, event_type, occurred_at, properties, event_month
FROM event_log
WHERE event_type = 'error'
  AND occurred_at >= TIMESTAMPTZ '2026-01-23 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-04-23 00:00:00+00'
  AND user_id = (SELECT user_id FROM event_log WHERE event_type = 'error'
                 GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
ORDER BY occurred_at DESC, event_id
"""
