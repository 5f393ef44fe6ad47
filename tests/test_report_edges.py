"""Reports on small tables built here, covering their edge cases: time bounds,
month edges, attribution to the session's user, rounding, ties and empty
input. All ids and values are made up for the tests."""

from datetime import date, datetime, timedelta

from eventide import schema as S
from eventide.functions.columns import month_start
from eventide.plans import reports as R
from pyspark.sql import functions as F

AS_OF = datetime(2026, 4, 23)


def _uuid(prefix, i):
    return f"{prefix:0>8}-0000-4000-8000-{i:012d}"


def _events(spark, rows):
    """rows: (event_id, session_id, user_id, event_type, occurred_at)"""
    df = spark.createDataFrame(
        [(e, s, u, t, ts, "{}") for e, s, u, t, ts in rows],
        "event_id string, session_id string, user_id string, event_type string, occurred_at timestamp, properties string",
    )
    return df.withColumn("event_month", month_start(F.col("occurred_at")))


def test_time_bounds(spark):
    lo = AS_OF - timedelta(hours=24)
    events = _events(spark, [
        ("a", "s", "u", "click", lo),
        ("b", "s", "u", "click", AS_OF),
        ("c", "s", "u", "click", AS_OF + timedelta(hours=30)),
        ("d", "s", "u", "click", lo - timedelta(microseconds=1)),
    ])
    hourly = R.events_hourly_24h(events, AS_OF).collect()
    assert sum(r["total"] for r in hourly) == 3
    assert [r["count"] for r in R.type_counts_last(events, timedelta(hours=24), AS_OF).collect()] == [1]
    assert [r["count"] for r in R.type_counts(events).collect()] == [4]
    matrix = R.events_hourly_matrix_24h(events, AS_OF).collect()
    assert sum(r["click"] for r in matrix) == 3
    assert matrix[0]["hour_label"] == "04/22 00:00"


def test_month_edges(spark):
    last = datetime(2026, 1, 31, 23, 59, 59, 999999)
    events = _events(spark, [("a", "s", "u", "click", last), ("b", "s", "u", "click", last + timedelta(microseconds=1))])
    months = [(r["event_month"], r["rows"]) for r in R.rows_per_month(events).collect()]
    assert months == [(date(2026, 1, 1), 1), (date(2026, 2, 1), 1)]


def _users(spark, ids):
    return spark.createDataFrame(
        [(u, datetime(2026, 1, 1), "KR", "web") for u in ids],
        "user_id string, created_at timestamp, country string, platform string",
    )


def _sessions(spark, pairs):
    return spark.createDataFrame(
        [(s, u, datetime(2026, 1, 1), None) for s, u in pairs],
        "session_id string, user_id string, started_at timestamp, user_agent string",
    )


def test_error_rates_attribute_to_the_session_user_and_round_half_up(spark):
    u1, u2, u3 = _uuid(1, 1), _uuid(1, 2), _uuid(1, 3)
    users = _users(spark, [u1, u2, u3])
    sessions = _sessions(spark, [("s1", u1), ("s2", u2)])
    rows = [(f"e{i}", "s1", u2, "error" if i < 23 else "click", AS_OF) for i in range(80)]
    rows += [("x1", "s2", u1, "click", AS_OF), ("x2", "missing", u1, "error", AS_OF)]
    top = R.error_rate_top_users(users, sessions, _events(spark, rows)).collect()
    assert [(r["user_id"], r["total_events"], r["error_count"], r["error_rate_pct"]) for r in top] == [
        (u1, 80, 23, 28.8),
        (u2, 1, 0, 0.0),
    ]


def test_rank_ten_tie_goes_to_the_lower_user_id(spark):
    ids = [_uuid(2, i) for i in range(12)]
    users = _users(spark, ids)
    sessions = _sessions(spark, [(f"s{i}", u) for i, u in enumerate(ids)])
    rows = []
    for i, u in enumerate(ids):
        errors = 5 if i < 11 else 1
        rows += [(f"{i}-{j}", f"s{i}", u, "error" if j < errors else "click", AS_OF) for j in range(10)]
    top = R.error_rate_top_users(users, sessions, _events(spark, rows)).collect()
    assert [r["user_id"] for r in top] == ids[:10]
    chart = R.error_rate_chart_rows(users, sessions, _events(spark, rows)).collect()
    assert chart[0]["user_short"] == ids[0][:8] + "…\n(web)"
    assert all(r["high_error"] for r in chart)


def test_empty_tables_give_empty_reports(spark):
    events = spark.createDataFrame([], S.EVENTS)
    users = spark.createDataFrame([], S.USERS)
    sessions = spark.createDataFrame([], S.SESSIONS)
    for df in (
        R.events_by_type(events),
        R.events_hourly_24h(events),
        R.events_hourly(events),
        R.events_hourly_matrix(events),
        R.type_counts(events),
        R.rows_per_month(events),
        R.latest_events(events),
        R.error_rate_top_users(users, sessions, events),
    ):
        assert df.collect() == []
    assert R.properties_contains(events).first()["rows"] == 0


def test_properties_containment_is_exact(spark):
    props = ['{"url": "/home"}', '{"referrer": "/", "url":"/home"}', '{"url": "/Home"}', '{"url": "/home/"}',
             '{"url": "/home?x=1"}', '{"url": 5}', '["/home"]', 'not json', '{"url": "\\/home"}']
    df = spark.createDataFrame(
        [(str(i), "s", "u", "page_view", AS_OF, p) for i, p in enumerate(props)]
        + [("c", "s", "u", "click", AS_OF, '{"url": "/home"}')],
        "event_id string, session_id string, user_id string, event_type string, occurred_at timestamp, properties string",
    ).withColumn("event_month", month_start(F.col("occurred_at")))
    assert R.properties_contains(df).first()["rows"] == 3


def test_conversion_funnel_follows_the_order_of_steps(spark):
    t = datetime(2026, 4, 1, 10, 0)
    rows = [
        ("1", "a", "u", "page_view", t), ("2", "a", "u", "click", t + timedelta(minutes=1)),
        ("3", "a", "u", "purchase", t + timedelta(minutes=2)),
        ("4", "b", "u", "click", t), ("5", "b", "u", "page_view", t + timedelta(minutes=1)),
        ("6", "c", "u", "page_view", t), ("7", "c", "u", "purchase", t + timedelta(minutes=1)),
        ("8", "c", "u", "click", t + timedelta(minutes=2)),
    ]
    out = R.conversion_funnel(_events(spark, rows)).collect()
    assert [(r["sessions_viewed"], r["sessions_clicked"], r["sessions_purchased"]) for r in out] == [(3, 2, 1)]
    assert (out[0]["click_pct"], out[0]["purchase_pct"]) == (66.7, 33.3)
