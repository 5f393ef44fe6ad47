"""Usage reports and the nightly jobs against DuckDB statements and the laws
that tie their columns together."""

from datetime import datetime, timezone

import duckdb
import pytest

from eventide import schema as S
from eventide.operators.summary import daily_summary
from eventide.plans import jobs
from eventide.plans import usage as U
from eventide.sources.tables import TABLES

from compare import assert_same_rows, duck_rows, spark_rows

CASES = {
    "active_users_daily": U.ACTIVE_USERS_DAILY_SQL,
    "user_retention_weekly": U.USER_RETENTION_WEEKLY_SQL,
    "signup_channels": U.SIGNUP_CHANNELS_SQL,
    "page_report": U.PAGE_REPORT_SQL,
    "page_transitions": U.PAGE_TRANSITIONS_SQL,
    "platform_error_incidents": U.PLATFORM_ERROR_INCIDENTS_SQL,
    "user_error_history": U.USER_ERROR_HISTORY_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def tables(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", CASES)
def test_usage_report_matches_sql(spark, folder, tables, name):
    rows = duck_rows(tables, CASES[name])
    assert rows
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, folder)), rows)


def _at(day, hour=0, minute=0):
    return datetime(2026, 3, day, hour, minute, tzinfo=timezone.utc)


def _events(spark, rows):
    """Events made up for the test: (event_id, session_id, type, time, properties)."""
    full = [(e, s, "u-" + s, t, at, p, at.date().replace(day=1)) for e, s, t, at, p in rows]
    return spark.createDataFrame(full, S.EVENTS)


def test_active_spans_bridge_quiet_days(spark):
    users = spark.createDataFrame([("a", _at(1), "KR", "web"), ("b", _at(1), "KR", "web")], S.USERS)
    sessions = spark.createDataFrame([("s", "a", _at(1), None), ("t", "b", _at(1), None)], S.SESSIONS)
    events = _events(spark, [
        ("1", "s", "click", _at(1), "{}"), ("2", "s", "click", _at(3), "{}"),
        ("3", "t", "click", _at(10), "{}"), ("4", "unknown", "click", _at(20), "{}"),
    ])
    rows = {r["day"].day: (r["daily_users"], r["weekly_users"], r["monthly_users"])
            for r in U.active_users_daily(users, sessions, events).collect()}
    assert sorted(rows) == list(range(1, 11))
    assert rows[1] == rows[3] == (1, 1, 1) and rows[2] == rows[9] == (0, 1, 1)
    assert rows[10] == (1, 1, 2)
    assert U.active_users_daily(users, sessions, events.limit(0)).count() == 0
    assert U.user_retention_weekly(users, sessions, events.limit(0)).count() == 0


def test_steps_cross_hours_and_copies_count_once(spark):
    view = '{"url": "/%s"}'
    events = _events(spark, [
        ("1", "s", "page_view", _at(1, 1, 5), view % "a"),
        ("2", "s", "page_view", _at(1, 1, 5), view % "b"),
        ("2", "s", "page_view", _at(1, 1, 5), view % "b"),
        ("3", "s", "page_view", _at(4, 9), view % "b"),
        ("4", "t", "page_view", _at(1, 1), view % "a"),
        ("5", "t", "page_view", _at(1, 2), "{}"),
    ])
    rows = {(r["from_url"], r["to_url"]): (r["steps"], r["share_pct"]) for r in U.page_transitions(events).collect()}
    assert rows == {("/a", "/b"): (1, 50.0), ("/a", None): (1, 50.0), ("/b", "/b"): (1, 50.0), ("/b", None): (1, 50.0)}


def test_refreshed_summary_equals_one_built_anew(spark, folder):
    got = jobs.refresh_daily_summary(spark, folder).collect()
    wh, run = jobs._ingest(spark, folder, "summary-test", S.SAMPLE_AS_OF)
    anew = {tuple(r) for r in daily_summary(wh.events()).collect()}
    assert {tuple(r)[:5] for r in got} == anew and len(got) == len(anew)
    assert sum(r["added"] for r in got) == run.accepted().count()


def test_nightly_run_accounts_for_every_row(spark, folder, tables):
    rows = jobs.nightly_run(spark, folder).collect()
    assert all(r["rows"] == r["stored"] + r["ingested"] + r["replayed"] for r in rows)
    kept = [r["event_month"] for r in rows]
    assert kept == sorted(kept) and kept[0] >= datetime(2026, 2, 1).date()
    stored = dict(tables.execute(jobs.RETENTION_DROP_MONTHS_SQL).fetchall())
    assert {r["event_month"]: r["stored"] for r in rows if r["stored"]} == stored
    ingested = jobs.ingest_raw_events(spark, folder).where("event_month >= '2026-02-01'").count()
    assert sum(r["ingested"] for r in rows) == ingested > 0
    assert sum(r["replayed"] for r in rows) > 0
