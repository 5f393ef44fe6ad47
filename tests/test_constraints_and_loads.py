"""Constraint checks, dimension loads and typed reads against their DuckDB
statements, on the sample tables and on the table copy with odd rows."""

import duckdb
import pytest

from eventide.operators import constraints as C
from eventide.operators import dimensions as DM
from eventide.operators import validate as V
from eventide.plans import jobs
from eventide.plans import reports as R

from compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("user_batch_violations", C.USER_BATCH_VIOLATIONS_SQL),
    ("event_log_violations", C.EVENT_LOG_VIOLATIONS_SQL),
    ("duplicate_event_keys", C.DUPLICATE_EVENT_KEYS_SQL),
    ("duplicate_batch_keys", C.DUPLICATE_BATCH_KEYS_SQL),
    ("orphan_sessions", C.ORPHAN_SESSIONS_SQL),
    ("orphan_events", C.ORPHAN_EVENTS_SQL),
    ("session_user_mismatch", C.SESSION_USER_MISMATCH_SQL),
    ("load_users", DM.LOAD_USERS_SQL),
    ("load_sessions", DM.LOAD_SESSIONS_SQL),
    ("typed_events", V.TYPED_EVENTS_SQL),
    ("session_activity", R.SESSION_ACTIVITY_SQL),
    ("purchase_revenue_daily", V.PURCHASE_REVENUE_DAILY_SQL),
    ("error_codes_by_page", V.ERROR_CODES_BY_PAGE_SQL),
    ("conversion_funnel", R.CONVERSION_FUNNEL_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("web_users", "web_sessions", "event_log", "broken_events", "user_batch", "session_batch", "raw_events"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, sql):
    path = str(data_root / folder)
    got = spark_rows(getattr(jobs, name)(spark, path))
    want = duck_rows(_duck(path), sql)
    assert_same_rows(got, want, ordered=False)


def test_load_users_keeps_stored_rows(spark, sf001, duck):
    users = spark_rows(jobs.load_users(spark, sf001))
    stored = duck_rows(duck, "SELECT * FROM web_users")
    assert set(stored) <= set(users)
    assert len({u[0] for u in users}) == len(users)


def test_append_events_counts(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = str(data_root / folder)
        row = jobs.append_events(spark, path).first()
        con = _duck(path)
        total = con.execute("SELECT count(*) FROM event_log").fetchone()[0]
        orphans = con.execute(
            "SELECT count(*) FROM event_log e WHERE NOT EXISTS (SELECT 1 FROM web_sessions s WHERE s.session_id = e.session_id)"
            " OR NOT EXISTS (SELECT 1 FROM web_users u WHERE u.user_id = e.user_id)"
        ).fetchone()[0]
        distinct = con.execute(
            "SELECT count(*) FROM (SELECT DISTINCT * FROM event_log e WHERE EXISTS (SELECT 1 FROM web_sessions s WHERE s.session_id = e.session_id)"
            " AND EXISTS (SELECT 1 FROM web_users u WHERE u.user_id = e.user_id))"
        ).fetchone()[0]
        assert (row["appended"], row["repeats"], row["orphans"]) == (distinct, total - orphans - distinct, orphans)


def test_append_events_refuses_conflicting_keys(spark, tmp_path, sf001):
    from pyspark.sql import functions as F

    from eventide.operators.warehouse import KeyConflict, append_events
    from eventide.session import path_exists
    from eventide.sources.tables import read_table

    events = read_table(spark, sf001, "event_log").limit(20)
    changed = events.limit(1).withColumn("properties", F.lit('{"url": "/changed"}'))
    with pytest.raises(KeyConflict):
        append_events(spark, events.unionByName(changed), str(tmp_path / "events"),
                      read_table(spark, sf001, "web_sessions"), read_table(spark, sf001, "web_users"),
                      str(tmp_path / "staging"))
    assert not path_exists(spark, str(tmp_path / "events"))


WRITE_AND_STREAM_CASES = [
    ("append_events", "eventide.operators.warehouse", "APPEND_EVENTS_SQL", True),
    ("layout_event_table", "eventide.operators.warehouse", "LAYOUT_EVENT_TABLE_SQL", False),
    ("retention_drop_months", "eventide.plans.jobs", "RETENTION_DROP_MONTHS_SQL", True),
    ("stream_events_by_type", "eventide.streaming.reports", "STREAM_EVENTS_BY_TYPE_SQL", True),
    ("stream_hourly_counts", "eventide.streaming.reports", "STREAM_HOURLY_COUNTS_SQL", True),
    ("stream_error_rate_top_users", "eventide.streaming.reports", "STREAM_ERROR_RATE_TOP_USERS_SQL", True),
]


@pytest.mark.parametrize("name,module,constant,ordered", WRITE_AND_STREAM_CASES, ids=[c[0] for c in WRITE_AND_STREAM_CASES])
def test_writing_and_streaming_jobs_match_sql(spark, sf001, name, module, constant, ordered):
    import importlib

    sql = getattr(importlib.import_module(module), constant)
    got = spark_rows(getattr(jobs, name)(spark, sf001))
    assert_same_rows(got, duck_rows(_duck(sf001), sql), ordered=ordered)


_SESSION = "11111111-1111-1111-1111-111111111111"
_USER = "22222222-2222-2222-2222-222222222222"


def test_properties_must_be_exactly_one_object(spark):
    from datetime import date, datetime

    from eventide import schema as S

    # Properties made up for the test; DuckDB's own JSON reading is the judge.
    texts = [
        '{"url": "/a"}',
        ' {"url": "/a"}\n',
        '{"url": "/a"} {"url": "/b"}',
        '{"url": "/a"}]',
        '{"url": "/a"}}',
        '{"url": "/a"},{}',
        '[{"url": "/a"}]',
        "not json",
        '"{}"',
    ]
    at = datetime(2024, 1, 5, 12, 0)
    rows = [
        (f"00000000-0000-0000-0000-{i:012d}", _SESSION, _USER, "page_view", at, t, date(2024, 1, 1))
        for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, S.EVENTS)
    flagged = {r["event_id"] for r in C.event_log_violations(df).collect() if r["rule"] == "not_object:properties"}
    con = duckdb.connect()
    objects = [
        con.execute("SELECT coalesce(json_type(try_cast(? AS JSON)), '') = 'OBJECT'", [t]).fetchone()[0]
        for t in texts
    ]
    assert objects == [True, True] + [False] * 7
    assert flagged == {rows[i][0] for i, ok in enumerate(objects) if not ok}
