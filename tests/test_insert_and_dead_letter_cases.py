"""Inserting events and dead-lettering bad payloads, end to end through the
warehouse tables. Payloads and ids are made up for the tests."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from eventide import schema as S
from eventide.operators import dead_letters as DL
from eventide.operators.ingest import ingest_raw
from eventide.operators.seed import seed_dimensions, seed_events
from eventide.operators.warehouse import Warehouse, append_events, drop_months_before

IDS = '"session_id": "5a0c6a4e-8d0b-4c53-9a39-0d6a3f0f7a11", "user_id": "0e0d5d0c-54c7-4f43-8f0e-5b1f0c1b2a22"'
# Each breaks one rule of its own.
BAD_PAYLOADS = [
    f'{{{IDS}, "event_type": "page_view", "url": "/about", "duration_ms": -3}}',
    f'{{{IDS}, "event_type": "signup", "method": "fax"}}',
    f'{{{IDS}, "event_type": "error", "error_code": 418, "page_url": "/tea"}}',
    f'{{{IDS}, "event_type": "signup", "occurred_at": "yesterday"}}',
    f'{{{IDS}, "event_type": "scroll"}}',
]


def test_ten_seeded_events_insert_ten_rows(spark, tmp_path):
    users, sessions = seed_dimensions(spark, users=5, sessions_per_user=2)
    events = seed_events(spark, sessions, 10)
    counts = append_events(spark, events, str(tmp_path / "events"), sessions, users, str(tmp_path / "staging")).first()
    assert (counts["appended"], counts["repeats"], counts["orphans"]) == (10, 0, 0)
    again = append_events(spark, events, str(tmp_path / "events"), sessions, users, str(tmp_path / "staging2")).first()
    assert again["appended"] == 0
    assert spark.read.parquet(str(tmp_path / "events")).count() == 10


def test_each_bad_payload_adds_one_dead_letter_found_by_json_equality(spark, tmp_path):
    users, sessions = seed_dimensions(spark, users=5, sessions_per_user=2)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    users.write.parquet(wh.path("users"))
    sessions.write.parquet(wh.path("sessions"))
    wh.create_if_absent()
    received = datetime(2026, 4, 22, 12, 0)
    raw = spark.createDataFrame(
        [(i, received, p) for i, p in enumerate(BAD_PAYLOADS)], "feed_offset long, received_at timestamp, raw_json string"
    )
    run = ingest_raw(spark, raw, wh, str(tmp_path / "run"))
    assert run.counts().first()["invalid"] == len(BAD_PAYLOADS)
    dead = wh.dead_letters()
    assert dead.count() == len(BAD_PAYLOADS)
    for payload in BAD_PAYLOADS:
        found = DL.dead_letter_lookup(dead, payload).collect()
        assert [r["raw_json"] for r in found] == [payload]
    assert wh.events().count() == 0


def test_retention_is_idempotent(spark, tmp_path, sf001):
    from eventide.sources.tables import read_table

    spark.sql(f"CREATE DATABASE IF NOT EXISTS retention_check LOCATION '{tmp_path}/db'")
    (
        read_table(spark, sf001, "event_log").select(*S.EVENT_COLUMNS)
        .write.partitionBy("event_month").format("parquet").saveAsTable("retention_check.events")
    )
    cutoff = datetime(2026, 2, 10, tzinfo=timezone.utc)
    dropped = drop_months_before(spark, "retention_check.events", cutoff)
    assert dropped and all(m < date(2026, 2, 1) for m in dropped)
    kept = spark.table("retention_check.events").groupBy("event_month").count().collect()
    assert min(r["event_month"] for r in kept) == date(2026, 2, 1)
    assert drop_months_before(spark, "retention_check.events", cutoff) == []
    for m in dropped:
        assert not (tmp_path / "db" / "events" / f"event_month={m.isoformat()}").exists()
    before = spark.table("retention_check.events").where(F.col("event_month") == date(2026, 2, 1)).count()
    assert before == read_table(spark, sf001, "event_log").where(F.col("event_month") == date(2026, 2, 1)).count()
