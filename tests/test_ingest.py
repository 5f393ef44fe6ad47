"""Ingestion, replay and the daily run against a plain-Python walk over the
same tables, plus the laws that tie their outputs together."""

import json
import re
from datetime import date

import duckdb
import pytest

from eventide.operators.dimensions import LOAD_SESSIONS_SQL, LOAD_USERS_SQL
from eventide.plans import jobs
from eventide.sources.tables import read_table

import plain_validator as P

UUID_RE = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("web_users", "web_sessions", "event_log", "broken_events", "user_batch", "session_batch", "raw_events"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _expected(spark, folder):
    """Status per feed_offset, worked out one raw row at a time."""
    con = _duck(folder)
    users = {r[0] for r in con.execute(LOAD_USERS_SQL).fetchall()}
    sessions = {r[0] for r in con.execute(LOAD_SESSIONS_SQL).fetchall()}
    stored = {(r["event_id"], r["occurred_at"]) for r in read_table(spark, folder, "event_log").collect()}
    seen = set()
    out = {}
    for row in sorted(read_table(spark, folder, "raw_events").collect(), key=lambda r: r["feed_offset"]):
        v = P.validate(row["raw_json"], row["received_at"])
        if not v["valid"]:
            out[row["feed_offset"]] = ("invalid", v)
        elif v["session_id"] not in sessions or v["user_id"] not in users:
            out[row["feed_offset"]] = ("orphaned", v)
        elif v["event_id"] is None:
            out[row["feed_offset"]] = ("accepted", v)
        else:
            key = (v["event_id"], v["occurred_at"])
            if key in stored or key in seen:
                out[row["feed_offset"]] = ("skipped", v)
            else:
                seen.add(key)
                out[row["feed_offset"]] = ("accepted", v)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ingested(request, spark, data_root):
    folder = str(data_root / request.param)
    wh, run = jobs._ingest(spark, folder, "ingest-test", jobs.S.SAMPLE_AS_OF)
    return folder, wh, run, _expected(spark, folder)


def test_every_row_has_the_expected_status(ingested):
    _, _, run, expected = ingested
    got = {r["feed_offset"]: r["status"] for r in run.classified().select("feed_offset", "status").collect()}
    assert got == {k: v[0] for k, v in expected.items()}


def test_accepted_rows_carry_normalised_values(ingested):
    _, _, run, expected = ingested
    rows = run.accepted().collect()
    assert len({(r["event_id"], r["occurred_at"]) for r in rows}) == len(rows)
    for r in rows:
        want = expected[r["feed_offset"]][1]
        assert UUID_RE.match(r["event_id"])
        if want["event_id"] is not None:
            assert r["event_id"] == want["event_id"]
        assert (r["session_id"], r["user_id"], r["event_type"], r["occurred_at"]) == (
            want["session_id"], want["user_id"], want["event_type"], want["occurred_at"])
        assert json.loads(r["properties"]) == want["properties"]
        assert r["event_month"] == date(r["occurred_at"].year, r["occurred_at"].month, 1)


def test_dead_letters_keep_payloads_verbatim(spark, ingested):
    folder, _, run, expected = ingested
    raw = {r["feed_offset"]: r for r in read_table(spark, folder, "raw_events").collect()}
    dead = run.dead_letters().collect()
    assert {d["feed_offset"] for d in dead} == {k for k, v in expected.items() if v[0] in ("invalid", "orphaned")}
    assert len({d["id"] for d in dead}) == len(dead)
    for d in dead:
        assert d["raw_json"] == raw[d["feed_offset"]]["raw_json"]
        assert d["received_at"] == raw[d["feed_offset"]]["received_at"]
        assert d["error_message"]


def test_counts_obey_their_laws(ingested):
    _, wh, run, expected = ingested
    c = run.counts().first()
    assert c["accepted"] + c["rejected"] + c["skipped"] == c["input_rows"] == len(expected)
    assert c["invalid"] + c["orphaned"] == c["rejected"]
    assert c["accepted"] == sum(1 for v in expected.values() if v[0] == "accepted")


def test_sinks_hold_the_stored_rows_plus_the_run(spark, ingested):
    folder, wh, run, _ = ingested
    stored = read_table(spark, folder, "event_log").count()
    assert wh.events().count() == stored + run.accepted().count()
    stored_dead = read_table(spark, folder, "broken_events").count()
    assert wh.dead_letters().count() == stored_dead + run.dead_letters().count()


def test_rerun_gives_the_same_dead_letter_ids(spark, sf001):
    first = {r["feed_offset"]: r["id"] for r in jobs.dead_letter_rows(spark, sf001).collect()}
    second = {r["feed_offset"]: r["id"] for r in jobs.dead_letter_rows(spark, sf001).collect()}
    assert first == second


def test_daily_run_reports_over_the_updated_table(spark, sf001):
    report = jobs.events_by_type_after_ingest(spark, sf001).collect()
    accepted = jobs.ingest_counts(spark, sf001).first()["accepted"]
    assert sum(r["total"] for r in report) == read_table(spark, sf001, "event_log").count() + accepted
    assert [r["total"] for r in report] == sorted((r["total"] for r in report), reverse=True)


def test_replay_loads_repaired_dead_letters(spark, data_root):
    folder = str(data_root / "sf0.01")
    replayed = jobs.replay_dead_letters(spark, folder).collect()
    con = _duck(folder)
    users = {r[0] for r in con.execute(LOAD_USERS_SQL).fetchall()}
    sessions = {r[0] for r in con.execute(LOAD_SESSIONS_SQL).fetchall()}
    stored = {(r["event_id"], r["occurred_at"]) for r in read_table(spark, folder, "event_log").collect()}
    expected, seen = set(), set()
    for row in sorted(read_table(spark, folder, "broken_events").collect(), key=lambda r: r["id"]):
        obj = P.parse_object(row["raw_json"])
        text = row["raw_json"]
        if obj is not None:
            tag = obj.get("event_type")
            if isinstance(tag, str):
                tag = re.sub(r"[- ]", "_", tag.strip().lower())
                obj["event_type"] = "page_view" if tag == "pageview" else tag
            if "currency" in obj and obj["currency"] is None:
                del obj["currency"]
            text = json.dumps(obj)
        v = P.validate(text, row["received_at"])
        if not v["valid"] or v["session_id"] not in sessions or v["user_id"] not in users:
            continue
        key = (v["event_id"], v["occurred_at"])
        if v["event_id"] is not None and (key in stored or key in seen):
            continue
        seen.add(key)
        expected.add(row["id"])
    assert {r["id"] for r in replayed} == expected
    assert expected
