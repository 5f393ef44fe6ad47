"""Merging files, deletion requests and clearing settled dead letters."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from eventide import schema as S
from eventide.operators import upkeep
from eventide.operators.upkeep import compact_months, erase_users, file_counts
from eventide.operators.warehouse import write_events
from eventide.plans import jobs
from eventide.sources.tables import read_events_table, read_table


def counts(spark, path):
    return {r.event_month: r.files for r in file_counts(spark, path).collect()}


@pytest.fixture
def small_files(spark, sf0001, tmp_path):
    """An events table made of twelve appends."""
    events = read_table(spark, sf0001, "event_log")
    for i in range(12):
        write_events(events.where(F.abs(F.hash("event_id")) % 12 == i), str(tmp_path / "events"))
    return str(tmp_path / "events"), sorted(spark_rows(events.select(*S.EVENT_COLUMNS)))


def files_of(spark, path):
    return sorted(read_events_table(spark, path).inputFiles())


def test_months_are_merged_once(spark, small_files, tmp_path):
    path, rows = small_files
    before = counts(spark, path)
    assert max(before.values()) == 12
    compact_months(spark, path, str(tmp_path / "state"))
    assert counts(spark, path) == dict.fromkeys(before, 1)
    assert sorted(spark_rows(read_events_table(spark, path).select(*S.EVENT_COLUMNS))) == rows
    merged = files_of(spark, path)
    compact_months(spark, path, str(tmp_path / "state"))
    assert files_of(spark, path) == merged
    # Files larger than the target stay several, and are not merged again.
    month = max(before, key=lambda m: before[m])
    write_events(read_events_table(spark, path).where(F.col("event_month") == month).limit(50), path)
    for _ in range(2):
        compact_months(spark, path, str(tmp_path / "state"), target=20_000)
        assert 1 <= counts(spark, path)[month]
        merged, last = files_of(spark, path), merged
    assert merged == last


@pytest.mark.parametrize("removed", [False, True])
def test_a_stopped_merge_is_finished_without_loss(spark, small_files, tmp_path, monkeypatch, removed):
    path, rows = small_files
    replace = upkeep._replace

    def stopped(spark, month, staged, files):
        if removed:  # Spark has emptied the month when the job stops
            spark.createDataFrame([], read_events_table(spark, path).drop("event_month").schema).write.mode("overwrite").parquet(month)
        raise KeyboardInterrupt

    monkeypatch.setattr(upkeep, "_replace", stopped)
    with pytest.raises(KeyboardInterrupt):
        compact_months(spark, path, str(tmp_path / "state"))
    monkeypatch.setattr(upkeep, "_replace", replace)
    compact_months(spark, path, str(tmp_path / "state"))
    assert sorted(spark_rows(read_events_table(spark, path).select(*S.EVENT_COLUMNS))) == rows
    assert set(counts(spark, path).values()) == {1}


def test_daily_appends_are_merged(spark, sf0001, duck):
    got = jobs.compact_event_months(spark, sf0001).collect()
    events = read_table(spark, sf0001, "event_log")
    days = dict(map(tuple, events.groupBy("event_month").agg(F.countDistinct(F.to_date("occurred_at"))).collect()))
    assert {r.event_month: r.rows for r in got} == dict(map(tuple, events.groupBy("event_month").count().collect()))
    assert all(r.files_before >= days[r.event_month] and r.files_after == 1 for r in got)


def test_erased_users_leave_no_trace(spark, sf001, tmp_path):
    users, sessions, events, dead = (read_table(spark, sf001, n) for n in ("web_users", "web_sessions", "event_log", "broken_events"))
    gone = {r.user_id for r in users.where("country = 'JP'").collect()}
    owner = {r.session_id: r.user_id for r in sessions.collect() if r.user_id in gone}
    names = {i.replace("-", "").lower(): u for i, u in [*owner.items(), *((u, u) for u in gone)]}
    receipt = {u: Counter() for u in gone}
    for u in owner.values():
        receipt[u]["sessions"] += 1
    staying = defaultdict(list)
    for r in events.select(*S.EVENT_COLUMNS).collect():
        hit = {owner.get(r.session_id), r.user_id if r.user_id in gone else None} - {None}
        for u in hit:
            receipt[u]["events"] += 1
        if not hit:
            staying["events"].append(r.event_id)
    for r in dead.collect():
        hit = {names.get(w.replace("-", "").lower()) for w in re.findall("[A-Za-z0-9-]+", r.raw_json)} - {None}
        for u in hit:
            receipt[u]["dead_letters"] += 1
        if not hit:
            staying["dead_letters"].append(r.id)
    got = jobs.erase_users(spark, sf001)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {u: (c["sessions"], c["events"], c["dead_letters"]) for u, c in receipt.items()}

    root = got.inputFiles()[0].split("/erased/")[0] + "/warehouse"
    assert sorted(r.event_id for r in read_events_table(spark, f"{root}/events").collect()) == sorted(staying["events"])
    assert sorted(r.id for r in spark.read.parquet(f"{root}/dead_letters").collect()) == sorted(staying["dead_letters"])
    assert spark.read.parquet(f"{root}/users").count() == users.count() - len(gone)
    assert spark.read.parquet(f"{root}/sessions").count() == sessions.count() - len(owner)
    files = files_of(spark, f"{root}/events")
    again = erase_users(spark, root, users.where("country = 'JP'"), str(tmp_path / "again"))
    assert all(tuple(r)[1:] == (0, 0, 0) for r in again.collect()) and files_of(spark, f"{root}/events") == files


def test_months_without_erased_users_are_untouched(spark, small_files, tmp_path):
    path, _ = small_files
    root = path.rsplit("/", 1)[0]
    events = read_events_table(spark, path)
    user = events.groupBy("user_id").agg(F.countDistinct("event_month").alias("n")).orderBy("n", "user_id").first()[0]
    spark.createDataFrame([(user, "web")], "user_id string, platform string").write.parquet(f"{root}/users")
    spark.createDataFrame([], "session_id string, user_id string").write.parquet(f"{root}/sessions")
    spark.createDataFrame([], S.STORED_DEAD_LETTERS).write.parquet(f"{root}/dead_letters")
    months = {r[0] for r in events.where(F.col("user_id") == user).select("event_month").distinct().collect()}
    before = files_of(spark, path)
    erase_users(spark, root, spark.createDataFrame([(user,)], "user_id string"), str(tmp_path / "run"))
    after = files_of(spark, path)
    touched = {f.split("event_month=")[1][:10] for f in set(before) - set(after)}
    assert touched == {str(m) for m in months} and read_events_table(spark, path).where(F.col("user_id") == user).isEmpty()


def test_settled_dead_letters_are_cleared(spark, sf001):
    dead = {r.id: r for r in read_table(spark, sf001, "broken_events").collect()}
    got = jobs.clean_dead_letters(spark, sf001).collect()
    replayed = {r.id for r in jobs.replay_dead_letters(spark, sf001).collect()}
    left = {r.id for r in got}
    assert len(left) == len(got) and left <= set(dead) and not left & replayed and len(left) < len(dead)
    for r in got:
        assert (r.raw_json, r.received_at) == (dead[r.id].raw_json, dead[r.id].received_at)
        assert r.fields and r.fields == sorted(r.fields)
        assert r.reason == "invalid" or (r.reason == "orphan" and set(r.fields) <= {"session_id", "user_id"})
