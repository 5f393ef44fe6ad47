"""Streaming ingestion and streamed reports against their batch results,
over several micro-batches, with a failure inside a micro-batch and a
restart from the checkpoint."""

import pytest
from pyspark.sql import functions as F

from eventide import schema as S
from eventide.operators.ingest import EVENT_KEY, laid_out_keys
from eventide.operators.warehouse import Warehouse
from eventide.plans import jobs
from eventide.plans import reports as R
from eventide.session import SESSION_SETTINGS
from eventide.sources.feed import batch_ends
from eventide.sources.tables import read_stream_table, read_table
from eventide.streaming import reports as SR
from eventide.streaming.ingest import StreamIngest

from compare import spark_rows


class FailingOnce(StreamIngest):
    """Stops the query once, after the events of micro-batch 1 are written
    and before its dead letters and commit."""

    failed = False

    def after_events_written(self, batch_id):
        if batch_id == 1 and not FailingOnce.failed:
            FailingOnce.failed = True
            raise RuntimeError("stopped inside a micro-batch")


@pytest.fixture(scope="module")
def split_feed(spark, tmp_path_factory, sf001):
    """The raw feed and event log of the sample, each split into four files."""
    folder = tmp_path_factory.mktemp("split")
    for name in ("raw_events", "event_log"):
        read_table(spark, sf001, name).repartition(4).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_stream_ingest_survives_a_failed_micro_batch(spark, tmp_path, sf001, split_feed):
    batch_wh, batch_run = jobs._ingest(spark, sf001, "batch-for-stream", S.SAMPLE_AS_OF)
    wh = jobs._load_dimensions(spark, sf001, str(tmp_path / "run"), S.SAMPLE_AS_OF)
    state = str(tmp_path / "state")
    first = FailingOnce(spark, wh, state)
    with pytest.raises(Exception):
        first.run_until_done(read_stream_table(spark, split_feed, "raw_events", max_files_per_trigger=1))
    assert FailingOnce.failed
    second = StreamIngest(spark, wh, state)
    second.run_until_done(read_stream_table(spark, split_feed, "raw_events", max_files_per_trigger=1))

    cols = list(S.EVENT_COLUMNS)
    assert sorted(spark_rows(wh.events().select(*cols))) == sorted(spark_rows(batch_wh.events().select(*cols)))
    dead = ["id", "feed_offset", "raw_json", "received_at"]
    assert sorted(spark_rows(wh.dead_letters().select(*dead))) == sorted(spark_rows(batch_wh.dead_letters().select(*dead)))
    assert second.accepted().count() == batch_run.accepted().count()
    staged = spark.read.parquet(second.staged_root)
    assert staged.select("batch").distinct().count() == 4
    # A micro-batch that was staged but never written does not count as appended.
    unwritten = spark.read.parquet(f"{second.staged_root}/batch=0").withColumn("event_id", F.lit("not-written"))
    unwritten.write.parquet(f"{second.staged_root}/batch=99")
    assert second.accepted().count() == batch_run.accepted().count()


def test_stream_reports_equal_batch_reports(spark, tmp_path, sf001, split_feed):
    events = read_table(spark, sf001, "event_log")
    stream = read_stream_table(spark, split_feed, "event_log", max_files_per_trigger=1)
    by_type = SR.stream_events_by_type(spark, stream, str(tmp_path / "by_type"))
    assert spark_rows(SR.latest_events_by_type(by_type)) == spark_rows(R.events_by_type(events))
    assert by_type.history().select("batch_id").distinct().count() == 4

    stream = read_stream_table(spark, split_feed, "event_log", max_files_per_trigger=1)
    hourly = SR.stream_hourly_counts(spark, stream, str(tmp_path / "hourly"))
    assert spark_rows(SR.current_hourly_counts(hourly)) == spark_rows(R.events_hourly(events))

    users, sessions = read_table(spark, sf001, "web_users"), read_table(spark, sf001, "web_sessions")
    stream = read_stream_table(spark, split_feed, "event_log", max_files_per_trigger=1)
    top = SR.stream_error_rate_top_users(spark, stream, users, sessions, str(tmp_path / "top"))
    assert spark_rows(SR.latest_top_users(top)) == spark_rows(R.error_rate_top_users(users, sessions, events))


def test_stream_report_restarts_without_double_counting(spark, tmp_path, sf001, split_feed):
    state = str(tmp_path / "restart")
    first = read_stream_table(spark, split_feed, "event_log", max_files_per_trigger=1)
    SR.stream_events_by_type(spark, first, state)
    again = read_stream_table(spark, split_feed, "event_log", max_files_per_trigger=1)
    result = SR.stream_events_by_type(spark, again, state)
    assert spark_rows(SR.latest_events_by_type(result)) == spark_rows(R.events_by_type(read_table(spark, sf001, "event_log")))


def test_user_totals_rewrite_touched_parts_and_survive_replays(spark, tmp_path):
    users = spark.range(300).selectExpr("'u' || id AS user_id", "'KR' AS country", "'web' AS platform")
    sessions = users.selectExpr("'s' || user_id AS session_id", "user_id")
    rows = spark.range(3000).selectExpr(
        "'su' || (id * id % 300) AS session_id", "IF(id % 7 = 0, 'error', 'click') AS event_type", "id"
    )
    batches = [rows.where("id < 1500"), rows.where("id = 1507"), rows.where("id >= 1500 AND id <> 1507"), rows.where("false")]
    totals = SR.UserTotals(spark, str(tmp_path / "totals"), 10)
    for batch_id, batch in enumerate(batches):
        for _ in range(2):  # the second time as a replay
            standings = totals.add(R.user_error_rates(users, sessions, batch), batch_id)
        so_far = rows.where("false")
        for earlier in batches[: batch_id + 1]:
            so_far = so_far.union(earlier)
        top = R.rank_by_error_rate(standings.drop("part", "batch"))
        assert spark_rows(top) == spark_rows(R.error_rate_top_users(users, sessions, so_far))
        written = [p.name for p in (tmp_path / f"totals/totals/batch_id={batch_id}").glob("part=*")]
        assert len(written) == {1: 1, 3: 0}.get(batch_id, len(written))
    assert len(list((tmp_path / "totals/standings").glob("batch_id=*"))) <= 2


def test_batches_end_at_every_nth_position(spark):
    feed = spark.range(1000).selectExpr("id * id AS feed_offset", "id").repartition(7)
    positions = [i * i for i in range(1000)]
    assert batch_ends(feed, 300) == [positions[i] for i in (299, 599, 899, 999)]
    assert batch_ends(feed, 1) == positions
    assert batch_ends(feed, 5000) == [positions[-1]]
    assert batch_ends(feed.where("false"), 10) == []


def test_bounded_runs_add_up_to_one_ingestion(spark, sf0001):
    rows = read_table(spark, sf0001, "raw_events").count()
    runs = jobs.stream_ingest_bounded(spark, sf0001).collect()
    assert [r.run for r in runs] == list(range(1, len(runs) + 1)) and len(runs) > 1
    assert sum(r.batches for r in runs) == 10
    batch, total = -(-rows // 10), -(-rows // 4)
    for r in runs:
        assert r.accepted + r.rejected + r.skipped == r.input_rows
        assert r.input_rows in (r.batches * batch, rows - batch * (10 - r.batches))
        assert r is runs[-1] or r.accepted >= total > r.accepted - batch
    whole = jobs.ingest_counts(spark, sf0001).first()
    for name in ("input_rows", "accepted", "rejected", "skipped"):
        assert sum(r[name] for r in runs) == whole[name]


def test_a_run_stops_when_its_time_is_up_and_the_next_goes_on(spark, tmp_path, sf0001):
    wh = Warehouse.from_tables(spark, sf0001, str(tmp_path / "timed"))
    ingest = StreamIngest(spark, wh, str(tmp_path / "timed-state"))
    assert ingest.accepted().count() == 0
    feed, before = read_table(spark, sf0001, "raw_events"), wh.events().count()
    ends = batch_ends(feed, -(-feed.count() // 3))
    assert ingest.run_bounded(feed, ends, duration_s=0.001)["batches"] == 1
    # A new object takes up the checkpoint.
    again = StreamIngest(spark, wh, str(tmp_path / "timed-state"))
    assert again.run_bounded(feed, ends)["batches"] == 2
    assert again.run_bounded(feed, ends)["batches"] == 0
    assert again.accepted().count() == wh.events().count() - before
    assert spark.read.parquet(again.staged_root).count() == feed.count()


def test_bounded_batches_share_one_reading_of_the_stored_events(spark, tmp_path, sf0001, monkeypatch):
    reads, stored = [], Warehouse._stored
    monkeypatch.setattr(Warehouse, "_stored", lambda self, name: reads.append(name) or stored(self, name))
    # So that a small batch is dealt out too.
    monkeypatch.setitem(SESSION_SETTINGS, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    wh = Warehouse.from_tables(spark, sf0001, str(tmp_path / "shared"))
    ingest = StreamIngest(spark, wh, str(tmp_path / "shared-state"))
    feed = read_table(spark, sf0001, "raw_events")
    try:
        ends = batch_ends(feed, -(-feed.count() // 3))
        assert ingest.run_bounded(feed, ends, total=1)["batches"] == 1
        assert ingest.run_bounded(feed, ends)["batches"] == 2
        assert reads.count("event_log") == 1
        keys = ingest.stored_keys
        assert keys.storageLevel.useDisk
        ingest.close()
        assert not keys.storageLevel.useDisk
        # The rows of a batch come from one file, and several tasks validate them.
        assert feed.select(F.input_file_name()).distinct().count() == 1
        assert len(list((tmp_path / "shared-state/validated/batch=0").glob("part-*"))) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")


def test_a_batch_meets_laid_out_keys_where_they_are(spark, sf001):
    events = read_table(spark, sf001, "event_log")
    stored = laid_out_keys(events.where("event_type <> 'click'"))
    new = events.select(*EVENT_KEY).distinct().join(stored.hint("merge"), EVENT_KEY, "left_anti")
    clicks = events.where("event_type = 'click'").select(*EVENT_KEY).distinct()
    assert sorted(spark_rows(new)) == sorted(spark_rows(clicks.join(events.where("event_type <> 'click'"), EVENT_KEY, "left_anti")))
    plan = new._jdf.queryExecution().executedPlan().toString()
    stored_side = plan.split("InMemoryTableScan")[0].split("FileScan")[-1]
    assert "SortMergeJoin" in plan and "Exchange" not in stored_side and "Sort [" not in stored_side
    stored.unpersist()


def test_hourly_snapshots_do_not_pile_up(spark, tmp_path, sf001, split_feed):
    stream = read_stream_table(spark, split_feed, "event_log", max_files_per_trigger=1)
    result = SR.stream_hourly_counts(spark, stream, str(tmp_path / "hourly"))
    assert result.batch_ids() == [2, 3]
    assert spark_rows(SR.current_hourly_counts(result)) == spark_rows(R.events_hourly(read_table(spark, sf001, "event_log")))
