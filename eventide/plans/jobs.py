"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and
returns a lazy DataFrame.

``tables_dir`` holds the stored tables (``web_users``, ``web_sessions``,
``event_log``, ``broken_events``) and the incoming ones (``user_batch``,
``session_batch``, ``raw_events``) as ``<name>.parquet``. Clock-dependent
jobs use :data:`eventide.schema.SAMPLE_AS_OF` unless given another ``as_of``.
"""

from __future__ import annotations

from contextlib import closing
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import constraints as C
from ..operators import dead_letters as DL
from ..operators import validate as V
from ..operators.dimensions import load_sessions as load_sessions_op
from ..operators.dimensions import load_users as load_users_op
from ..operators.ingest import IngestRun, ingest_raw
from ..operators.properties import errors_with_code as errors_with_code_op
from ..operators.properties import read_property_table, write_property_table
from ..operators.seed import seed_events as seed_events_op
from ..operators.seed import seed_month_counts as seed_month_counts_op
from ..operators.summary import refresh_summary, write_summary
from ..operators.upkeep import clear_settled, compact_months, file_counts
from ..operators.upkeep import erase_users as erase_users_op
from ..operators.warehouse import Warehouse, drop_months_before, layout_events, write_events
from ..operators.warehouse import append_events as append_events_op
from ..session import new_run_dir
from ..sources.feed import batch_ends
from ..sources.tables import Tables, read_events_table, read_stream_table
from ..streaming import reports as SR
from ..streaming.ingest import StreamIngest
from . import behaviour as B
from . import reports as R
from . import usage as U
from .completeness import report_completeness as report_completeness_op


# --- reports ---------------------------------------------------------------

def events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.events_by_type(Tables(spark, tables_dir).event_log)


def events_hourly_24h(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    return R.events_hourly_24h(Tables(spark, tables_dir).event_log, as_of)


def events_hourly_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.events_hourly(Tables(spark, tables_dir).event_log)


def events_hourly_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.events_hourly_matrix(Tables(spark, tables_dir).event_log)


def events_hourly_matrix_24h(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    return R.events_hourly_matrix_24h(Tables(spark, tables_dir).event_log, as_of)


def error_rate_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.error_rate_top_users(t.web_users, t.web_sessions, t.event_log)


def error_rate_chart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.error_rate_chart_rows(t.web_users, t.web_sessions, t.event_log)


def user_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.user_error_rates(t.web_users, t.web_sessions, t.event_log)


def type_counts_24h(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    return R.type_counts_last(Tables(spark, tables_dir).event_log, timedelta(hours=24), as_of)


def type_counts_90d(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    return R.type_counts_last(Tables(spark, tables_dir).event_log, timedelta(days=90), as_of)


def type_counts_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.type_counts(Tables(spark, tables_dir).event_log)


def rows_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rows_per_month(Tables(spark, tables_dir).event_log)


def properties_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.properties_contains(Tables(spark, tables_dir).event_log, "page_view", {"url": "/home"})


def latest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_events(Tables(spark, tables_dir).event_log, 100)


def latest_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_dead_letters(Tables(spark, tables_dir).broken_events, 100)


def session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.session_activity(Tables(spark, tables_dir).event_log)


def purchase_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.purchase_revenue_daily(V.typed_events(Tables(spark, tables_dir).event_log))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.conversion_funnel(Tables(spark, tables_dir).event_log)


def error_codes_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.error_codes_by_page(V.typed_events(Tables(spark, tables_dir).event_log))


def active_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return U.active_users_daily(t.web_users, t.web_sessions, t.event_log)


def user_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return U.user_retention_weekly(t.web_users, t.web_sessions, t.event_log)


def signup_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return U.signup_channels(t.web_users, t.web_sessions, t.event_log)


def page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.page_report(Tables(spark, tables_dir).event_log)


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.page_transitions(Tables(spark, tables_dir).event_log)


def platform_error_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return U.platform_error_incidents(t.web_users, t.web_sessions, t.event_log)


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.visits(t.web_users, t.web_sessions, t.event_log)


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.recommend_products(t.web_users, t.web_sessions, t.event_log)


def predict_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.predict_buyers(t.web_users, t.web_sessions, t.event_log)


def report_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_completeness_op(Tables(spark, tables_dir).raw_events)


# --- validation ------------------------------------------------------------

def validate_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_envelope(Tables(spark, tables_dir).raw_events)


def validate_page_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_event_type(Tables(spark, tables_dir).raw_events, "page_view")


def validate_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_event_type(Tables(spark, tables_dir).raw_events, "click")


def validate_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_event_type(Tables(spark, tables_dir).raw_events, "purchase")


def validate_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_event_type(Tables(spark, tables_dir).raw_events, "signup")


def validate_error_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_event_type(Tables(spark, tables_dir).raw_events, "error")


def validate_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_raw_events(Tables(spark, tables_dir).raw_events)


def pack_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.pack_properties(Tables(spark, tables_dir).raw_events)


def typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.typed_events(Tables(spark, tables_dir).event_log)


# --- constraints -----------------------------------------------------------

def user_batch_violations(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    return C.user_batch_violations(Tables(spark, tables_dir).user_batch, as_of)


def event_log_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.event_log_violations(Tables(spark, tables_dir).event_log)


def duplicate_event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.duplicate_event_keys(Tables(spark, tables_dir).event_log)


def duplicate_batch_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.duplicate_batch_keys(t.user_batch, t.web_users, t.session_batch, t.web_sessions)


def orphan_sessions(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.orphan_sessions(t.web_sessions, t.session_batch, t.web_users, t.user_batch, as_of)


def orphan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.orphan_events(t.event_log, t.web_sessions, t.web_users)


def session_user_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.session_user_mismatch(t.event_log, t.web_sessions)


# --- dead letters ----------------------------------------------------------

def dead_letter_lookup(spark: SparkSession, tables_dir: str, payload: str | None = None) -> DataFrame:
    """The stored dead letters equal as JSON to a payload, by default the first
    repeated one, looked up by digest."""
    path = f"{new_run_dir(spark, 'dead-letter-digests')}/dead-letters"
    DL.write_digests(Tables(spark, tables_dir).broken_events, path)
    digested = spark.read.parquet(path)
    return DL.with_digest(digested, DL.first_repeated(digested) if payload is None else DL.payload_digest(spark, payload))


def dead_letter_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DL.dead_letter_repeats(Tables(spark, tables_dir).broken_events)


def dead_letter_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DL.dead_letter_error_summary(Tables(spark, tables_dir).broken_events)


# --- loading and ingestion (these write to a new run folder) ---------------

def _load_dimensions(
    spark: SparkSession, tables_dir: str, run_dir: str, as_of: datetime, owns_events: bool = False
) -> Warehouse:
    """A new warehouse over the stored tables; load the user batch and,
    against the users table that results, the session batch."""
    t = Tables(spark, tables_dir)
    wh = Warehouse.from_tables(spark, tables_dir, f"{run_dir}/warehouse", owns_events)
    users = load_users_op(wh.users(), t.user_batch, as_of)
    users.inserted.write.mode("append").parquet(wh.path("users"))
    users.quarantined.write.mode("append").parquet(f"{run_dir}/quarantine/users")
    sessions = load_sessions_op(wh.sessions(), t.session_batch, wh.users(), as_of)
    sessions.inserted.write.mode("append").parquet(wh.path("sessions"))
    sessions.quarantined.write.mode("append").parquet(f"{run_dir}/quarantine/sessions")
    return wh


def load_users(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    """The users table after inserting the user batch."""
    run_dir = new_run_dir(spark, "load-users")
    t = Tables(spark, tables_dir)
    wh = Warehouse.from_tables(spark, tables_dir, f"{run_dir}/warehouse")
    result = load_users_op(wh.users(), t.user_batch, as_of)
    result.inserted.write.mode("append").parquet(wh.path("users"))
    result.quarantined.write.mode("append").parquet(f"{run_dir}/quarantine/users")
    return wh.users()


def load_sessions(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    """The sessions table after loading users, then sessions."""
    run_dir = new_run_dir(spark, "load-sessions")
    return _load_dimensions(spark, tables_dir, run_dir, as_of).sessions()


def _ingest(spark: SparkSession, tables_dir: str, label: str, as_of: datetime) -> tuple[Warehouse, IngestRun]:
    run_dir = new_run_dir(spark, label)
    wh = _load_dimensions(spark, tables_dir, run_dir, as_of)
    run = ingest_raw(spark, Tables(spark, tables_dir).raw_events, wh, f"{run_dir}/ingest")
    return wh, run


def ingest_raw_events(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    """The events appended by one ingestion run of the raw feed."""
    return _ingest(spark, tables_dir, "ingest", as_of)[1].accepted()


def dead_letter_rows(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    """The dead letters appended by one ingestion run of the raw feed."""
    return _ingest(spark, tables_dir, "ingest", as_of)[1].dead_letters()


def ingest_counts(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    return _ingest(spark, tables_dir, "ingest", as_of)[1].counts()


def events_by_type_after_ingest(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    """The daily run: load users and sessions, ingest the feed, then report
    the traffic mix over the updated events table."""
    wh, _ = _ingest(spark, tables_dir, "daily", as_of)
    return R.events_by_type(wh.events())


def replay_dead_letters(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    """Stored dead letters that pass after repair and are loaded as events."""
    run_dir = new_run_dir(spark, "replay")
    wh = _load_dimensions(spark, tables_dir, run_dir, as_of)
    run = DL.replay_dead_letters(spark, Tables(spark, tables_dir).broken_events, wh, f"{run_dir}/replay")
    return run.accepted()


def clean_dead_letters(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    """Replay the stored dead letters, clear the settled ones from their table
    and list the rest with what is still wrong."""
    run_dir = new_run_dir(spark, "clean-dead-letters")
    wh = _load_dimensions(spark, tables_dir, run_dir, as_of)
    dead = Tables(spark, tables_dir).broken_events
    return clear_settled(dead, DL.replay_dead_letters(spark, dead, wh, f"{run_dir}/replay"), f"{run_dir}/dead-letters")


def erase_users(spark: SparkSession, tables_dir: str, country: str = "JP") -> DataFrame:
    """Carry out deletion requests, here of all users of a country, on a copy
    of the stored tables, as the given ones are only read."""
    run_dir = new_run_dir(spark, "erase-users")
    t, root = Tables(spark, tables_dir), f"{run_dir}/warehouse"
    for name, table in {"users": t.web_users, "sessions": t.web_sessions, "dead_letters": t.broken_events}.items():
        table.write.parquet(f"{root}/{name}")
    write_events(t.event_log, f"{root}/events")
    return erase_users_op(spark, root, t.web_users.where(F.col("country") == country), f"{run_dir}/erased")


def compact_event_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the stored events day by day, as daily loads do, then merge the
    small files that this leaves in each month."""
    run_dir = new_run_dir(spark, "compact")
    events, path = Tables(spark, tables_dir).event_log, f"{run_dir}/events"
    day = F.to_date("occurred_at")
    for (one,) in sorted(events.select(day).distinct().collect()):  # one append per day
        write_events(events.where(day == one), path, rebalance=True)
    before = file_counts(spark, path)
    compact_months(spark, path, f"{run_dir}/merges")
    after = file_counts(spark, path)
    rows = read_events_table(spark, path).groupBy("event_month").agg(F.count(F.lit(1)).alias("rows"))
    return (
        rows.join(before.withColumnRenamed("files", "files_before"), "event_month")
        .join(after.withColumnRenamed("files", "files_after"), "event_month")
        .select("event_month", "rows", "files_before", "files_after")
        .orderBy("event_month")
    )


def append_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the stored events, as one batch, to a new events table."""
    run_dir = new_run_dir(spark, "append")
    t = Tables(spark, tables_dir)
    return append_events_op(
        spark, t.event_log, f"{run_dir}/events", t.web_sessions, t.web_users, f"{run_dir}/staging"
    )


def layout_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events table rewritten for time, type and user lookups."""
    path = f"{new_run_dir(spark, 'layout')}/events"
    layout_events(Tables(spark, tables_dir).event_log, path)
    return read_events_table(spark, path)


def errors_with_code(spark: SparkSession, tables_dir: str, code: str = "500") -> DataFrame:
    """The error events of one code, looked up where properties are stored by field."""
    path = f"{new_run_dir(spark, 'properties')}/events"
    write_property_table(Tables(spark, tables_dir).event_log, path)
    return errors_with_code_op(read_property_table(spark, path), code)


RETENTION_CUTOFF = datetime(2026, 2, 10, tzinfo=S.SAMPLE_AS_OF.tzinfo)

RETENTION_DROP_MONTHS_SQL = """
SELECT event_month, CAST(count(*) AS BIGINT) AS rows
FROM event_log WHERE event_month >= DATE '2026-02-01'
GROUP BY event_month ORDER BY event_month
"""


def _managed_events(spark: SparkSession, tables_dir: str, run_dir: str) -> str:
    """The stored events as a managed, month-partitioned catalog table whose
    files lie in ``warehouse/events`` of the run folder; returns its name."""
    database = "eventide_" + run_dir.rsplit("-", 1)[1]
    spark.sql(f"CREATE DATABASE {database} LOCATION '{run_dir}/warehouse'")
    table = f"{database}.events"
    (
        Tables(spark, tables_dir).event_log.select(*S.EVENT_COLUMNS)
        .sortWithinPartitions("event_month", "occurred_at")
        .write.partitionBy("event_month").format("parquet").saveAsTable(table)
    )
    return table


def _apply_retention(spark: SparkSession, table: str, cutoff: datetime, run_dir: str) -> None:
    """Drop old months and record which ones in ``dropped_months``."""
    dropped = drop_months_before(spark, table, cutoff)
    spark.createDataFrame([(m,) for m in dropped], "event_month date").write.parquet(f"{run_dir}/dropped_months")


def retention_drop_months(spark: SparkSession, tables_dir: str, cutoff: datetime = RETENTION_CUTOFF) -> DataFrame:
    """Load the events into a managed month-partitioned table, drop the
    months wholly before the cutoff, and report the rows of the kept months."""
    run_dir = new_run_dir(spark, "retention")
    table = _managed_events(spark, tables_dir, run_dir)
    _apply_retention(spark, table, cutoff, run_dir)
    return R.rows_per_month(spark.table(table))


def nightly_run(
    spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Load users and sessions, ingest the feed, replay the dead letters that
    were stored before, drop expired months, all on one events table, and
    report where the rows of each remaining month came from."""
    run_dir = new_run_dir(spark, "nightly")
    table = _managed_events(spark, tables_dir, run_dir)
    wh = _load_dimensions(spark, tables_dir, run_dir, as_of, owns_events=True)
    t = Tables(spark, tables_dir)
    ingested = ingest_raw(spark, t.raw_events, wh, f"{run_dir}/ingest")
    replayed = DL.replay_dead_letters(spark, t.broken_events, wh, f"{run_dir}/replay")
    _apply_retention(spark, table, cutoff, run_dir)
    parts = {"stored": t.event_log, "ingested": ingested.accepted(), "replayed": replayed.accepted()}
    report = R.rows_per_month(spark.table(table))
    for name, rows in parts.items():
        report = report.join(rows.groupBy("event_month").agg(F.count(F.lit(1)).alias(name)), "event_month", "left")
    return report.select(
        "event_month", *[F.coalesce(name, F.lit(0)).alias(name) for name in parts], "rows"
    ).orderBy("event_month")


def refresh_daily_summary(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    """Store the daily summary of the events, ingest the feed, then rebuild
    only the summary's days that received events."""
    summary = f"{new_run_dir(spark, 'summary')}/daily"
    write_summary(Tables(spark, tables_dir).event_log, summary)
    wh, run = _ingest(spark, tables_dir, "summary-ingest", as_of)
    return refresh_summary(spark, summary, wh.events(), run.accepted())


def user_error_history(
    spark: SparkSession, tables_dir: str, user_id: str | None = None, as_of: datetime = S.SAMPLE_AS_OF
) -> DataFrame:
    """One user's errors of the last 90 days, looked up in the laid-out events
    table; by default the user with the most errors."""
    events = layout_event_table(spark, tables_dir)
    user_id = user_id or U.busiest_user(events, "error") or ""
    return U.user_history(events, user_id, "error", timedelta(days=90), as_of)


# --- streaming (each run keeps its checkpoint in a new run folder) ---------

def _stream_ingest(spark: SparkSession, tables_dir: str, label: str, as_of: datetime) -> StreamIngest:
    run_dir = new_run_dir(spark, label)
    wh = _load_dimensions(spark, tables_dir, run_dir, as_of)
    ingest = StreamIngest(spark, wh, f"{run_dir}/stream")
    ingest.run_until_done(read_stream_table(spark, tables_dir, "raw_events"))
    return ingest


RUN_COLUMNS = "run long, batches long, input_rows long, accepted long, rejected long, skipped long"


def stream_ingest_raw_events(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    """The raw feed ingested as a stream; the events the stream appended."""
    return _stream_ingest(spark, tables_dir, "stream-ingest", as_of).accepted()


def stream_dead_letter_rows(spark: SparkSession, tables_dir: str, as_of: datetime = S.SAMPLE_AS_OF) -> DataFrame:
    """The raw feed ingested as a stream; the dead letters the stream appended."""
    return _stream_ingest(spark, tables_dir, "stream-ingest", as_of).dead_letters()


def stream_ingest_bounded(
    spark: SparkSession,
    tables_dir: str,
    batch_size: int | None = None,
    total: int | None = None,
    duration_s: float = 0,
    as_of: datetime = S.SAMPLE_AS_OF,
) -> DataFrame:
    """The raw feed ingested in runs of bounded size, one row per run.

    Micro-batches take ``batch_size`` rows in feed order, by default a tenth of
    the feed. A run ends with the batch at which it has written ``total``
    events, by default a quarter of the feed's rows, or taken ``duration_s``; 0
    lifts either limit. Runs follow each other until the feed is used up."""
    run_dir = new_run_dir(spark, "stream-bounded")
    ingest = StreamIngest(spark, _load_dimensions(spark, tables_dir, run_dir, as_of), f"{run_dir}/stream")
    feed = Tables(spark, tables_dir).raw_events
    rows = feed.count()
    ends = batch_ends(feed, batch_size or max(1, -(-rows // 10)))
    total = -(-rows // 4) if total is None else total
    runs = []
    with closing(ingest):
        while (run := ingest.run_bounded(feed, ends, duration_s, total))["batches"]:
            runs.append((len(runs) + 1, *run.values()))
    return spark.createDataFrame(runs, RUN_COLUMNS)


def stream_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream-by-type")
    result = SR.stream_events_by_type(spark, read_stream_table(spark, tables_dir, "event_log"), run_dir)
    return SR.latest_events_by_type(result)


def stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream-hourly")
    result = SR.stream_hourly_counts(spark, read_stream_table(spark, tables_dir, "event_log"), run_dir)
    return SR.current_hourly_counts(result)


def stream_error_rate_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream-top-users")
    t = Tables(spark, tables_dir)
    result = SR.stream_error_rate_top_users(
        spark, read_stream_table(spark, tables_dir, "event_log"), t.web_users, t.web_sessions, run_dir
    )
    return SR.latest_top_users(result)


# --- seeding -----------------------------------------------------------------

SEED_ROWS = 1_000_000


def seed_events(spark: SparkSession, tables_dir: str, n: int = SEED_ROWS, as_of: datetime = S.SAMPLE_AS_OF, seed: int = 42) -> DataFrame:
    """N stand-in events on the stored sessions, written month-partitioned."""
    path = f"{new_run_dir(spark, 'seed')}/events"
    write_events(seed_events_op(spark, Tables(spark, tables_dir).web_sessions, n, as_of, seed), path)
    return read_events_table(spark, path)


def seed_month_counts(spark: SparkSession, tables_dir: str, n: int = SEED_ROWS, as_of: datetime = S.SAMPLE_AS_OF, seed: int = 42) -> DataFrame:
    """Seed N events, then count them per monthly partition."""
    return seed_month_counts_op(seed_events(spark, tables_dir, n, as_of, seed), n)
