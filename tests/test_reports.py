"""Reports against their DuckDB statements on the sample tables."""

import pytest
from pyspark.sql import functions as F

from eventide import schema as S
from eventide.operators.summary import events_of_days
from eventide.operators.warehouse import write_events
from eventide.plans import jobs
from eventide.plans import reports as R
from eventide.sources.tables import read_events_table, read_table

from compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("events_by_type", R.EVENTS_BY_TYPE_SQL),
    ("events_hourly_24h", R.EVENTS_HOURLY_24H_SQL),
    ("events_hourly_all", R.EVENTS_HOURLY_ALL_SQL),
    ("events_hourly_matrix", R.EVENTS_HOURLY_MATRIX_SQL),
    ("events_hourly_matrix_24h", R.EVENTS_HOURLY_MATRIX_24H_SQL),
    ("error_rate_top_users", R.ERROR_RATE_TOP_USERS_SQL),
    ("error_rate_chart_rows", R.ERROR_RATE_CHART_ROWS_SQL),
    ("type_counts_24h", R.TYPE_COUNTS_24H_SQL),
    ("type_counts_90d", R.TYPE_COUNTS_90D_SQL),
    ("type_counts_all", R.TYPE_COUNTS_ALL_SQL),
    ("rows_per_month", R.ROWS_PER_MONTH_SQL),
    ("properties_contains", R.PROPERTIES_CONTAINS_SQL),
    ("latest_events", R.LATEST_EVENTS_SQL),
    ("latest_dead_letters", R.LATEST_DEAD_LETTERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, duck, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(spark_rows(df), duck_rows(duck, sql))


def test_user_error_rates_unordered(spark, duck, sf001):
    df = jobs.user_error_rates(spark, sf001)
    assert_same_rows(spark_rows(df), duck_rows(duck, R.USER_ERROR_RATES_SQL), ordered=False)
    total = sum(r[3] for r in spark_rows(df))
    counted = duck.execute(
        "SELECT count(*) FROM event_log e JOIN web_sessions s USING (session_id) "
        "JOIN web_users u ON u.user_id = s.user_id"
    ).fetchone()[0]
    assert total == counted


def test_half_up_rounding_is_exact(spark):
    from pyspark.sql import functions as F

    from eventide.functions.columns import pct_half_up

    pairs = [(23, 80), (1, 3), (2, 3), (1, 8), (3, 8), (0, 5), (7, 7), (1, 2000), (1, 1999), (5, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(pct_half_up(F.col("n"), F.col("d"))).collect()]
    from decimal import ROUND_HALF_UP, Decimal

    want = [
        None if d == 0 else float((Decimal(100) * n / Decimal(d)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        for n, d in pairs
    ]
    assert got == want
    assert got[0] == 28.8


def test_time_bounded_reports_prune_months(spark, tmp_path, sf001):
    from eventide.sources.tables import read_events_table, read_table

    path = str(tmp_path / "events")
    read_table(spark, sf001, "event_log").write.partitionBy("event_month").parquet(path)
    events = read_events_table(spark, path)
    from datetime import timedelta

    plan = R.type_counts_last(events, timedelta(hours=24), S.SAMPLE_AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_month" in plan
    assert "event_month#" in plan and "2026-04-01" in plan
    counts = {r["event_type"]: r["count"] for r in R.type_counts_last(events, timedelta(hours=24), S.SAMPLE_AS_OF).collect()}
    flat = {r["event_type"]: r["count"] for r in jobs.type_counts_24h(spark, sf001).collect()}
    assert counts == flat


def _months_read(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "PartitionFilters" in line and "event_month" in line.split("PartitionFilters")[1]]


def test_latest_events_read_the_newest_months_only(spark, sf001, tmp_path):
    stored = read_table(spark, sf001, "event_log")
    write_events(stored, str(tmp_path / "events"))
    events = read_events_table(spark, str(tmp_path / "events"))
    for k in (1, 100, 5000):
        latest = R.latest_events(events, k)
        assert _months_read(latest)
        expected = stored.orderBy(F.desc("occurred_at"), "event_id", "session_id", "user_id", "event_type", "properties").limit(k)
        assert spark_rows(latest) == spark_rows(expected.select(*latest.columns))
    assert R.latest_events(events, 10**6).count() == stored.count()


def test_a_summary_refresh_reads_the_changed_months_only(spark, sf001, tmp_path):
    stored = read_table(spark, sf001, "event_log")
    write_events(stored, str(tmp_path / "events"))
    events = read_events_table(spark, str(tmp_path / "events"))
    appended = stored.where("event_month = '2026-03-01'").limit(3)
    days = {r[0] for r in appended.select(F.to_date("occurred_at")).distinct().collect()}
    changed = events_of_days(events, appended)
    assert _months_read(changed)
    assert changed.count() == stored.where(F.to_date("occurred_at").isin(*days)).count()
