"""Seeding, table layout, retention and dead-letter grouping."""

import json
from collections import Counter
from datetime import date, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide import schema as S
from eventide.operators import dead_letters as DL
from eventide.operators.seed import seed_events, seed_month_counts
from eventide.plans import jobs
from eventide.sources.tables import read_table

import plain_validator as P

from compare import spark_rows


def test_seeded_events_are_valid_and_follow_the_weights(spark, sf001):
    n = 40000
    events = seed_events(spark, read_table(spark, sf001, "web_sessions"), n, S.SAMPLE_AS_OF)
    rows = events.collect()
    assert len(rows) == n
    assert len({r["event_id"] for r in rows}) == n
    sessions = {r["session_id"]: r["user_id"] for r in read_table(spark, sf001, "web_sessions").collect()}
    lo = S.SAMPLE_AS_OF.replace(tzinfo=None).timestamp() - 90 * 86400
    types = Counter()
    for r in rows:
        assert sessions[r["session_id"]] == r["user_id"]
        ts = r["occurred_at"].timestamp()
        assert lo <= ts <= S.SAMPLE_AS_OF.replace(tzinfo=None).timestamp() and ts == int(ts)
        assert r["event_month"] == date(r["occurred_at"].year, r["occurred_at"].month, 1)
        props = json.loads(r["properties"])
        fields, bad = P.payload(props, r["event_type"])
        assert not bad and {k: v for k, v in fields.items() if v is not None} == props
        types[r["event_type"]] += 1
    for t, w in {"page_view": 0.60, "click": 0.25, "purchase": 0.05, "signup": 0.05, "error": 0.05}.items():
        assert abs(types[t] / n - w) < 0.01


def test_seeding_does_not_depend_on_partitioning(spark, sf001):
    sessions = read_table(spark, sf001, "web_sessions")
    a = sorted(spark_rows(seed_events(spark, sessions, 5000, S.SAMPLE_AS_OF)))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(spark_rows(seed_events(spark, sessions.repartition(7), 5000, S.SAMPLE_AS_OF)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_seeded_month_shares(spark, sf001):
    n = 200000
    counts = {r["event_month"]: r for r in seed_month_counts(seed_events(spark, read_table(spark, sf001, "web_sessions"), n, S.SAMPLE_AS_OF), n).collect()}
    expected = {date(2026, 1, 1): 9 / 90, date(2026, 2, 1): 28 / 90, date(2026, 3, 1): 31 / 90, date(2026, 4, 1): 22 / 90}
    assert set(counts) == set(expected)
    assert sum(r["rows"] for r in counts.values()) == n
    for m, share in expected.items():
        assert abs(counts[m]["share"] - share) < 0.01


def test_layout_keeps_rows_and_lets_filters_skip_files(spark, sf001):
    cols = list(S.EVENT_COLUMNS)
    events = read_table(spark, sf001, "event_log")
    out = jobs.layout_event_table(spark, sf001)
    assert sorted(spark_rows(out.select(*cols))) == sorted(spark_rows(events.select(*cols)))
    files = [f.replace("file:", "") for f in out.inputFiles()]
    months = {f.split("event_month=")[1].split("/")[0] for f in files}
    assert len(files) > 2 * len(months)
    for f in files:
        times = pq.read_table(f, columns=["occurred_at"], partitioning=None)["occurred_at"].to_pylist()
        assert times == sorted(times)
    # One type, user or day can only lie in some of the files, by their min/max statistics.
    user = events.groupBy("user_id").count().orderBy("count", "user_id").first()[0]
    day = events.where("event_month = '2026-03-01'").agg(F.min("occurred_at")).first()[0].replace(tzinfo=timezone.utc)
    for column, wanted, share in (("event_type", "error", 0.5), ("user_id", user, 0.7), ("occurred_at", day, 0.5)):
        hits = 0
        for f in files:
            meta = pq.read_metadata(f)
            at = meta.schema.names.index(column)
            stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
            hits += min(x.min for x in stats) <= wanted <= max(x.max for x in stats)
        assert 0 < hits < share * len(files), column
    plan = out.where(F.col("user_id") == "x")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,x)]" in plan


def test_retention_drops_whole_old_months(spark, sf001, duck):
    kept = {r["event_month"]: r["rows"] for r in jobs.retention_drop_months(spark, sf001).collect()}
    want = dict(duck.execute(
        "SELECT event_month, count(*) FROM event_log WHERE event_month >= DATE '2026-02-01' GROUP BY 1"
    ).fetchall())
    assert kept == want


def _canon(text):
    """Python's view of JSON equality: parse, and write integral floats as ints."""
    try:
        value = json.loads(text, parse_constant=P._reject_constant)
    except ValueError:
        return "T" + text

    def norm(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        return v

    return "J" + json.dumps(norm(value), sort_keys=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dead_letter_grouping_matches_plain_json_equality(spark, data_root, folder):
    broken = read_table(spark, str(data_root / folder), "broken_events")
    rows = broken.collect()
    groups = {}
    for r in rows:
        groups.setdefault(_canon(r["raw_json"]), []).append(r)
    repeats = sorted(
        (min(x["id"] for x in g), len(g), min(x["received_at"] for x in g), max(x["received_at"] for x in g))
        for g in groups.values() if len(g) > 1
    )
    assert sorted(spark_rows(DL.dead_letter_repeats(broken))) == repeats
    if repeats:
        first = repeats[0][0]
    else:
        first = min(r["id"] for r in rows)
    target = next(g for g in groups.values() if first in {x["id"] for x in g})
    assert [r["id"] for r in DL.dead_letter_lookup(broken).collect()] == sorted(x["id"] for x in target)


def test_lookup_of_a_given_payload_ignores_order_and_spacing(spark):
    # Payloads made up for the test.
    rows = [
        (1, '{"a": 1, "b": "x"}', "e", None),
        (2, '{"b":"x","a":1.0}', "e", None),
        (3, '{"a": 2, "b": "x"}', "e", None),
        (4, "not json", "e", None),
        (5, "not json", "e", None),
    ]
    df = spark.createDataFrame(rows, "id long, raw_json string, error_message string, received_at timestamp")
    assert [r["id"] for r in DL.dead_letter_lookup(df, '{ "b" : "x", "a" : 1 }').collect()] == [1, 2]
    assert [r["id"] for r in DL.dead_letter_lookup(df, "not json").collect()] == [4, 5]
    assert [r["id"] for r in DL.dead_letter_lookup(df).collect()] == [1, 2]


def test_numbers_written_with_exponents_equal_the_same_values(spark):
    # Payloads made up for the test.
    rows = [
        (1, '{"a": 1e2, "b": [2E0, -0.0e0], "c": "1.0"}', "e", None),
        (2, '{"c":"1.0","b":[2,0],"a":100}', "e", None),
        (3, '{"a": 100.0, "b": [2.0, 0], "c": "1.0"}', "e", None),
        (4, '{"a": 100, "b": [2, 0], "c": "1"}', "e", None),
        (5, '{"a": 1.005e2, "b": [2, 0], "c": "1.0"}', "e", None),
        (6, '{"a": "1e2", "b": [2, 0], "c": "1.0"}', "e", None),
        (7, '{"a": 100, "b": [2, 0], "c": "1.0"} {"a": 1}', "e", None),
    ]
    df = spark.createDataFrame(rows, "id long, raw_json string, error_message string, received_at timestamp")
    assert [r["id"] for r in DL.dead_letter_lookup(df).collect()] == [1, 2, 3]
    assert [r["id"] for r in DL.dead_letter_lookup(df, '{"a":100.5,"b":[2,0],"c":"1.0"}').collect()] == [5]
    groups = {_canon(t) for _, t, _, _ in rows}
    assert len(groups) == 5


def test_long_strings_with_many_escapes_group_by_value(spark):
    # Payloads made up for the test: one long string of escaped quotes and
    # backslashes, written once with escapes and once with \u escapes.
    body = 'x\\"y:1.0,' * 20000
    plain = json.dumps({"m": body, "n": 3e0})
    unicode_escaped = '{"n": 3, "m": "' + body.replace("\\", "\\u005c").replace('"', "\\u0022") + '"}'
    rows = [(1, plain, "e", None), (2, unicode_escaped, "e", None), (3, json.dumps({"m": body, "n": 4}), "e", None)]
    df = spark.createDataFrame(rows, "id long, raw_json string, error_message string, received_at timestamp")
    assert _canon(plain) == _canon(unicode_escaped) != _canon(rows[2][1])
    assert [r["id"] for r in DL.dead_letter_lookup(df).collect()] == [1, 2]


def test_seeded_dimensions_are_consistent(spark):
    from eventide.operators.constraints import orphan_events
    from eventide.operators.seed import seed_dimensions

    users, sessions = seed_dimensions(spark, users=500, sessions_per_user=3)
    u, s = users.collect(), sessions.collect()
    assert len({r["user_id"] for r in u}) == 500
    assert len({r["session_id"] for r in s}) == 1500
    assert {r["user_id"] for r in s} == {r["user_id"] for r in u}
    assert {r["platform"] for r in u} <= set(S.PLATFORMS)
    counts = Counter(r["country"] for r in u)
    assert abs(counts["KR"] / 500 - 0.6) < 0.08 and set(counts) <= {"KR", "US", "JP"}
    events = seed_events(spark, sessions, 2000, S.SAMPLE_AS_OF)
    assert orphan_events(events, sessions, users).count() == 0


def test_large_and_small_numbers_compare_by_value(spark):
    from eventide.functions.json import normal_form

    # Made-up payloads: each line holds equal values, and no two lines are equal.
    groups = [
        ['{"a": 1e7}', '{"a":10000000}', '{"a": 1.0E+7}'],
        ["[1e-4, -25e-6]", "[0.0001,-0.000025]"],
        ["[0, -0.0]", "[0e9,0]"],
        ['{"a": "1e7"}'],
        ["[100200300]", "[1.002003e8]"],
        ["[true, null, 0.5]", "[true,null,5e-1]"],
        ["10000000", "1e7"],
    ]
    rows = [(g, t) for g, texts in enumerate(groups) for t in texts]
    out = spark.createDataFrame(rows, "g int, t string").select("g", normal_form(F.col("t")).alias("k")).distinct().collect()
    assert len(out) == len(groups) == len({r.k for r in out})
