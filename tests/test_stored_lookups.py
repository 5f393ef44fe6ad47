"""Lookups in tables stored for them: properties by field, dead letters by digest."""

import duckdb
import pytest
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.operators import dead_letters as DL
from eventide.operators import properties as P
from eventide.plans import jobs
from eventide.sources.tables import Tables, read_table

from compare import assert_same_rows, duck_rows, spark_rows


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_errors_with_code(spark, data_root, part):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW event_log AS SELECT * FROM read_parquet('{data_root}/{part}/event_log.parquet')")
    got = spark_rows(jobs.errors_with_code(spark, str(data_root / part)))
    assert got
    assert_same_rows(got, duck_rows(con, P.ERRORS_WITH_CODE_SQL), ordered=False)


def test_a_property_lookup_reads_the_named_field_only(spark, sf001, tmp_path):
    events = read_table(spark, sf001, "event_log")
    P.write_property_table(events, str(tmp_path / "events"))
    table = P.read_property_table(spark, str(tmp_path / "events"))
    found = P.with_properties(table, "page_view", {"url": "/home"}).agg(F.count(F.lit(1)))
    assert "ReadSchema: struct<event_type:string,fields:struct<0:variant,1:string>>" in plan_of(found)
    assert found.first()[0] == jobs.properties_contains(spark, sf001).first()["rows"] > 0


def test_property_values_compare_by_kind(spark, tmp_path):
    # Made up for the test, broken texts included.
    texts = [
        '{"a":"1","b":true}', '{"a":1}', '{"a":1.0,"b":"true"}', '{"a":null}', '{"b":1}', '{"a":[1]}', '{"a":{"a":1}}',
        "[1]", "nonsense", None, "", '{"a":1} {"a":1}', '{"it\'s":1}', '{"a":12345678901234567890123}', '{"a":"1","a":2}',
    ]
    patterns = [{"a": "1"}, {"a": 1}, {"a": None}, {"b": True}, {"b": "true"}, {"a": 1, "b": "true"}, {"it's": 1}, {"a": 2}, {}]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "event_id string, properties string").selectExpr(
        "event_id", "'s' AS session_id", "'u' AS user_id", "'click' AS event_type",
        "TIMESTAMP'2026-04-01' AS occurred_at", "properties", "DATE'2026-04-01' AS event_month",
    )
    P.write_property_table(rows, str(tmp_path / "events"))
    table = P.read_property_table(spark, str(tmp_path / "events"))
    for pattern in patterns:
        stored = {r.event_id for r in P.with_properties(table, "click", pattern).collect()}
        assert stored == {r.event_id for r in rows.where(J.json_contains(F.col("properties"), pattern)).collect()}, pattern
    assert {r.event_id for r in P.with_properties(table, "click", {"a": 1}).collect()} == {"1", "2"}


def test_dead_letters_by_digest(spark, sf001, tmp_path):
    dead = Tables(spark, sf001).broken_events
    assert_same_rows(spark_rows(jobs.dead_letter_lookup(spark, sf001)), spark_rows(DL.dead_letter_lookup(dead)))
    payload = dead.where("raw_json IS NOT NULL").orderBy(F.desc("id")).first().raw_json
    by_digest = jobs.dead_letter_lookup(spark, sf001, payload)
    assert_same_rows(spark_rows(by_digest), spark_rows(DL.dead_letter_lookup(dead, payload)))
    plan = plan_of(by_digest)
    assert "EqualTo(digest," in plan and "parse_json" not in plan.lower()
    DL.write_digests(dead.limit(0), str(tmp_path / "none"))
    none = spark.read.schema("id long, raw_json string, error_message string, received_at timestamp, digest string").parquet(str(tmp_path / "none"))
    assert DL.with_digest(none, DL.first_repeated(none)).count() == 0
