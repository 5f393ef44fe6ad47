"""JSON keys with quotes, event types with white space, wide draws, and reference checks that do not shuffle rows."""

import json

from pyspark.sql import functions as F

from eventide.functions.json import json_contains, normal_form
from eventide.operators.dead_letters import repair_event_type_and_currency
from eventide.operators.references import flag_missing
from eventide.operators.seed import draw


def test_keys_with_quotes_are_found(spark):
    df = spark.createDataFrame([(json.dumps({"it's": 1, 'a"b': "x", "c": 2}),), ('{"c": 2}',)], "t string")
    for pattern, hits in (({"it's": 1}, 1), ({'a"b': "x"}, 1), ({"it's": None}, 0), ({"c": 2}, 2)):
        assert df.where(json_contains(F.col("t"), pattern)).count() == hits


def test_numbers_compare_by_exact_value(spark):
    equal = [
        ("123456789012345678", "1.23456789012345678e17"), ("1", "1.0"), ("-0", "0.00e9"), ('{"a":[10,{"b":1e-2}]}', '{ "a" : [1e1, {"b": 0.01}] }'),
        ('{"a":1,"a":2}', '{"a":2.0}'), (r'"\u0041\"\\"', r'"A\u0022\u005c"'), ("1e400", "10E399"), ("x", "x"),
    ]
    unequal = [
        ("1e400", "1e500"), ("123456789012345678", "123456789012345679"), ("0.1", "0.10000000000000000001"), ("1", '"1"'),
        ("10", r'"\u00011e1"'), (r'"\u00011e1"', r'"\u0001\u00011e1"'), ("1 2", "1"), ("x", "x "), ('{"a":1}', '{"a":1} {}'), ("1e99999999999999999999", "1"),
    ]
    df = spark.createDataFrame(equal + unequal, "a string, b string")
    got = [r[0] for r in df.select(normal_form(F.col("a")) == normal_form(F.col("b"))).collect()]
    assert got == [True] * len(equal) + [False] * len(unequal)


def test_event_type_loses_all_white_space_around_it(spark):
    df = spark.createDataFrame([('{"event_type": "\\tClick\\n"}',)], "t string")
    assert json.loads(df.select(repair_event_type_and_currency(F.col("t"))).first()[0]) == {"event_type": "click"}


def test_draws_reach_beyond_32_bits(spark):
    top = spark.range(200).select(F.max(draw(1, "session", F.col("id")))).first()[0]
    assert 2**50 < top < 2**60


def test_few_missing_keys_do_not_shuffle_the_rows(spark):
    rows = spark.range(1000).select((F.col("id") % 10).cast("string").alias("k"), "id")
    flagged = flag_missing(rows, spark.range(8).select(F.col("id").cast("string").alias("k")), "k", "orphan")
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert flagged.where("orphan").count() == 200
