"""The Spark validator against the plain statement of the rules, on whole
tables and on hand-made payloads."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventide.operators import validate as V
from eventide.sources.tables import read_table

import plain_validator as P

UID = "0f225f35-4891-4c4f-bd8a-f0078e65da42"
SID = "735d6a5a-9db4-4083-a598-ed1873ef4cf2"
RECEIVED = datetime(2026, 4, 1, 12, 0, 0)


def _spark_results(df):
    rows = V.validated(df).collect()
    out = {}
    for r in rows:
        props = json.loads(r["properties"]) if r["properties"] is not None else None
        out[r["feed_offset"]] = dict(
            valid=r["valid"], event_type=r["event_type"], event_id=r["event_id"], session_id=r["session_id"],
            user_id=r["user_id"], occurred_at=r["occurred_at"], error_fields=list(r["error_fields"]),
            properties=props,
        )
    return out


def _plain_results(rows):
    return {r["feed_offset"]: P.validate(r["raw_json"], r["received_at"]) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_feed_matches_plain_rules(spark, data_root, folder):
    raw = read_table(spark, str(data_root / folder), "raw_events")
    got = _spark_results(raw)
    want = _plain_results(raw.collect())
    assert got.keys() == want.keys()
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diffs, diffs[:3]


def _one(spark, payload, received=RECEIVED):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    df = spark.createDataFrame([(0, received, text)], "feed_offset long, received_at timestamp, raw_json string")
    return _spark_results(df)[0]


def _ev(**fields):
    return {"session_id": SID, "user_id": UID, **fields}


# Payloads below are made up for the tests.
ACCEPT = [
    _ev(event_type="page_view", url="/garden?tab=2", referrer="/", duration_ms=1),
    _ev(event_type="purchase", product_id="seed-mix", amount=0.01, currency="EUR"),
    _ev(event_type="error", error_code="E_TIMEOUT", page_url="/map", message="took too long"),
    _ev(event_type="click", element_id="zoom", page_url="/map"),
    _ev(event_type="signup"),
    _ev(event_type="page_view", url="", duration_ms=0),
    _ev(event_type="page_view", url="/a", duration_ms=5.0),
    _ev(event_type="page_view", url="/a", duration_ms="42"),
    _ev(event_type="purchase", product_id="P1", amount="9900"),
    _ev(event_type="page_view", url="/a", referrer=None),
    _ev(event_type="error", error_code="404", page_url="/x", message=None),
    _ev(event_type="click", element_id="a", page_url="b", unknown_key=[1, 2]),
    " " + json.dumps(_ev(event_type="signup")) + "\n",
]

REJECT = [
    (_ev(event_type="purchase", product_id="seed-mix", amount="0.00"), ["amount"]),
    (_ev(event_type="purchase", amount=-0.01), ["amount", "product_id"]),
    (_ev(event_type=""), ["event_type"]),
    (_ev(event_type="error", message="no code and no page"), ["error_code", "page_url"]),
    ({"event_type": "signup", "method": "email"}, ["session_id", "user_id"]),
    (_ev(event_type=7), ["event_type"]),
    (_ev(event_type="signup") | {"user_id": UID[:-1]}, ["user_id"]),
    (_ev(event_type="signup") | {"session_id": SID + "\n"}, ["session_id"]),
    (_ev(event_type="signup") | {"user_id": UID.replace("-", "") + "\n"}, ["user_id"]),
    (_ev(event_type="signup", occurred_at="2026-04-01T10:00:00Z\n"), ["occurred_at"]),
    (_ev(event_type="page_view", url="/a", duration_ms="5\n"), ["duration_ms"]),
    (_ev(event_type="page_view", url="/a", duration_ms=" 5"), ["duration_ms"]),
    (_ev(event_type="signup", method="github"), ["method"]),
    (_ev(event_type="signup", method="Email"), ["method"]),
    (_ev(event_type="page_view", url="/a", duration_ms=-1), ["duration_ms"]),
    (_ev(event_type="page_view", url="/a", duration_ms=1.5), ["duration_ms"]),
    (_ev(event_type="error", error_code=500, page_url="/x"), ["error_code"]),
    (_ev(event_type="purchase", product_id="P1", amount=5, currency=None), ["currency"]),
    (_ev(event_type="purchase", product_id="P1", amount="NaN"), ["amount"]),
    (_ev(event_type="purchase", product_id="P1", amount="9d"), ["amount"]),
    (_ev(event_type="page_view", url="/a", occurred_at="now"), ["occurred_at"]),
    (_ev(event_type="page_view", url="/a", occurred_at=None), ["occurred_at"]),
    (_ev(event_type="page_view", url=None), ["url"]),
    (_ev(event_type="Click", element_id="a", page_url="b"), ["event_type"]),
    ("{bad", ["raw_json"]),
    ("[1]", ["raw_json"]),
    ("", ["raw_json"]),
    ('{"event_type": "signup"} trailing', ["raw_json"]),
    (json.dumps(_ev(event_type="signup")) + " " + json.dumps(_ev(event_type="signup")), ["raw_json"]),
    (json.dumps(_ev(event_type="signup")) + "}", ["raw_json"]),
    (json.dumps(_ev(event_type="signup")) + "] {}", ["raw_json"]),
    (json.dumps(_ev(event_type="signup")) + ",{}", ["raw_json"]),
]


@pytest.fixture(scope="module")
def cases(spark):
    """Every hand-made payload validated in one job, by position."""
    payloads = ACCEPT + [p for p, _ in REJECT]
    texts = [p if isinstance(p, str) else json.dumps(p) for p in payloads]
    df = spark.createDataFrame(
        [(i, RECEIVED, t) for i, t in enumerate(texts)], "feed_offset long, received_at timestamp, raw_json string"
    )
    return _spark_results(df)


@pytest.mark.parametrize("index", range(len(ACCEPT)))
def test_accepts(cases, index):
    r = cases[index]
    assert r["valid"], (ACCEPT[index], r)
    assert r["error_fields"] == []


@pytest.mark.parametrize("index", range(len(REJECT)))
def test_rejects_with_fields(cases, index):
    r = cases[len(ACCEPT) + index]
    assert not r["valid"]
    assert r["error_fields"] == REJECT[index][1]


def test_defaults_and_packing(spark):
    r = _one(spark, _ev(event_type="purchase", product_id="mug-3", amount=12.5, event_id=UID))
    assert r["properties"] == {"product_id": "mug-3", "amount": 12.5, "currency": "KRW"}
    r = _one(spark, _ev(event_type="page_view", url="/home"))
    assert r["properties"] == {"url": "/home"}
    assert r["occurred_at"] == RECEIVED and r["event_id"] is None
    assert _one(spark, _ev(event_type="signup"))["properties"] == {"method": "email"}


def test_normalises_ids_and_times(spark):
    upper = "{" + UID.upper() + "}"
    r = _one(spark, {"event_type": "signup", "session_id": SID.replace("-", ""), "user_id": upper,
                     "event_id": "urn:uuid:" + UID, "occurred_at": "2026-02-19T11:33:35.419453+09:00"})
    assert r["valid"]
    assert (r["session_id"], r["user_id"], r["event_id"]) == (SID, UID, UID)
    assert r["occurred_at"] == datetime(2026, 2, 19, 2, 33, 35, 419453)
    r = _one(spark, _ev(event_type="signup", occurred_at=1771557556.309))
    assert r["occurred_at"] == datetime(2026, 2, 20, 3, 19, 16, 309000)
    r = _one(spark, _ev(event_type="signup", occurred_at="2026-02-19 11:33:35"))
    assert r["occurred_at"] == datetime(2026, 2, 19, 11, 33, 35)


def test_repeated_key_keeps_last_and_order_does_not_matter(spark):
    a = _one(spark, '{"event_type": "click", "event_type": "signup", "session_id": "%s", "user_id": "%s"}' % (SID, UID))
    assert a["valid"] and a["event_type"] == "signup"
    b = _one(spark, '{"user_id":"%s","method":"kakao","session_id":"%s","event_type":"signup"}' % (UID, SID))
    c = _one(spark, '{ "event_type" : "signup" , "method" : "\\u006bakao", "session_id": "%s", "user_id": "%s" }' % (SID, UID))
    assert b == c


def test_typed_events_reads_properties(spark, sf001):
    events = read_table(spark, sf001, "event_log")
    typed = V.typed_events(events)
    assert typed.count() == events.count()
    rows = typed.where(F.col("event_type") == "purchase").limit(50).collect()
    assert all(r["amount"] is not None and r["url"] is None and r["page_url"] is None for r in rows)
    errs = typed.where(F.col("event_type") == "error").limit(50).collect()
    assert all(r["error_code"] is not None and r["page_url"] is not None for r in errs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_type_validators_and_envelope_match_plain_rules(spark, data_root, folder):
    raw = read_table(spark, str(data_root / folder), "raw_events")
    rows = raw.collect()
    for event_type, rules in V.S.PAYLOAD_RULES.items():
        got = {r["feed_offset"]: r.asDict() for r in V.validate_event_type(raw, event_type).collect()}
        want = {}
        for r in rows:
            obj = P.parse_object(r["raw_json"])
            if obj is None or obj.get("event_type") != event_type:
                continue
            fields, bad = P.payload(obj, event_type)
            want[r["feed_offset"]] = {"feed_offset": r["feed_offset"], **fields, "error_fields": bad}
        assert got == want, event_type
    envelope = {r["feed_offset"]: r.asDict() for r in V.validate_envelope(raw).collect()}
    for r in rows:
        v = P.validate(r["raw_json"], r["received_at"])
        e = envelope[r["feed_offset"]]
        if v["error_fields"] in (["raw_json"], ["event_type"]):
            assert e["error_fields"] == v["error_fields"] and e["event_type"] is None
            continue
        env_errors = [f for f in v["error_fields"] if f in ("event_id", "occurred_at", "session_id", "user_id")]
        assert e["error_fields"] == env_errors
        assert (e["event_type"], e["event_id"], e["session_id"], e["user_id"], e["occurred_at"]) == (
            v["event_type"], v["event_id"], v["session_id"], v["user_id"], v["occurred_at"])
    packed = {r["feed_offset"]: json.loads(r["properties"]) for r in V.pack_properties(raw).collect()}
    want_packed = {r["feed_offset"]: P.validate(r["raw_json"], r["received_at"]) for r in rows}
    assert packed == {k: v["properties"] for k, v in want_packed.items() if v["valid"]}
