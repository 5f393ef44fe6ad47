"""Typed validation of raw JSON event payloads.

A raw payload is one flat JSON object: the envelope (``event_id``,
``session_id``, ``user_id``, ``event_type``, ``occurred_at``) and the fields
of its type side by side. Validation is a set of column expressions over a
DataFrame of payloads, so it runs the same on a table or a stream, needs no
shuffle and never stops on a bad row: every row leaves with an
``error_fields`` array, empty when the payload is valid.

Rules:

* The text must be one JSON object, else only ``raw_json`` is reported. A
  repeated key keeps its last value; unknown keys are ignored.
* ``event_type`` must be the exact text of one of the five types, else only
  ``event_type`` is reported.
* ``session_id`` and ``user_id`` are required and ``event_id`` optional; each
  must be a UUID text (32 hex digits, plain or 8-4-4-4-12, optionally braced
  or prefixed ``urn:uuid:``, any case) and is stored lower-case hyphenated.
* ``occurred_at`` is ISO 8601 text (no offset means UTC) or a JSON number of
  epoch seconds; absent means the arrival time. An explicit null fails.
* Payload fields follow :data:`eventide.schema.PAYLOAD_RULES`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import json as J
from ..functions.columns import (
    DECIMAL_TEXT_PATTERN,
    ISO_TIME_PATTERN,
    UUID_PATTERN,
    WHOLE_TEXT_PATTERN,
    canonical_uuid,
)

_UUID_FIELDS = (("event_id", False), ("session_id", True), ("user_id", True))
_ENVELOPE = ("event_id", "session_id", "user_id", "occurred_at")
_INF = float("inf")

# The payload fields of a type take numbered slots, in the order of its rules.
# A row is checked once per slot, so it costs as many checks as a type has
# fields at most, not one for every field of every type.
SLOTS: list[dict[str, S.FieldRule]] = [
    {t: rules[i] for t, rules in S.PAYLOAD_RULES.items() if i < len(rules)}
    for i in range(max(map(len, S.PAYLOAD_RULES.values())))
]


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _whole_from_number(value: Column) -> Column:
    as_double = J.as_type(value, "double")
    whole = ~F.isnan(as_double) & (F.abs(as_double) != F.lit(_INF)) & (as_double == F.floor(as_double))
    return F.when(whole, J.as_type(value, "bigint"))


def _by_type(values: dict[str, Column], event_type: Column) -> Column:
    """The value given for a row's type; null for other types."""
    out = F.lit(None)
    for t, value in values.items():
        out = F.when(event_type == t, value).otherwise(out)
    return out


def _slot_field(parsed: Column, slot: dict[str, S.FieldRule], event_type: Column) -> Column:
    """The JSON value of a slot's field as a variant; SQL null when absent."""
    return _by_type({t: J.field(parsed, rule.name) for t, rule in slot.items()}, event_type)


def _typed(kind_of_rule: str, value: Column, kind: Column, text: Column) -> Column:
    """A payload value read by a kind of rule; null unless it has that form."""
    if kind_of_rule == "whole":
        return F.when(kind == "number", _whole_from_number(value)).when(
            (kind == "string") & text.rlike(WHOLE_TEXT_PATTERN), text.try_cast("bigint")
        )
    if kind_of_rule == "amount":
        amount = F.when(kind == "number", J.as_type(value, "double")).when(
            (kind == "string") & text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double")
        )
        return F.when(~F.isnan(amount) & (amount != F.lit(_INF)), amount)
    return F.when(kind == "string", text)


def _passes(rule: S.FieldRule, typed: Column) -> Column:
    """Whether a value that is neither absent nor null keeps its rule."""
    if rule.kind == "choice":
        return typed.isin(*rule.choices)
    if rule.kind == "amount":
        return typed > 0
    return typed >= rule.minimum if rule.minimum is not None else typed.isNotNull()


def _slot_columns(i: int) -> list[Column]:
    """Slot ``i`` checked (``_ok<i>``) and typed, one column ``_<Spark type><i>``
    for each type that its fields have. A value that fails is null; an absent
    one takes its default."""
    slot, tag = SLOTS[i], F.col("_tag")
    value, kind, text = F.col(f"_f{i}"), F.col(f"_k{i}"), F.col(f"_s{i}")
    typed = {rule.kind: _typed(rule.kind, value, kind, text) for rule in slot.values()}
    ok = (
        F.when(kind == "absent", ~tag.isin(*[t for t, r in slot.items() if r.required]))
        .when(kind == "null", tag.isin(*[t for t, r in slot.items() if r.nullable]))
        .otherwise(F.coalesce(_by_type({t: _passes(r, typed[r.kind]) for t, r in slot.items()}, tag), F.lit(False)))
    )
    out = [F.coalesce(ok, F.lit(True)).alias(f"_ok{i}")]
    for spark_type in sorted({r.spark_type for r in slot.values()}):
        own = {t: r for t, r in slot.items() if r.spark_type == spark_type}
        defaults = _by_type({t: F.lit(r.default) for t, r in own.items() if r.default is not None}, tag)
        kept = F.when(ok, _by_type({t: typed[r.kind] for t, r in own.items()}, tag))
        out.append(F.when(kind == "absent", defaults).otherwise(kept).cast(spark_type).alias(f"_{spark_type}{i}"))
    return out


def _value_of(event_type: str, rule: S.FieldRule) -> Column:
    """The typed value of a payload field on rows of its type."""
    slot = S.PAYLOAD_RULES[event_type].index(rule)
    return F.col(f"_{rule.spark_type}{slot}").alias(rule.name)


def _sorted_failures(pairs: list[tuple[str, Column]]) -> Column:
    """Sorted names whose check is false."""
    names = sorted(pairs)
    return F.array_compact(F.array(*[F.when(~ok, F.lit(n)) for n, ok in names]))


def _computed_once(rows: DataFrame, kept: list[str], made: list[Column | str]) -> DataFrame:
    """The columns ``kept`` and ``made``, with a border below which no later
    filter moves. Spark would otherwise copy the expressions behind a filtered
    column into the filter, once for every time they refer to each other."""
    one = F.explode(F.array(F.struct(*made))).alias("_made")
    return rows.select(*[_c(c) for c in kept], one).select(*[_c(c) for c in kept], "_made.*")


def parsed_payloads(raw: DataFrame, text: str = "raw_json", arrival: str = "received_at") -> DataFrame:
    """The payloads with every envelope and payload field checked and typed.

    Adds, besides the input columns: ``event_type``, ``event_id``,
    ``session_id``, ``user_id``, ``occurred_at`` (null unless they pass) with
    their checks ``_ok_<field>``, the slots of the payload fields, ``_object``
    and ``_tag_ok``. The JSON text is parsed once per row.
    """
    src = raw.select("*", J.marked_pair(_c(text)).alias("_pair"))
    obj = J.is_object_text(_c(text)) & J.is_single(_c(text), F.col("_pair"))
    src = src.select("*", F.coalesce(obj, F.lit(False)).alias("_object"), J.first_of(F.col("_pair")).alias("_v"))
    tag = F.when(F.col("_object"), J.as_type(J.field(F.col("_v"), "event_type"), "string"))
    src = src.select("*", F.when(tag.isin(*S.EVENT_TYPES), tag).alias("_tag"))
    # Variant values and their JSON kinds, once per field, on rows with a valid tag.
    fields = {f"_{n}": F.when(F.col("_tag").isNotNull(), J.field(F.col("_v"), n)) for n in _ENVELOPE}
    fields |= {str(i): _slot_field(F.col("_v"), slot, F.col("_tag")) for i, slot in enumerate(SLOTS)}
    step = src.select("*", *[value.alias(f"_f{n}") for n, value in fields.items()])
    step = step.select(
        "*",
        *[J.kind(F.col(f"_f{n}")).alias(f"_k{n}") for n in fields],
        *[J.as_type(F.col(f"_f{n}"), "string").alias(f"_s{n}") for n in fields],
    )

    cols: list[Column] = []
    for name, required in _UUID_FIELDS:
        k, s = F.col(f"_k_{name}"), F.col(f"_s_{name}")
        good = (k == "string") & s.rlike(UUID_PATTERN)
        ok = F.when(k == "absent", F.lit(not required)).otherwise(F.coalesce(good, F.lit(False)))
        cols += [F.when(good, canonical_uuid(s)).alias(f"_val_{name}"), ok.alias(f"_ok_{name}")]

    k, v, s = F.col("_k_occurred_at"), F.col("_f_occurred_at"), F.col("_s_occurred_at")
    from_text = F.when((k == "string") & s.rlike(ISO_TIME_PATTERN), s.try_cast("timestamp"))
    micros = F.try_multiply(J.as_type(v, "decimal(20,6)"), F.lit(1000000)).try_cast("bigint")
    from_number = F.when(k == "number", F.timestamp_micros(micros))
    ts = F.coalesce(from_text, from_number)
    ts_ok = F.when(k == "absent", F.lit(True)).otherwise(ts.isNotNull())
    cols += [
        F.when(k == "absent", _c(arrival)).otherwise(ts).alias("_val_occurred_at"),
        ts_ok.alias("_ok_occurred_at"),
    ]

    for i in range(len(SLOTS)):
        cols += _slot_columns(i)

    tagged = F.col("_tag").isNotNull()
    step = _computed_once(step, raw.columns, ["_object", tagged.alias("_tag_ok"), F.col("_tag").alias("event_type"), *cols])
    return step.withColumns({n: F.when(F.col("_tag_ok") & F.col(f"_ok_{n}"), F.col(f"_val_{n}")) for n in _ENVELOPE})


def _envelope_errors() -> Column:
    fields = ["event_id", "occurred_at", "session_id", "user_id"]
    checked = _sorted_failures([(n, F.col(f"_ok_{n}")) for n in fields])
    return (
        F.when(~F.col("_object"), F.array(F.lit("raw_json")))
        .when(~F.col("_tag_ok"), F.array(F.lit("event_type")))
        .otherwise(checked)
    )


def _payload_errors() -> Column:
    """Names of the payload fields that fail, unsorted."""
    names = [_by_type({t: F.lit(rule.name) for t, rule in slot.items()}, F.col("event_type")) for slot in SLOTS]
    return F.array_compact(F.array(*[F.when(~F.col(f"_ok{i}"), name) for i, name in enumerate(names)]))


def _all_errors() -> Column:
    return F.when(F.col("_tag_ok"), F.array_sort(F.concat(_envelope_errors(), _payload_errors()))).otherwise(_envelope_errors())


def validate_envelope(raw: DataFrame, key: str = "feed_offset") -> DataFrame:
    """Type tag and envelope of every payload, identifiers and time normalised."""
    p = parsed_payloads(raw)
    return p.select(key, "event_type", *_ENVELOPE, _envelope_errors().alias("error_fields"))


def validate_event_type(raw: DataFrame, event_type: str, key: str = "feed_offset") -> DataFrame:
    """The payload fields of the rows tagged ``event_type``, checked and typed;
    envelope fields are not checked here."""
    rules = S.PAYLOAD_RULES[event_type]
    p = parsed_payloads(raw).where(F.col("_tag_ok") & (F.col("event_type") == event_type))
    return p.select(key, *[_value_of(event_type, r) for r in rules], F.array_sort(_payload_errors()).alias("error_fields"))


def validated(raw: DataFrame, text: str = "raw_json", arrival: str = "received_at") -> DataFrame:
    """Every input column plus ``valid``, ``error_fields``, the normalised
    envelope and the packed ``properties`` text (null unless valid)."""
    p = parsed_payloads(raw, text, arrival)
    out = p.withColumn("error_fields", _all_errors())
    valid = F.size("error_fields") == 0
    return out.select(
        *raw.columns, valid.alias("valid"), "event_type", *_ENVELOPE, F.when(valid, _properties()).alias("properties"), "error_fields"
    )


def _properties() -> Column:
    """Properties text of a valid row: the fields of its type, nulls left out."""
    packed = {t: F.to_json(F.struct(*[_value_of(t, r) for r in rules]), {"ignoreNullFields": "true"}) for t, rules in S.PAYLOAD_RULES.items()}
    return _by_type(packed, F.col("event_type"))


def validate_raw_events(raw: DataFrame, key: str = "feed_offset") -> DataFrame:
    v = validated(raw)
    return v.select(key, "valid", "event_type", "event_id", "session_id", "user_id", "occurred_at", "error_fields")


def pack_properties(raw: DataFrame, key: str = "feed_offset") -> DataFrame:
    """Properties text, as the events table stores it, of every valid payload."""
    return validated(raw).where("valid").select(key, "event_type", "properties")


def typed_events(events: DataFrame) -> DataFrame:
    """Stored events with their properties read into one typed column per
    payload field. A field is null when absent, null, of the wrong JSON type
    or not a field of the row's type."""
    text, event_type = F.col("properties"), F.col("event_type")
    parsed = events.select(*S.EVENT_COLUMNS, J.marked_pair(text).alias("_pair"))
    whole = J.is_object_text(text) & J.is_single(text, F.col("_pair"))
    parsed = parsed.withColumn("_v", F.when(whole, J.first_of(F.col("_pair"))))
    step = parsed.select("*", *[_slot_field(F.col("_v"), slot, event_type).alias(f"_f{i}") for i, slot in enumerate(SLOTS)])
    kinds = [J.kind(F.col(f"_f{i}")).alias(f"_k{i}") for i in range(len(SLOTS))]
    step = _computed_once(step, S.EVENT_COLUMNS, [*[f"_f{i}" for i in range(len(SLOTS))], *kinds])

    def read(spark_type: str, value: Column, kind: Column) -> Column:
        if spark_type == "string":
            return F.when(kind == "string", J.as_type(value, "string"))
        return F.when(kind == "number", _whole_from_number(value) if spark_type == "bigint" else J.as_type(value, "double"))

    places = {r.name: {} for rules in S.PAYLOAD_RULES.values() for r in rules}
    for i, slot in enumerate(SLOTS):
        for t, rule in slot.items():
            places[rule.name][t] = read(rule.spark_type, F.col(f"_f{i}"), F.col(f"_k{i}"))
    values = [_by_type(places[n], event_type).alias(n) for n in S.TYPED_PAYLOAD_COLUMNS]
    return step.select("event_id", "session_id", "user_id", "event_type", "occurred_at", "event_month", *values)


def _typed_sql() -> str:
    cols = []
    for n in S.TYPED_PAYLOAD_COLUMNS:
        owners = {t: r for t, rules in S.PAYLOAD_RULES.items() for r in rules if r.name == n}
        rule = next(iter(owners.values()))
        types = ", ".join(f"'{t}'" for t in owners)
        jt = f"json_type(p, '$.{n}')"
        if rule.kind == "whole":
            value = (
                f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(p, '$.{n}') AS BIGINT) "
                f"WHEN {jt} = 'DOUBLE' AND CAST(json_extract(p, '$.{n}') AS DOUBLE) = "
                f"floor(CAST(json_extract(p, '$.{n}') AS DOUBLE)) THEN CAST(CAST(json_extract(p, '$.{n}') AS DOUBLE) AS BIGINT) END"
            )
        elif rule.kind == "amount":
            value = f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(p, '$.{n}') AS DOUBLE) END"
        else:
            value = f"CASE WHEN {jt} = 'VARCHAR' THEN json_extract_string(p, '$.{n}') END"
        cols.append(f"CASE WHEN event_type IN ({types}) THEN {value} END AS {n}")
    return (
        "SELECT event_id, session_id, user_id, event_type, occurred_at, event_month,\n       "
        + ",\n       ".join(cols)
        + "\nFROM (SELECT *, CASE WHEN json_type(try_cast(properties AS JSON)) = 'OBJECT' "
        "THEN try_cast(properties AS JSON) END AS p FROM event_log)"
    )


TYPED_EVENTS_SQL = _typed_sql()


PURCHASE_REVENUE_DAILY_SQL = f"""
SELECT CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day, currency, CAST(count(*) AS BIGINT) AS purchases,
       CAST(round(sum(CAST(amount AS DECIMAL(28, 6))), 2) AS DOUBLE) AS revenue
FROM ({TYPED_EVENTS_SQL}) t
WHERE event_type = 'purchase' AND amount IS NOT NULL AND currency IS NOT NULL
GROUP BY 1, 2 ORDER BY day, currency
"""

ERROR_CODES_BY_PAGE_SQL = f"""
SELECT page_url, error_code, CAST(count(*) AS BIGINT) AS errors, max(occurred_at) AS last_seen_at
FROM ({TYPED_EVENTS_SQL}) t
WHERE event_type = 'error' AND page_url IS NOT NULL AND error_code IS NOT NULL
GROUP BY 1, 2 ORDER BY errors DESC, page_url, error_code
"""
