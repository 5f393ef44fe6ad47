"""A plain-Python statement of the payload rules, one payload at a time.

The tests run it over whole tables and compare every row with the Spark
validator, which must agree with it.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

EVENT_TYPES = ("page_view", "click", "purchase", "signup", "error")
UUID_RE = re.compile(
    r"^(?:(?:urn:uuid:)?(?:[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})"
    r"|\{(?:[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})\})",
    re.IGNORECASE,
)
ISO_RE = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?"
)
ABSENT = object()


def _reject_constant(name):
    raise ValueError(name)


def parse_object(text):
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, TypeError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _uuid(v):
    if not isinstance(v, str) or not UUID_RE.fullmatch(v):
        return None
    h = re.sub(r"[{}\-]", "", re.sub(r"^urn:uuid:", "", v.lower()))
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def _time(v):
    if isinstance(v, str):
        m = ISO_RE.fullmatch(v)
        if not m:
            return None
        y, mo, d, hh, mi, ss, frac, zone = m.groups()
        micros = int((frac or "0")[:6].ljust(6, "0"))
        try:
            ts = datetime(int(y), int(mo), int(d), int(hh), int(mi), int(ss), micros, tzinfo=timezone.utc)
        except ValueError:
            return None
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            ts -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        return ts.replace(tzinfo=None)
    if _is_number(v):
        if isinstance(v, float) and not math.isfinite(v):
            return None
        micros = (Decimal(str(v)) * 1000000).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        return datetime(1970, 1, 1) + timedelta(microseconds=int(micros))
    return None


def _text(obj, name, required=False, nullable=False, default=ABSENT):
    v = obj.get(name, ABSENT)
    if v is ABSENT:
        return (None if default is ABSENT else default), not required
    if v is None:
        return None, nullable
    return (v, True) if isinstance(v, str) else (None, False)


def _whole(obj, name):
    v = obj.get(name, ABSENT)
    if v is ABSENT or v is None:
        return None, True
    n = None
    if _is_number(v):
        if isinstance(v, float):
            if math.isfinite(v) and v == math.floor(v):
                n = int(v)
        else:
            n = v
    elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
    if n is None or n < 0 or n > 2**63 - 1:
        return None, False
    return n, True


def _amount(obj, name):
    v = obj.get(name, ABSENT)
    x = None
    if _is_number(v):
        x = float(v)
    elif isinstance(v, str) and re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", v):
        x = float(v)
    if x is None or not math.isfinite(x) or x <= 0:
        return None, False
    return x, True


def payload(obj, event_type):
    """(typed fields, failing names) of the payload of one type."""
    out, bad = {}, []

    def put(name, pair):
        value, ok = pair
        out[name] = value if ok else None
        if not ok:
            bad.append(name)

    if event_type == "page_view":
        put("url", _text(obj, "url", required=True))
        put("referrer", _text(obj, "referrer", nullable=True))
        put("duration_ms", _whole(obj, "duration_ms"))
    elif event_type == "click":
        put("element_id", _text(obj, "element_id", required=True))
        put("page_url", _text(obj, "page_url", required=True))
    elif event_type == "purchase":
        put("product_id", _text(obj, "product_id", required=True))
        put("amount", _amount(obj, "amount"))
        put("currency", _text(obj, "currency", default="KRW"))
    elif event_type == "signup":
        value, ok = _text(obj, "method", default="email")
        put("method", (value, ok and value in ("email", "google", "kakao")))
    elif event_type == "error":
        put("error_code", _text(obj, "error_code", required=True))
        put("page_url", _text(obj, "page_url", required=True))
        put("message", _text(obj, "message", nullable=True))
    return out, sorted(bad)


def validate(text, received_at):
    """A dict with valid, event_type, envelope fields, error_fields and the
    properties object (None unless valid)."""
    empty = dict(valid=False, event_type=None, event_id=None, session_id=None, user_id=None,
                 occurred_at=None, properties=None)
    obj = parse_object(text)
    if obj is None:
        return {**empty, "error_fields": ["raw_json"]}
    tag = obj.get("event_type", ABSENT)
    if not isinstance(tag, str) or tag not in EVENT_TYPES:
        return {**empty, "error_fields": ["event_type"]}
    bad = []
    env = {}
    for name, required in (("event_id", False), ("session_id", True), ("user_id", True)):
        v = obj.get(name, ABSENT)
        if v is ABSENT:
            env[name] = None
            if required:
                bad.append(name)
            continue
        env[name] = _uuid(v)
        if env[name] is None:
            bad.append(name)
    v = obj.get("occurred_at", ABSENT)
    if v is ABSENT:
        env["occurred_at"] = received_at
    else:
        env["occurred_at"] = _time(v)
        if env["occurred_at"] is None:
            bad.append("occurred_at")
    fields, payload_bad = payload(obj, tag)
    errors = sorted(set(bad) | set(payload_bad))
    props = {k: v for k, v in fields.items() if v is not None} if not errors else None
    return dict(valid=not errors, event_type=tag, **env, error_fields=errors, properties=props)
