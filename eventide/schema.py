"""Table schemas, value domains and payload rules of the web event model.

Users open sessions and sessions emit events of five types. The shared
fields of an event are columns; the fields that belong to one type travel in
a JSON object, stored as text in ``properties``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five event types, in the order reports list their columns.
EVENT_TYPES = ("page_view", "click", "purchase", "signup", "error")

# Allowed values of users.platform.
PLATFORMS = ("web", "mobile", "api")

# Allowed signup methods.
SIGNUP_METHODS = ("email", "google", "kakao")

# Defaults filled in for omitted values.
DEFAULT_COUNTRY = "KR"
DEFAULT_CURRENCY = "KRW"
DEFAULT_SIGNUP_METHOD = "email"

# The clock the bundled sample tables were cut at: 2026-04-23 00:00 UTC.
SAMPLE_AS_OF = datetime(2026, 4, 23, tzinfo=timezone.utc)


def now() -> datetime:
    """The clock of every function that is called without ``as_of``."""
    return datetime.now(timezone.utc)



def _struct(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


USERS = _struct(
    ("user_id", StringType(), False),
    ("created_at", TimestampType(), False),
    ("country", StringType(), False),
    ("platform", StringType(), False),
)

SESSIONS = _struct(
    ("session_id", StringType(), False),
    ("user_id", StringType(), False),
    ("started_at", TimestampType(), False),
    ("user_agent", StringType(), True),
)

EVENTS = _struct(
    ("event_id", StringType(), False),
    ("session_id", StringType(), False),
    ("user_id", StringType(), False),
    ("event_type", StringType(), False),
    ("occurred_at", TimestampType(), False),
    ("properties", StringType(), False),
    ("event_month", DateType(), False),
)

EVENT_COLUMNS = tuple(f.name for f in EVENTS.fields)

# Dead letters as stored by earlier ingestion runs (serial ids).
STORED_DEAD_LETTERS = _struct(
    ("id", LongType(), False),
    ("raw_json", StringType(), False),
    ("error_message", StringType(), False),
    ("received_at", TimestampType(), False),
)

# Dead letters as this library writes them: a stable digest id and the feed
# position the payload came from.
DEAD_LETTERS = _struct(
    ("id", StringType(), False),
    ("feed_offset", LongType(), True),
    ("raw_json", StringType(), False),
    ("error_message", StringType(), False),
    ("received_at", TimestampType(), False),
)

USER_BATCH = _struct(
    ("user_id", StringType(), True),
    ("created_at", TimestampType(), True),
    ("country", StringType(), True),
    ("platform", StringType(), True),
    ("batch_row", LongType(), False),
)

SESSION_BATCH = _struct(
    ("session_id", StringType(), True),
    ("user_id", StringType(), True),
    ("started_at", TimestampType(), True),
    ("user_agent", StringType(), True),
    ("batch_row", LongType(), False),
)

RAW_EVENTS = _struct(
    ("feed_offset", LongType(), False),
    ("received_at", TimestampType(), False),
    ("raw_json", StringType(), False),
)

ERROR_FIELDS_TYPE = ArrayType(StringType(), False)


@dataclass(frozen=True)
class FieldRule:
    """How one payload field is checked and typed.

    kind:
      ``text``   a JSON string, kept exactly;
      ``whole``  a whole number: JSON integer, number with zero fraction or
                 text of an integer; ``minimum`` bounds it;
      ``amount`` a JSON number or text of a decimal number, finite and > 0;
      ``choice`` a JSON string from ``choices``.
    required: absent fails. nullable: an explicit JSON null passes as null.
    default: the value taken when the key is absent.
    """

    name: str
    kind: str
    required: bool = False
    nullable: bool = False
    default: str | None = None
    minimum: int | None = None
    choices: tuple[str, ...] = ()

    @property
    def spark_type(self) -> str:
        return {"whole": "bigint", "amount": "double"}.get(self.kind, "string")


# The payload fields of each event type and their rules.
PAYLOAD_RULES: dict[str, tuple[FieldRule, ...]] = {
    "page_view": (
        FieldRule("url", "text", required=True),
        FieldRule("referrer", "text", nullable=True),
        FieldRule("duration_ms", "whole", nullable=True, minimum=0),
    ),
    "click": (
        FieldRule("element_id", "text", required=True),
        FieldRule("page_url", "text", required=True),
    ),
    "purchase": (
        FieldRule("product_id", "text", required=True),
        FieldRule("amount", "amount", required=True),
        FieldRule("currency", "text", default=DEFAULT_CURRENCY),
    ),
    "signup": (
        FieldRule("method", "choice", default=DEFAULT_SIGNUP_METHOD, choices=SIGNUP_METHODS),
    ),
    "error": (
        FieldRule("error_code", "text", required=True),
        FieldRule("page_url", "text", required=True),
        FieldRule("message", "text", nullable=True),
    ),
}


# Typed payload columns in the order analysis tables show them.
TYPED_PAYLOAD_COLUMNS = (
    "url", "referrer", "duration_ms", "element_id", "page_url", "product_id",
    "amount", "currency", "method", "error_code", "message",
)
