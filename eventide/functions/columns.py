"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z: unlike $, it does not allow a line break after the text.

# A UUID as 32 hex digits, plain or grouped 8-4-4-4-12, any case.
_UUID_CORE = r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})"
# ... optionally braced or prefixed with urn:uuid:.
UUID_PATTERN = rf"^(?:(?:[uU][rR][nN]:[uU][uU][iI][dD]:)?{_UUID_CORE}|\{{{_UUID_CORE}\}})\z"

# ISO 8601 date-time: T or space, optional fraction, optional Z or +-HH:MM.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"

# Text of a whole number and of a decimal number.
WHOLE_TEXT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def pct_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to one decimal, exactly.

    Works in integers: round(1000 p / w) = floor((2000 p + w) / 2w), and the
    division is exact because the dividend is first made a multiple of the
    divisor. Null when whole is 0.
    """
    p = part.cast("long")
    w = F.nullif(whole.cast("long"), F.lit(0))
    a = p * 2000 + w
    b = w * 2
    tenths = (a - F.pmod(a, b)) / b
    return (tenths / F.lit(10.0)).cast("double")


def canonical_uuid(text: Column) -> Column:
    """Lower-case, hyphenated 8-4-4-4-12 form of a text that matches
    :data:`UUID_PATTERN`. Braces and the ``urn:uuid:`` prefix are cut by
    position and hyphens are only inserted into the plain 32-digit form, so
    the common hyphenated input costs one ``lower``."""
    core = (
        F.when(text.startswith("{"), F.substring(text, 2, F.length(text) - 2))
        .when(F.length(text) > 36, F.substring(text, 10, 36))
        .otherwise(text)
    )
    core = F.lower(core)
    return F.when(
        F.length(core) == 32,
        F.concat_ws(
            "-",
            F.substring(core, 1, 8),
            F.substring(core, 9, 4),
            F.substring(core, 13, 4),
            F.substring(core, 17, 4),
            F.substring(core, 21, 12),
        ),
    ).otherwise(core)


def digest_uuid(*parts: Column) -> Column:
    """A name-based UUID (RFC 4122 version 3 layout) from the MD5 of the parts.

    Equal inputs give equal ids on every run and cluster size, so replayed
    batches regenerate the same ids.
    """
    h = F.md5(F.concat_ws("\u001f", *[p.cast("string") for p in parts]))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-3"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def month_start(ts: Column) -> Column:
    """First day of the UTC month of a timestamp (session time zone is UTC)."""
    return F.trunc(F.to_date(ts), "month")


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def hour_label(hour: Column) -> Column:
    return F.date_format(hour, "MM/dd HH:mm")


def utc(ts: datetime) -> datetime:
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def month_of(ts: datetime) -> date:
    ts = utc(ts)
    return date(ts.year, ts.month, 1)


def time_range_filter(
    occurred_at: Column,
    event_month: Column,
    lower: datetime | None = None,
    upper: datetime | None = None,
) -> Column:
    """``lower <= occurred_at < upper`` plus the matching ``event_month`` bounds.

    The month bounds are what let a month-partitioned table skip whole
    partitions: a filter on ``occurred_at`` alone does not prune directories.
    Either bound may be omitted.
    """
    cond = F.lit(True)
    if lower is not None:
        lower = utc(lower)
        cond = cond & (occurred_at >= F.lit(lower)) & (event_month >= F.lit(month_of(lower)))
    if upper is not None:
        upper = utc(upper)
        last_month = month_of(upper - timedelta(microseconds=1))
        cond = cond & (occurred_at < F.lit(upper)) & (event_month <= F.lit(last_month))
    return cond
