"""Seeding stand-in events at any scale for load and layout tests.

Every random choice is a draw from the first 8 hex digits of
``md5(seed:field:row)``, a pure function of the parameters and the row
number, so the same parameters give the same rows on any cluster size and
partition count. Rows come from ``spark.range(n)``, which splits across all
executors; nothing is generated on the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.columns import digest_uuid, month_start
from ..session import shared_dir

# Traffic mix of seeded events, in percent.
TYPE_WEIGHTS = {"page_view": 60, "click": 25, "purchase": 5, "signup": 5, "error": 5}

# Value domains of seeded payloads.
PAGES = ("/", "/home", "/products", "/cart", "/checkout", "/profile", "/search")
ELEMENTS = ("btn-buy", "btn-add-cart", "nav-home", "search-bar", "product-card", "footer-link")
ERROR_CODES = ("400", "401", "403", "404", "500", "502", "503")
ERROR_MESSAGES = (
    "Request timed out",
    "Service unavailable",
    "Permission denied",
    "Resource not found",
    "Unexpected server error",
)
PRODUCT_COUNT = 50
SECONDS_BACK = 90 * 24 * 3600

# Countries of seeded users, in percent.
COUNTRY_WEIGHTS = {"KR": 60, "US": 20, "JP": 20}
# User agents of seeded sessions.
USER_AGENTS = (
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/126.0 Safari/537.36",
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 14_5) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.5 Safari/605.1.15",
    "Mozilla/5.0 (Linux; Android 14) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/126.0 Mobile Safari/537.36",
    "Mozilla/5.0 (iPhone; CPU iPhone OS 17_5 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Mobile/15E148",
    "curl/8.2.0",
)


def draw(seed: int | str, field: str, row: Column) -> Column:
    """A uniform integer in [0, 2^60) for (seed, field, row)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def pick(values: tuple[str, ...], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (u % len(values) + 1).cast("int"))


def weighted_choice(weights: dict[str, int], u: Column) -> Column:
    """The key whose cumulative weight range holds ``u mod total``."""
    total = sum(weights.values())
    r = u % total
    out = None
    upper = 0
    for name, weight in weights.items():
        upper += weight
        cond = r < upper
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _payload(seed: int | str, row: Column) -> Column:
    page = pick(PAGES, draw(seed, "page", row))
    ref_u = draw(seed, "referrer", row) % 9
    referrer = F.when(ref_u < len(PAGES), F.element_at(F.array(*[F.lit(p) for p in PAGES]), (ref_u + 1).cast("int")))
    duration = (F.lit(300) + draw(seed, "duration", row) % 29701).cast("long")
    element = pick(ELEMENTS, draw(seed, "element", row))
    product = F.format_string("P%03d", (draw(seed, "product", row) % PRODUCT_COUNT + 1).cast("int"))
    amount = F.bround(((F.lit(1000) + draw(seed, "amount", row) % 499001)).cast("double"), -2)
    method = pick(S.SIGNUP_METHODS, draw(seed, "method", row))
    code = pick(ERROR_CODES, draw(seed, "code", row))
    message = pick(ERROR_MESSAGES, draw(seed, "message", row))
    t = F.col("event_type")

    def as_json(*cols: Column) -> Column:
        return F.to_json(F.struct(*cols))

    return (
        F.when(t == "page_view", as_json(page.alias("url"), referrer.alias("referrer"), duration.alias("duration_ms")))
        .when(t == "click", as_json(element.alias("element_id"), page.alias("page_url")))
        .when(t == "purchase", as_json(product.alias("product_id"), amount.alias("amount"), F.lit(S.DEFAULT_CURRENCY).alias("currency")))
        .when(t == "signup", as_json(method.alias("method")))
        .otherwise(as_json(code.alias("error_code"), page.alias("page_url"), message.alias("message")))
    )


def indexed_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with a dense index 0..n-1 in session_id order.

    A range-partitioned sort, per-partition row counts (one small row per
    partition) and their running sum give each row its global position
    without moving all rows into one task.
    """
    ordered = sessions.select("session_id", "user_id").orderBy("session_id")
    tagged = ordered.select(
        "session_id",
        "user_id",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    shared_dir(sessions.sparkSession)
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(_running()) - F.col("_n")).alias("_offset"),
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local")).alias("session_index"), "session_id", "user_id"
    )


def _running():
    from pyspark.sql import Window

    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def seed_events(
    spark: SparkSession,
    sessions: DataFrame,
    n: int = 1_000_000,
    as_of: datetime | None = None,
    seed: int = 42,
) -> DataFrame:
    """N events, each on a uniformly drawn session, with weighted types, an
    event time a whole number of seconds in [as_of - 90 days, as_of] and a
    valid payload for its type."""
    indexed = indexed_sessions(sessions)
    session_count = indexed.count()
    if session_count == 0:
        raise ValueError("seeding needs at least one session")
    row = F.col("id")
    base = spark.range(n).select(
        row,
        (draw(seed, "session", row) % session_count).alias("session_index"),
        weighted_choice(TYPE_WEIGHTS, draw(seed, "type", row)).alias("event_type"),
        F.timestamp_seconds(F.lit(int((as_of or S.now()).timestamp())) - draw(seed, "time", row) % (SECONDS_BACK + 1)).alias("occurred_at"),
    )
    events = base.join(indexed, "session_index").select(
        digest_uuid(F.lit("seed"), F.lit(str(seed)), row).alias("event_id"),
        "session_id",
        "user_id",
        "event_type",
        "occurred_at",
        _payload(seed, row).alias("properties"),
        month_start(F.col("occurred_at")).alias("event_month"),
    )
    return events


def seed_dimensions(
    spark: SparkSession,
    users: int = 50,
    sessions_per_user: int = 3,
    as_of: datetime | None = None,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Users and their sessions with consistent keys, for seeding events.

    Users are created 0-365 days before ``as_of`` with weighted countries
    and a uniform platform; each has ``sessions_per_user`` sessions started
    0-60 minutes before ``as_of``. Both come from ``spark.range`` and digests,
    so they are the same on any cluster.
    """
    u = F.col("id")
    as_of_s = F.lit(int((as_of or S.now()).timestamp()))
    users_df = spark.range(users).select(
        digest_uuid(F.lit("user"), F.lit(str(seed)), u).alias("user_id"),
        F.timestamp_seconds(as_of_s - (draw(seed, "created", u) % 366) * 86400).alias("created_at"),
        weighted_choice(COUNTRY_WEIGHTS, draw(seed, "country", u)).alias("country"),
        pick(S.PLATFORMS, draw(seed, "platform", u)).alias("platform"),
    )
    per_user = spark.range(users).select(
        u, F.explode(F.sequence(F.lit(0), F.lit(sessions_per_user - 1))).alias("i")
    )
    s = F.col("id") * sessions_per_user + F.col("i")
    sessions_df = per_user.select(
        digest_uuid(F.lit("session"), F.lit(str(seed)), s).alias("session_id"),
        digest_uuid(F.lit("user"), F.lit(str(seed)), F.col("id")).alias("user_id"),
        F.timestamp_seconds(as_of_s - draw(seed, "started", s) % 3601).alias("started_at"),
        pick(USER_AGENTS, draw(seed, "agent", s)).alias("user_agent"),
    )
    return users_df, sessions_df


def seed_month_counts(events: DataFrame, n: int) -> DataFrame:
    """Rows and share of all seeded rows per monthly partition."""
    return (
        events.groupBy("event_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("event_month", "rows", (F.col("rows") / F.lit(float(n))).alias("share"))
        .orderBy("event_month")
    )
