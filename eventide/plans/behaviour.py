"""What users do over time: visits, products to recommend, and likely buyers.

As in the usage reports, an event counts for the user who owns its session.
Events are reduced per session before they meet the sessions table, so a busy
session or user reaches no task as single events.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import hour_start
from ..operators.validate import TYPED_EVENTS_SQL, typed_events
from .usage import with_owner

VISIT_PAUSE = timedelta(minutes=30)


def visits(users: DataFrame, sessions: DataFrame, events: DataFrame, pause: timedelta = VISIT_PAUSE) -> DataFrame:
    """Each user's activity in visits that end after more than ``pause``
    without events, over all of the user's sessions.

    Runs of events are found per session and hour first. A user's visits are
    then made of those runs: a run goes on with a visit if it begins no later
    than ``pause`` after everything before it has ended. Copies of an event
    count once.
    """
    is_view = F.col("event_type") == "page_view"
    rows = typed_events(events.withColumn("properties", F.when(is_view, F.col("properties")))).select(
        "session_id", hour_start(F.col("occurred_at")).alias("hour"), "event_type", "event_id", "occurred_at", "url"
    )
    in_hour = Window.partitionBy("session_id", "hour").orderBy("occurred_at", "event_id")
    before = F.lag(F.struct("occurred_at", "event_id")).over(in_hour)
    rows = rows.withColumn("before", before).where(~F.col("before").eqNullSafe(F.struct("occurred_at", "event_id")))
    begins = F.coalesce(F.col("occurred_at") > F.col("before.occurred_at") + F.lit(pause), F.lit(True))
    page = F.when(F.col("url").isNotNull(), F.struct("occurred_at", "event_id", "url"))
    runs = (
        rows.withColumn("run", F.sum(begins.cast("int")).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("session_id", "hour", "run")
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_view).alias("page_views"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.min(page).alias("entry"),
            F.max(page).alias("exit"),
        )
    )
    by_user = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    ended = F.max("ended_at").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    owned = with_owner(runs, users, sessions)
    new_visit = F.coalesce(F.col("started_at") > F.col("ended_before") + F.lit(pause), F.lit(True))
    return (
        owned.withColumn("ended_before", ended)
        .withColumn("visit", F.sum(new_visit.cast("int")).over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(c).alias(c) for c in ("events", "page_views", "purchases")],
            F.min("entry").getField("url").alias("entry_url"),
            F.max("exit").getField("url").alias("exit_url"),
        )
        .drop("visit")
    )


_OWNED_TYPED_SQL = f"""
  SELECT DISTINCT u.user_id AS owner, t.* EXCLUDE (user_id)
  FROM ({TYPED_EVENTS_SQL}) t JOIN web_sessions s ON s.session_id = t.session_id JOIN web_users u ON u.user_id = s.user_id
"""

VISITS_SQL = f"""
WITH o AS ({_OWNED_TYPED_SQL}),
     g AS (SELECT *, occurred_at - lag(occurred_at) OVER w > INTERVAL 30 MINUTE AS gap FROM o
           WINDOW w AS (PARTITION BY owner ORDER BY occurred_at, event_id)),
     v AS (SELECT *, count(*) FILTER (WHERE gap) OVER (PARTITION BY owner ORDER BY occurred_at, event_id) AS visit FROM g)
SELECT owner AS user_id, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS page_views,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       first(url ORDER BY occurred_at, event_id) FILTER (WHERE url IS NOT NULL) AS entry_url,
       last(url ORDER BY occurred_at, event_id) FILTER (WHERE url IS NOT NULL) AS exit_url
FROM v GROUP BY owner, visit
"""


# --- recommendations -----------------------------------------------------------

def recommend_products(users: DataFrame, sessions: DataFrame, events: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` products for each buyer that they haven't bought.

    Two products are alike by the number of users who bought both, over the
    root of the product of their numbers of buyers. A product's score for a
    user is its likeness to all products they have bought. Pairs are counted
    inside each task first, so no more than one row per pair of products leaves it.
    """
    purchases = typed_events(events.where(F.col("event_type") == "purchase")).where("product_id IS NOT NULL")
    bought = with_owner(purchases.select("session_id", "product_id").distinct(), users, sessions).select("user_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = (
        bought.groupBy("user_id")
        .agg(F.collect_set("product_id").alias("products"))  # no more than there are products
        .select(F.explode("products").alias("product_id"), "products")
        .select("product_id", F.explode("products").alias("other"))
        .where("product_id <> other")
        .groupBy("product_id", "other")
        .agg(F.count(F.lit(1)).alias("both"))
    )
    alike = (
        pairs.join(buyers, "product_id")
        .join(buyers.select(F.col("product_id").alias("other"), F.col("buyers").alias("other_buyers")), "other")
        .select("product_id", "other", (F.col("both") / F.sqrt(F.col("buyers") * F.col("other_buyers"))).alias("likeness"))
    )
    scores = (
        bought.join(alike, "product_id")
        .groupBy("user_id", F.col("other").alias("product_id"))
        .agg(F.round(F.sum("likeness"), 6).alias("score"))
        .where("score > 0")
        .join(bought, ["user_id", "product_id"], "left_anti")
    )
    best = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    return scores.withColumn("rank", best.cast("long")).where(F.col("rank") <= k).select("user_id", "rank", "product_id", "score")


RECOMMEND_PRODUCTS_SQL = f"""
WITH b AS (SELECT DISTINCT owner AS user_id, product_id FROM ({_OWNED_TYPED_SQL}) WHERE event_type = 'purchase' AND product_id IS NOT NULL),
     n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
     s AS (SELECT x.product_id AS a, y.product_id AS b, count(*) / sqrt(any_value(p.n) * any_value(q.n)) AS likeness
           FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id <> y.product_id
           JOIN n p ON p.product_id = x.product_id JOIN n q ON q.product_id = y.product_id GROUP BY 1, 2),
     c AS (SELECT user_id, s.b AS product_id, round(sum(likeness), 6) AS score FROM b JOIN s ON s.a = b.product_id
           WHERE NOT EXISTS (SELECT 1 FROM b o WHERE o.user_id = b.user_id AND o.product_id = s.b) GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank, product_id, score
FROM c WHERE score > 0 QUALIFY rank <= 5
"""


# --- likely buyers -------------------------------------------------------------

PREDICTION_TIME = datetime(2026, 3, 24, tzinfo=timezone.utc)
#: Both the time that is looked ahead and the time that is looked back on.
HORIZON = timedelta(days=30)


def _activity(at: datetime, suffix: str) -> list[Column]:
    """Counts of a session's events in the time before ``at``, and its purchases in the time after."""
    time, bought = F.col("occurred_at"), F.col("event_type") == "purchase"
    recent = (time >= F.lit(at - HORIZON)) & (time < F.lit(at))
    return [
        F.count_if(time < F.lit(at)).alias(f"known{suffix}"),
        F.count_if(recent).alias(f"recent{suffix}"),
        F.count_if(recent & bought).alias(f"purchases{suffix}"),
        F.count_if((time >= F.lit(at)) & (time < F.lit(at + HORIZON)) & bought).alias(f"buys{suffix}"),
    ]


def predict_buyers(users: DataFrame, sessions: DataFrame, events: DataFrame, at: datetime = PREDICTION_TIME) -> DataFrame:
    """For every user with an event before ``at``, the estimated probability
    ``score`` that they buy in the 30 days from ``at``, and whether they ``bought``.

    A logistic regression learns from the 30 days before ``at`` how purchases
    follow from the 30 days before those, so nothing from ``at`` on has a part
    in any score. Copies of an event count once. Without earlier users to learn
    from, every score is 0.5.
    """
    rows = events.select("session_id", "event_id", "occurred_at", "event_type").distinct()
    counts = [*_activity(at - HORIZON, "_then"), *_activity(at, "_now")]
    per_session = rows.groupBy("session_id").agg(*counts)
    names = [c for c in per_session.columns if c != "session_id"]
    per_user = with_owner(per_session, users, sessions).groupBy("user_id").agg(*[F.sum(c).alias(c) for c in names])

    def described(suffix: str) -> DataFrame:
        known = per_user.where(F.col(f"known{suffix}") > 0)
        features = [F.log1p(f"recent{suffix}").alias("recent"), F.log1p(f"purchases{suffix}").alias("purchases")]
        table = known.select("user_id", *features, (F.col(f"buys{suffix}") > 0).alias("bought"))
        return VectorAssembler(inputCols=["recent", "purchases"], outputCol="features").transform(table)

    past = described("_then").withColumn("label", F.col("bought").cast("double"))
    if past.isEmpty():
        return described("_now").select("user_id", F.lit(0.5).alias("score"), "bought")
    model = LogisticRegression(regParam=0.001).fit(past)
    return model.transform(described("_now")).select("user_id", vector_to_array("probability")[1].alias("score"), "bought")
