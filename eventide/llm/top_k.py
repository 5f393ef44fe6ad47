"""Exact top-k search by inner product, by distributed histogram selection.

Vectors are turned into integers and packed into blocks, so one row of a Spark
table carries thousands of vectors. Every query block meets every candidate
block, and each meeting is one matrix product. The k-th best score of a query
is located without moving the scores: a pass counts them in 1,024 bins between
known bounds, Spark sums the counts, and the next pass splits the bin that
holds the k-th score, until bins are one score wide. The last pass returns only
scores at or above that value; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.llm.tables import read, stored

BINS = 1024
CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 256
#: Sums of products below this are exact in double precision.
EXACT = 2.0**53
#: Vectors shorter than this have scores that fit a long, with room for the bounds of the bins.
MAX_NORM = 2.0**30

BLOCK = "dims int, ids binary, vectors binary, norm double"


def quantised_blocks(rows: DataFrame, id_column: str, vector_column: str, per_block: int, scale: int) -> DataFrame:
    """Pack ``floor(scale * x)`` of every usable vector into blocks.

    Null vectors and vectors with a null, infinite or NaN component are left
    out, and so are those whose norm reaches ``MAX_NORM``. A block holds vectors
    with the same number of components (``dims``) only.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull()
        & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(size: int) -> pd.DataFrame:
            ids, vectors = zip(*waiting.pop(size), strict=True)
            norm = float(max(np.linalg.norm(v) for v in vectors))
            return pd.DataFrame(
                {"dims": [size], "ids": [np.array(ids, np.int64).tobytes()], "vectors": [np.stack(vectors).tobytes()], "norm": [norm]}
            )

        for batch in batches:
            for key, values in zip(batch["id"], batch["vector"], strict=True):
                with np.errstate(over="ignore"):
                    whole = np.floor(scale * np.asarray(values, np.float64))
                    if not np.linalg.norm(whole) < MAX_NORM:
                        continue
                waiting.setdefault(len(values), []).append((key, whole))
                if len(waiting[len(values)]) == per_block:
                    yield block(len(values))
        for size in list(waiting):
            yield block(size)

    return usable.mapInPandas(pack, BLOCK)


def _scores(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and the (query, candidate) matrix of scores."""
    q_ids, c_ids = np.frombuffer(row.q_ids, np.int64), np.frombuffer(row.ids, np.int64)
    q = np.frombuffer(row.q_vectors, np.float64).reshape(len(q_ids), row.dims)
    c = np.frombuffer(row.vectors, np.float64).reshape(len(c_ids), row.dims)
    if row.norm * row.q_norm >= EXACT:
        return q_ids, c_ids, q.astype(np.int64) @ c.astype(np.int64).T
    return q_ids, c_ids, (q @ c.T).astype(np.int64)


def _histogram(k: int, width: int, span: int):
    """Count the scores within ``span`` of each query's lower end by bin; only bins that can hold the k-th best are returned."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                q_ids, c_ids, scores = _scores(row)
                low = np.asarray(row.lows, np.int64)[:, None]
                bins = (scores - low) // width
                inside = (scores >= low) & (scores < low + span) & (q_ids[:, None] != c_ids)
                flat = (np.arange(len(q_ids))[:, None] * BINS + bins)[inside]
                counts = np.bincount(flat, minlength=len(q_ids) * BINS).reshape(len(q_ids), BINS)
                better = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
                query, bin_ = np.nonzero((counts > 0) & (better < k))
                yield pd.DataFrame({"q_block": row.q_block, "query": query, "bin": bin_, "n": counts[query, bin_]})

    return count


def _best(k: int):
    """The rows of a block pair at or above the queries' k-th scores, k per query at most."""

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                q_ids, c_ids, scores = _scores(row)
                keep = (scores >= np.asarray(row.lows, np.int64)[:, None]) & (q_ids[:, None] != c_ids)
                query, candidate = np.nonzero(keep)
                found = pd.DataFrame(
                    {"query_id": q_ids[query], "vec_id": c_ids[candidate], "score": scores[query, candidate]}
                ).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                yield found.groupby("query_id").head(k)

    return pick


def top_k(queries: DataFrame, rows: DataFrame, id_column: str, vector_column: str, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with all rows but its own.

    Components count as ``floor(scale * x)``, so scores are whole numbers, and
    exact. Vectors too long for scores that fit a long take no part. Returns ``query_id, rank, vec_id, score``;
    ties go to the smaller id. A query with fewer than ``k`` partners returns
    all of them; unusable vectors (null, or with a null or non-finite
    component) take no part, and vectors of different lengths never meet. Ids
    are expected to be unique; a repeated row counts as one more candidate.
    """
    candidates = stored(
        quantised_blocks(rows, id_column, vector_column, CANDIDATES_PER_BLOCK, scale), "vector-blocks"
    )
    asked = quantised_blocks(queries, id_column, vector_column, QUERIES_PER_BLOCK, scale)
    asked = stored(
        asked.select(
            F.monotonically_increasing_id().alias("q_block"),
            F.col("dims").alias("q_dims"),
            F.col("ids").alias("q_ids"),
            F.col("vectors").alias("q_vectors"),
            F.col("norm").alias("q_norm"),
        ),
        "query-blocks",
    )
    bound = int((candidates.agg(F.max("norm")).first()[0] or 0) * (asked.agg(F.max("q_norm")).first()[0] or 0)) + 1

    # Per query block: the lower end of each query's bin, and how many scores lie above that bin.
    n_queries = (F.length("q_ids") / 8).cast("int")
    state = asked.select(
        "q_block",
        F.array_repeat(F.lit(-bound).cast("long"), n_queries).alias("lows"),
        F.array_repeat(F.lit(0).cast("long"), n_queries).alias("above"),
    )

    def meetings(state: DataFrame) -> DataFrame:
        # Blocks, not rows, are paired; Spark broadcasts the query blocks only if they are small.
        return candidates.crossJoin(asked.join(state.drop("above"), "q_block")).where("dims = q_dims")

    width = 2 * bound + 1
    while width > 1:
        span, width = width, -(-width // BINS)
        counted = meetings(state).mapInPandas(_histogram(k, width, span), "q_block long, query int, bin long, n long")
        state = stored(_refined(state, counted, k, width), "score-bins")

    best = meetings(state).mapInPandas(_best(k), "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _refined(state: DataFrame, counted: DataFrame, k: int, width: int) -> DataFrame:
    """Move each query's lower end to the bin that holds its k-th best score."""
    each = state.select("q_block", F.posexplode(F.arrays_zip("lows", "above")).alias("query", "at")).select(
        "q_block", "query", "at.lows", "at.above"
    )
    sums = counted.groupBy("q_block", "query", "bin").agg(F.sum("n").alias("n"))
    down = W.partitionBy("q_block", "query").orderBy(F.desc("bin"))
    reached = (
        sums.withColumn("reached", F.sum("n").over(down))
        .join(each, ["q_block", "query"])
        .where(F.col("above") + F.col("reached") >= k)
        .groupBy("q_block", "query")
        .agg(F.max_by(F.struct("bin", (F.col("reached") - F.col("n")).alias("more")), "bin").alias("hit"))
    )
    return (
        each.join(reached, ["q_block", "query"], "left")
        .groupBy("q_block")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "query",
                        (F.col("lows") + F.coalesce("hit.bin", F.lit(0)) * width).alias("low"),
                        (F.col("above") + F.coalesce("hit.more", F.lit(0))).alias("above"),
                    )
                )
            ).alias("queries")
        )
        .select("q_block", F.col("queries.low").alias("lows"), F.col("queries.above").alias("above"))
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all embeddings."""
    embeddings = read(spark, tables_dir, "embeddings")
    return top_k(embeddings.where("vec_id % 50 = 0"), embeddings, "vec_id", "embedding", k=5)
