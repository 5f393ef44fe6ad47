import numpy as np
import pytest

from eventide.llm.top_k import nearest_embeddings, top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(rows, queries, k):
    usable = {
        i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)
        for i, v, _ in rows
        if v is not None and all(x is not None and np.isfinite(x) for x in v)
    }
    out = []
    for q in queries:
        if q in usable:
            scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("n", [3, 400])
def test_matches_brute_force_with_ties_and_unusable_vectors(spark, n):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).round(1).tolist(), "x") for i in range(n)]
    rows += [(1000 + i, [0.5] * 8, None) for i in range(50)]
    rows += [(2000, None, "x"), (2001, [None] * 8, "x"), (2002, [float("nan")] * 8, "x"), (2003, [float("inf")] * 8, "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    queries = [0, 1, 2, 1000, 1049, 2000, 2002]
    got = top_k(df.where(df.vec_id.isin(queries)), df, "vec_id", "embedding", k=5)
    assert sorted(map(tuple, got.collect())) == expected(rows, queries, 5)


def test_every_fiftieth_stored_vector_gets_its_five_best(spark, sf001):
    rows = [(r.vec_id, r.embedding, "") for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    got = nearest_embeddings(spark, sf001).collect()
    assert sorted(map(tuple, got)) == expected(rows, [i for i, _, _ in rows if i % 50 == 0], 5)


def test_scores_over_many_ranges(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=3) * 10.0 ** rng.integers(0, 4)).tolist(), "") for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = top_k(df.where("vec_id < 40"), df, "vec_id", "embedding", k=7).collect()
    assert sorted(map(tuple, got)) == expected(rows, range(40), 7)


def test_vectors_too_long_for_a_score_take_no_part(spark):
    rows = [(1, [1.0, 2.0], ""), (2, [3e38, 0.0], ""), (3, [0.5, 1.0], ""), (4, [4e6, 0.0], ""), (5, [0.0, -5e6], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = top_k(df, df, "vec_id", "embedding", k=2).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 4, 256 * 1_024_000_000), (1, 2, 3, 128 * 256 + 256 * 512)] + [
        (3, 1, 4, 128 * 1_024_000_000), (3, 2, 1, 128 * 256 + 256 * 512), (4, 1, 1, 256 * 1_024_000_000), (4, 2, 3, 128 * 1_024_000_000)
    ]


def test_fewer_partners_than_k_and_empty_table(spark):
    rows = [(1, [1.0, 2.0], None), (2, [-1.0, 0.0], None), (3, [3.0], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = top_k(df, df, "vec_id", "embedding", k=5)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, -65536), (2, 1, 1, -65536)]
    assert top_k(df.where("false"), df.where("false"), "vec_id", "embedding", k=5).count() == 0
