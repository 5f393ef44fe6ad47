"""Document quality scores from random-indexing word vectors and a small network.

Every word owns a fixed, sparse random vector. The vector of a word's meaning
is the sum of the random vectors of its neighbours over all documents, so words
used alike get similar vectors without a large matrix. Words share a fixed
number of hash buckets, which bounds the table whatever the vocabulary. A
document is the mean of its words' vectors. A two-layer network, fitted on
labelled documents, turns it into a probability, and a temperature fitted on
labelled rows that the network has not seen calibrates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from eventide.llm.tables import read

#: Runs of letters and digits, and runs of other visible characters, in UTF-8.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
BUCKETS = 1 << 14
DIMENSIONS = 32
#: Entries of +1 or -1 in the random vector of a word.
ENTRIES = 2
#: The network is fitted on this many labelled documents at most.
MAX_LABELLED = 20_000
#: Numbers that describe a document: its mean word vector and two more.
WIDTH = DIMENSIONS + 2
HIDDEN = 32
#: The network is fitted in so many steps of this many rows, however many labels there are.
STEPS, ROWS_PER_STEP = 4_000, 256
#: Documents scored below this are rejected.
ACCEPT_FROM = 0.3
#: Words handled at once; longer texts are read in steps of this size.
STEP = 1 << 17


def word_buckets(text: str | None) -> np.ndarray:
    words = WORD.findall((text or "").encode())
    return np.fromiter(map(crc32, words), np.int64, len(words)) & (BUCKETS - 1)


def random_entries() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the entries of each bucket's random vector."""
    rng = np.random.default_rng(17)
    return rng.integers(0, DIMENSIONS, (BUCKETS, ENTRIES)), rng.choice([-1.0, 1.0], (BUCKETS, ENTRIES))


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Unit vectors of all word buckets, from the neighbours of every word in every document."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        positions, signs = random_entries()
        total = np.zeros(BUCKETS * DIMENSIONS)

        def add(words: np.ndarray, neighbours: np.ndarray) -> None:
            at = words[:, None] * DIMENSIONS + positions[neighbours]
            total[:] += np.bincount(at.ravel(), signs[neighbours].ravel(), BUCKETS * DIMENSIONS)

        waiting: list[np.ndarray] = []
        size = 0

        def flush() -> None:
            left = [w[:-1] for w in waiting]
            right = [w[1:] for w in waiting]
            if left:
                a, b = np.concatenate(left), np.concatenate(right)
                for i in range(0, len(a), STEP):
                    add(a[i : i + STEP], b[i : i + STEP])
                    add(b[i : i + STEP], a[i : i + STEP])
            waiting.clear()

        for batch in batches:
            for text in batch["text"]:
                words = word_buckets(text)
                waiting.append(words)
                size += len(words)
                if size >= STEP:
                    flush()
                    size = 0
        flush()
        table = total.reshape(BUCKETS, DIMENSIONS).astype(np.int64)
        used = np.flatnonzero(table.any(axis=1))
        out = pd.DataFrame(table[used], columns=[f"d{i}" for i in range(DIMENSIONS)])
        out.insert(0, "bucket", used)
        yield out

    columns = [f"d{i}" for i in range(DIMENSIONS)]
    sums = (
        docs.select(F.col(text_column).alias("text"))
        .mapInPandas(gather, "bucket int, " + ", ".join(f"{c} long" for c in columns))
        .groupBy("bucket")
        .agg(*(F.sum(c).alias(c) for c in columns))
        .toPandas()  # one row per bucket at most
    )
    vectors = np.zeros((BUCKETS, DIMENSIONS))
    vectors[sums["bucket"].to_numpy(int)] = sums[columns].to_numpy(float)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vector(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """The mean of a text's word vectors, the mean's length, and the mean likeness of neighbouring words.

    The last two tell monotonous and repetitive texts from prose.
    """
    words = word_buckets(text)
    total, likeness = np.zeros(DIMENSIONS), 0.0
    for i in range(0, len(words), STEP):
        own = vectors[words[i : i + STEP + 1]]
        total += own[:STEP].sum(axis=0, dtype=np.float64)
        likeness += float(np.einsum("ij,ij->", own[1:], own[:-1], dtype=np.float64))
    mean = total / max(1, len(words))
    return np.concatenate([mean, [np.linalg.norm(mean), likeness / max(1, len(words) - 1)]])


class Network(NamedTuple):
    """A two-layer network with a temperature."""

    centre: np.ndarray
    spread: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.centre) / self.spread @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit the network on four fifths of the rows and its temperature on the rest.

    Without rows every document scores 0.5.
    """
    rng = np.random.default_rng(23)
    if not len(y):
        return Network(np.zeros(WIDTH), np.ones(WIDTH), np.zeros((WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0)
    order = rng.permutation(len(y))
    cut = max(1, len(y) * 4 // 5)
    learn, calibrate = order[:cut], order[cut:]
    centre, spread = x[learn].mean(axis=0), x[learn].std(axis=0) + 1e-6
    weights = [rng.normal(0, WIDTH**-0.5, (WIDTH, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        rows = rng.choice(learn, ROWS_PER_STEP)
        z = (x[rows] - centre) / spread
        hidden = np.tanh(z @ weights[0] + weights[1])
        error = (_sigmoid(hidden @ weights[2] + weights[3]) - y[rows]) / len(rows)
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        slopes = [z.T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum()]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            rate = 0.003 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            weights[i] = weights[i] - rate * first[i] / (second[i] ** 0.5 + 1e-8)
    network = Network(centre, spread, weights[0], weights[1], weights[2], float(weights[3]))
    if len(calibrate):
        logits, truth = network.logits(x[calibrate]), y[calibrate]

        def loss(t: float) -> float:
            p = np.clip(_sigmoid(logits / t), 1e-9, 1 - 1e-9)
            return float(-(truth * np.log(p) + (1 - truth) * np.log(1 - p)).mean())

        network = network._replace(temperature=min(np.geomspace(0.25, 8, 61), key=loss))
    return network


def held_out(id_column: str = "doc_id") -> F.Column:
    """True for the fifth of all ids whose labels are never learned from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the probability ``quality_score`` that a document is of good quality.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad). The word vectors cover all documents. The
    network is fitted on at most ``MAX_LABELLED`` labelled rows outside the
    held-out fifth, chosen by a hash of their id. Null and empty texts get the
    score of a text without words. All rows and columns are kept; a column
    named ``quality_score`` is replaced.
    """
    vectors = word_vectors(docs)
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .where(~held_out())
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(MAX_LABELLED)
    )

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "label": batch["label"], "x": [document_vector(t, vectors) for t in batch["text"]]}
            )

    # The chosen rows are bounded, so they can be sent to every executor.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    described = sample.mapInPandas(describe, "doc_id long, label double, x array<double>")
    # Limited again, as an id may stand for many documents.
    rows = described.orderBy(F.xxhash64("doc_id"), "doc_id", "label", "x").limit(MAX_LABELLED).toPandas()
    rows = rows.sort_values(["doc_id", "label"])
    network = fit(np.array(rows["x"].tolist()).reshape(-1, WIDTH), rows["label"].to_numpy(float))

    def score(texts: pd.Series) -> pd.Series:
        described = [document_vector(t, vectors) for t in texts]
        return pd.Series(network.probability(np.array(described).reshape(-1, WIDTH)))

    return docs.withColumn("quality_score", F.pandas_udf(score, DoubleType())("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and whether it passes."""
    scored = quality_scores(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPT_FROM).cast("int").alias("predicted"),
    )
