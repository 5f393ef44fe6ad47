"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits, one vote of all word shingles per bit. Fingerprints
that differ in at most three bits are linked, and documents reachable over
links form a group.

Links are found by a range join on bit counts. Each pair of bits is replaced
by its number of ones, which turns a fingerprint into 32 small counts. One
changed bit moves one count by one, so the Manhattan distance of the counts
never exceeds the number of differing bits. Of two fingerprints within three
bits, one half of the counts is therefore at distance 0 or 1. The counts of a
half are the cell of a grid; every fingerprint looks into its own cell and the
cells one step up, and the differing bits are then counted exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventide.llm.components import connected_components
from eventide.llm.tables import read, stored

SEED = 42
SHINGLE_WORDS = 3
#: The grid cells searched cover exactly this many differing bits.
MAX_DISTANCE = 3
#: Every second bit of a half: the lower bits of the fields that count the ones of a bit pair.
PAIRS = 0x55555555


def simhash(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned number; 0 for null and for texts without a word.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.dtype("<u8"), len(words) - size + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([simhash(t) for t in texts], dtype="uint64").astype("int64")


def _cells(bits: Column) -> tuple[list[Column], list[Column]]:
    """The grid cells of both halves of a fingerprint, and the cells one step up from them."""
    own, up = [], []
    for half in (0, 1):
        first, second = (F.shiftrightunsigned(bits, 32 * half + i).bitwiseAND(F.lit(PAIRS)) for i in (0, 1))
        cell = first + second + F.lit(half << 32)
        own.append(cell)
        for pair in range(16):
            count = F.shiftrightunsigned(cell, 2 * pair).bitwiseAND(F.lit(3))
            up.append(F.when(count < 2, cell + F.lit(1 << (2 * pair))))
    return own, up


def near_fingerprints(nodes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of ``nodes (node, bits)`` whose distinct ``bits`` differ in 1 to 3 places.

    A pair may come twice. A fingerprint has at most 43,744 others within
    three bits, however large the input.
    """
    own, up = _cells(F.col("bits"))
    cells = nodes.select(F.col("node").alias("b"), F.col("bits").alias("b_bits"), F.explode(F.array(*own)).alias("cell"))
    looks = nodes.select(
        F.col("node").alias("a"),
        F.col("bits").alias("a_bits"),
        F.explode(
            F.array(
                *(F.struct(c.alias("cell"), F.lit(True).alias("same")) for c in own),
                *(F.struct(c.alias("cell"), F.lit(False).alias("same")) for c in up),
            )
        ).alias("look"),
    ).select("a", "a_bits", F.col("look.cell").alias("cell"), "look.same").where("cell IS NOT NULL")
    close = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= MAX_DISTANCE
    return looks.join(
        cells,
        (looks.cell == cells.cell) & close & (~F.col("same") | (F.col("a_bits") < F.col("b_bits"))),
    ).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's fingerprint and group.

    Returns ``doc_id, fingerprint, component_id``: the fingerprint as 16
    lower-case hex digits, and the smallest id of the group. A document alike
    to no other is its own group. Null and blank texts have fingerprint zero
    and are linked like any other. Repeated rows are returned as often as
    given. A row with a null id joins the group of its text and names none.
    """
    prints = stored(
        docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column)).alias("bits")), "fingerprints"
    )
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(nodes.where("node IS NOT NULL")))
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate groups of all documents."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))
