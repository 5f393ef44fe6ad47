"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet and read back as the next stage's ``docs``. All but the
last return the columns of ``documents``, in which further columns of any name
pass unchanged. Null texts count as empty. Repeated rows are treated alike, but
for near duplicates, of which one row stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.packing import packed
from eventide.llm.pii import redacted
from eventide.llm.quality import ACCEPT_FROM, quality_scores
from eventide.llm.simhash import near_duplicate_groups
from eventide.llm.tables import read, stored


def set_apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all but the text as ``doc``, whose columns can't clash with those that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"))


def put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that :func:`set_apart` set apart, with the text as it is now."""
    return docs.select([F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Rows with the same text stay or go together."""
    scored = quality_scores(set_apart(docs), read(spark, tables_dir, "labels"))
    return put_back(scored.where(F.col("quality_score") >= ACCEPT_FROM), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id.

    Rows with a null id come last. Of rows with the same id, or with none, in
    one group, one stays; rows of different groups all stay, whatever their ids.
    """
    key = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.monotonically_increasing_id())
    # Written once, so that the keys hold for everything that follows.
    keyed = stored(set_apart(docs).withColumn("row_key", key), "keyed-documents")
    surplus = near_duplicate_groups(keyed, "row_key").where("doc_id > component_id").select(F.col("doc_id").alias("row_key"))
    return put_back(keyed.join(surplus, "row_key", "left_anti"), docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text. Null and empty texts stay as they are."""
    clean = put_back(redacted(set_apart(docs)), docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into context windows; null and empty texts give one separator each."""
    return packed(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("personal-data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
