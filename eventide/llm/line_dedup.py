"""Removal of lines that many documents share, such as menus and notices.

Lines are compared by hash. The hashes are range-partitioned with the document
beside them and sorted by document and position, so a line that half of all
documents hold is spread over many tasks, cut between documents. Each task
streams through its rows, marks where a line first occurs in a document, and
passes on one count per line. The result is no text but a keep bitmap per
document, compressed by leaving out the stretches where every line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.llm.tables import read, stored

BLANKS = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lines per word of a bitmap.
WORD_BITS = 64
ALL_KEPT = -1
#: At most so many lines are broadcast: those with more than this share of all places.
COMMON_LINES = 10_000


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def version_of(text: Column) -> Column:
    """Tells apart rows that share an id but not their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def line_places(docs: DataFrame, min_chars: int) -> DataFrame:
    """Where each line of at least ``min_chars`` code points stands: ``line, check, doc_id, version, position``.

    White space at both ends and the case of A-Z don't count. A line is named
    by two hashes, 96 bits together, so that different lines don't meet.
    """
    lines = docs.select("doc_id", version_of(F.col("text")).alias("version"), F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
    key = F.trim("line", F.lit(BLANKS))
    long = lines.withColumn("line", key).where(F.length("line") >= min_chars).withColumn("line", F.translate("line", UPPER, LOWER))
    return long.select(F.xxhash64("line").alias("line"), F.hash("line").alias("check"), "doc_id", "version", "position")


def with_keeper(places: DataFrame, repeated: DataFrame) -> DataFrame:
    """The ``places`` of ``repeated`` lines, each with the document that keeps the line.

    The most common lines are looked up where their places lie, so that no task
    receives all places of one. No more than :data:`COMMON_LINES` can be that common.
    """
    is_common = F.col("holders") > places.count() // COMMON_LINES
    line = ["line", "check"]
    common = repeated.where(is_common).select(*line, "keeper", F.lit(True).alias("common"))
    looked_up = places.join(F.broadcast(common), line, "left")
    others = looked_up.where("common IS NULL").drop("keeper", "common").join(repeated.where(~is_common), line)
    return looked_up.where("common").drop("common").unionByName(others.drop("holders"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines of ``docs (doc_id, text)`` stay when repeated ones go.

    A line of at least ``min_chars`` code points that at least ``min_docs``
    documents hold stays in the document with the largest id alone, as often as
    it stands there. Returns ``doc_id, version, keep`` for documents that lose
    lines; ``keep`` lists ``(word, bits)``, where bit ``b`` of word ``w`` tells
    whether line ``64 w + b`` stays. Words without a lost line are left out.

    Rows with the same id count as one document, and so do all rows without an
    id, which counts as the smallest. Equal rows share one bitmap.
    """
    # Written once: sampling the ranges, counting and marking would each split all texts again.
    places = stored(line_places(docs, min_chars), "line-places")
    in_document = W.partitionBy("line", "check", "doc_id").orderBy("position")
    firsts = places.repartitionByRange("line", "doc_id").withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
    repeated = (
        firsts.groupBy("line", "check")
        .agg(F.count(F.lit(1)).alias("holders"), F.max("doc_id").alias("keeper"))
        .where(F.col("holders") >= min_docs)
    )
    lost = with_keeper(places, stored(repeated, "repeated-lines")).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % WORD_BITS)
    words = lost.groupBy("doc_id", "version", F.floor(F.col("position") / WORD_BITS).cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits")
    )
    return words.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """The array ``lines`` without those that the bitmap ``keep`` drops; all of them if it is null."""

    def unpacked(entry: Column, i: Column) -> Column:
        before = F.coalesce(F.get(keep, i - 1)["word"], F.lit(-1))
        return F.concat(F.array_repeat(F.lit(ALL_KEPT).cast("long"), entry["word"] - before - 1), F.array(entry["bits"]))

    # In a one-element array, so that the words are laid out once and not for every line.
    def stays(words: Column) -> Column:
        return F.filter(
            lines,
            lambda _, i: F.bit_get(F.coalesce(F.get(words, F.floor(i / WORD_BITS).cast("int")), F.lit(ALL_KEPT).cast("long")), i % WORD_BITS) == 1,
        )

    return F.coalesce(F.transform(F.array(F.flatten(F.transform(keep, unpacked))), stays)[0], lines)


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` of each row of ``docs``, without the lines that :func:`keep_bitmaps` drops.

    Null texts come back empty. Other columns of ``docs`` are neither read nor returned.
    """
    docs = docs.select("doc_id", "text")
    keep = keep_bitmaps(docs, min_chars, min_docs).withColumnRenamed("doc_id", "id")
    rows = docs.withColumn("row_version", version_of(F.col("text")))
    joined = rows.join(keep, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row_version") == F.col("version")), "left")
    kept = F.when(F.col("keep").isNull(), F.col("lines")).otherwise(kept_lines(F.col("lines"), F.col("keep")))
    return (
        joined.select("doc_id", lines_of(F.col("text")).alias("lines"), "keep")
        .select("doc_id", F.size("lines").cast("long").alias("n_lines"), kept.alias("kept"))
        .select("doc_id", F.array_join("kept", "\n").alias("text"), "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"))
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines lost by each document, with a digest of the text that stays."""
    kept = without_repeated_lines(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
