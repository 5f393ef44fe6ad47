"""License names and notices in text, by diagonal voting.

The hashes of all word pairs of every document are joined to the word pairs of
the license templates. A shared pair votes for a diagonal: its place in the
document minus its place in the template. An undisturbed copy puts all votes on
one diagonal; an inserted or missing word moves the rest to a neighbouring one,
so neighbouring diagonals are merged before the share of the template that was
found is checked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.llm.tables import read


class Template(NamedTuple):
    label: str
    text: str


#: Names that count wherever their words stand in a row.
NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
#: Opening words of license notices, which may be slightly changed.
NOTICES = (
    Template("apache", "licensed under the apache license version 2 0"),
    Template("apache", "you may not use this file except in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    Template("cc-by", "licensed under a creative commons attribution"),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
)
#: Part of a notice's word pairs that must be found.
MIN_SHARE = 0.8
#: Diagonals this close belong to one copy of a notice.
NEAR = 2
#: ASCII characters that end a word, once letters are lower-cased.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def template_pairs(spark: SparkSession) -> DataFrame:
    """One row per word pair of each template; the number of rows is fixed by the template lists."""
    rows = []
    for number, template in enumerate(NAMES + NOTICES):
        words = template.text.split()
        for at, (first, second) in enumerate(zip(words, words[1:], strict=False)):
            rows.append((number, template.label, number < len(NAMES), len(words) - 1, at, 1 << at, first, second))
    pairs = spark.createDataFrame(rows, "template int, label string, is_name boolean, pairs int, at int, bit long, t_first string, t_second string")
    return pairs.withColumn("t_hash", F.xxhash64("t_first", "t_second"))


def license_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Names and notices of licenses in each text, one row per document.

    Returns ``doc_id``, ``n_words``, and ``found``: an array of ``label,
    is_name, start, end, share`` with word numbers (from 0, end exclusive) and
    the part of the template found. Null and empty texts have no words. Texts
    are read whole, and a repeated row is one more document.
    """
    # Only the Kelvin sign lower-cases to an ASCII letter on its own (k), which no license name holds.
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text_column), F.lit(""))), BREAKS), lambda w: w != "")
    listed = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), words.alias("words"))
    # The last word has no successor; its row carries the number of words.
    zipped = F.transform("words", lambda w, i: F.struct(w.alias("first"), F.get("words", i + 1).alias("second")))
    pairs = listed.select("row", "doc_id", F.posexplode_outer(zipped).alias("pos", "pair")).select(
        "row", "doc_id", "pos", "pair.first", "pair.second"
    )
    same = (F.xxhash64("first", "second") == F.col("t_hash")) & (F.col("first") == F.col("t_first")) & (F.col("second") == F.col("t_second"))
    votes = pairs.join(F.broadcast(template_pairs(docs.sparkSession)), same, "left").where("template IS NOT NULL OR second IS NULL")

    keys = ["row", "doc_id", "template", "label", "is_name", "pairs"]
    diagonals = votes.groupBy(*keys, (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.bit_or("bit").alias("seen"),
        F.min("pos").alias("start"),
        (F.max("pos") + 2).alias("end"),
        F.max(F.when(F.col("template").isNull(), F.coalesce("pos", F.lit(-1)) + 1)).alias("n_words"),
    )
    along = W.partitionBy("row", "template").orderBy("diagonal")
    # A name needs its exact words, so each of its diagonals stands alone.
    gap = F.col("is_name") | (F.col("diagonal") - F.lag("diagonal").over(along) > NEAR)
    copies = (
        diagonals.withColumn("begins", F.coalesce(gap, F.lit(True)).cast("int"))
        .withColumn("copy", F.sum("begins").over(along))
        .groupBy(*keys, "copy")
        .agg(F.bit_or("seen").alias("seen"), F.min("start").alias("start"), F.max("end").alias("end"), F.max("n_words").alias("n_words"))
        .withColumn("share", F.bit_count("seen") / F.col("pairs"))
    )
    verified = F.col("share") >= F.when(F.col("is_name"), 1.0).otherwise(MIN_SHARE)
    return copies.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_list(F.when(verified, F.struct("label", "is_name", "start", "end", "share"))).alias("found"),
    ).drop("row")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named or quoted in every document, with the places of plain names."""

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans.label)), ",")

    names = F.filter("found", lambda s: s.is_name)
    return license_spans(read(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(names.start).cast("long").alias("first_word"),
        F.array_max(names.start).cast("long").alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"),
    )
