import random
import re

from eventide.llm.license_scan import NAMES, document_licenses, license_spans

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PARTS = ["GNU General", "Public License", "gnu", "general public license", "Apache", "License,", "MIT", "CC BY-NC", "cc", "by", "É", "x", "\n", "ſ", "9"]


def words_of(text):
    return WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_names(text):
    words = words_of(text)
    return sorted(
        (i, n.label) for n in NAMES for i in range(len(words)) if words[i : i + len(n.text.split())] == n.text.split()
    )


def test_names_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "..."), (903, "cc by " * 60_000), rows[0]]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS label", "2 AS pos", "3 AS row")
    got = license_spans(df.repartition(3)).collect()
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        assert r.n_words == len(words_of(texts[r.doc_id]))
        assert sorted((s.start, s.label) for s in r.found if s.is_name) == plain_names(texts[r.doc_id])
    assert license_spans(df.where("false")).count() == 0


def test_changed_notices_are_found_and_prose_is_not(spark):
    notice = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"
    rows = [(1, f"é {notice}."), (2, "A person obtaining software is free. Permission is granted to copy any of this charge."), (3, notice[:40])]
    found = {r.doc_id: r.found for r in license_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.label, s.start, s.end) for s in found[1]] == [("mit", 1, 18)]
    assert found[2] == found[3] == []


def test_every_document(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = document_licenses(spark, sf0001).collect()
    assert len(got) == len(texts)
    for r in got:
        names = plain_names(texts[r.doc_id])
        places = [i for i, _ in names]
        assert (r.n_base, r.first_word, r.last_word) == (len(names), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in names})) and 0 <= r.score <= 1
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""}
