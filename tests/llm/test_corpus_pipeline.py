import os
import random

import numpy as np
import pytest

from corpus_pipeline import STAGES, hide_personal_data, keep_good, keep_one_of_each_group, pack, run

#: Names that the operators use for columns of their own.
CLASHES = ["row_key", "quality_score", "rule_spans", "all_spans", "doc", "row", "component_id", "ids", "label", "kind"]


def documents(spark, rows):
    """``rows (doc_id, text)`` as documents, with one more column for each name an operator uses."""
    docs = spark.createDataFrame([(i, t, None if t is None else len(t)) for i, t in rows], "doc_id long, text string, n_chars int")
    return docs.selectExpr("*", *[f"concat('{c}', doc_id) AS {c}" for c in CLASHES])


def check_other_columns(docs, kept):
    assert kept.columns == docs.columns
    for r in kept.collect():
        assert all(r[c] == (None if r.doc_id is None else f"{c}{r.doc_id}") for c in CLASHES)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b", "c", "d"))
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (2, three), (None, four), (7, four), (9, four)]
    docs = documents(spark, rows)
    kept = keep_one_of_each_group(spark, docs.repartition(3), "")
    check_other_columns(docs, kept)
    assert sorted([(r.doc_id, r.text) for r in kept.collect()], key=lambda r: r[1]) == [(1, one), (None, two), (2, three), (7, four)]


@pytest.fixture
def labelled(spark, tmp_path):
    """Made-up prose (good) and shouted words (bad), with labels for most."""
    rng = random.Random(3)
    words = ["river", "stone", "walks", "under", "the", "a", "quiet", "of", "bridge", "and", "light"]
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(words) for _ in range(60)) + f" {i}"
        rows.append((i, text if i % 2 else text.upper().replace(" ", "!! ")))
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return rows, str(tmp_path)


def test_rejected_documents_go(spark, labelled):
    rows, folder = labelled
    docs = documents(spark, [*rows, rows[1], (None, rows[1][1]), (None, None)])
    kept = keep_good(spark, docs, folder)
    check_other_columns(docs, kept)
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(1) == 2 and None in ids
    assert np.mean([(i in ids) == (i % 2 == 1) for i in range(400)]) > 0.97


def test_personal_data_gives_way_to_its_kind(spark):
    # Made-up addresses.
    docs = documents(spark, [(1, "write to a.b@mail.example.com now"), (2, "nothing"), (3, None), (None, "1.2.3.4"), (4, "")])
    clean = hide_personal_data(spark, docs, "")
    check_other_columns(docs, clean)
    got = {(r.doc_id, r.text, r.n_chars) for r in clean.collect()}
    assert got == {(1, "write to [email] now", 20), (2, "nothing", 7), (3, None, None), (None, "[ip]", 4), (4, "", 0)}


def test_packing_keeps_large_ids_next_to_null_ones(spark):
    docs = documents(spark, [(9007199254740993, "one two"), (None, "three"), (5, None)])
    assert {r.doc_id for r in pack(spark, docs, "").collect()} == {9007199254740993, None, 5}


def test_all_stages_in_turn(spark, labelled):
    rows, folder = labelled
    copies = [(1000 + i, t) for i, t in rows if i % 2]
    documents(spark, [*rows, *copies, (None, None)]).write.parquet(f"{folder}/documents.parquet")
    assert [name for name, _ in STAGES] == ["quality", "near-duplicates", "personal-data", "packing"]
    pieces = run(spark, folder).toPandas()
    kept = set(pieces.doc_id.dropna().astype(int))
    assert kept <= set(range(400)) and len({i for i in range(400) if i % 2} - kept) < 10
    assert pieces.length.sum() > 50 * len(kept)


def test_empty_documents(spark, labelled):
    docs = documents(spark, []).where("false")
    for _, stage in STAGES:
        assert stage(spark, docs, labelled[1]).count() == 0
