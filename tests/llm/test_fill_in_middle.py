import hashlib
import random
import re

import pytest

from eventide.llm.fill_in_middle import arranged, decompress, document_middles, fill_in_middle, frames_of, framed, restored, with_digests


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_middle(doc_id, text, seed, rate=100, suffix_first=50):
    """The same cuts on a whole text in memory."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return doc_id, n, "plain", None, None, sha(text), sha(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < suffix_first:
        form, out = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, out = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, len(prefix), len(middle), sha(out), sha(text)


def texts():
    rng = random.Random(9)
    words = ["line", "é", "漢字", "🙂", "\n", "\n\n", "\r", "<P", "S>", "<", "x" * 300]
    made = ["".join(rng.choice(words) for _ in range(rng.choice([1, 3, 30, 900]))) for _ in range(120)]
    return [None, "", "\n", "\n\n", "no end", "<P>", "a\n<M>b", "tail<", *made, made[0], "long line " * 40_000, "many\nlines 🙂\n" * 30_000]


def by_id(rows):
    return sorted(map(tuple, rows), key=repr)


def test_digests_match_cuts_of_whole_texts(spark):
    rows = [*enumerate(texts()), (None, "one\ntwo\nthree"), (3, "other\ntext\n"), (3, "other\ntext\n")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS frames", "'y' AS form")
    stored = framed(df.repartition(5))
    assert by_id(with_digests(fill_in_middle(stored, 7)).drop("output").collect()) == by_id(plain_middle(i, t, 7) for i, t in rows)
    other = with_digests(fill_in_middle(stored, 8, rate=0.3, suffix_first=0.9)).drop("output").collect()
    assert by_id(other) == by_id(plain_middle(i, t, 8, 30, 90) for i, t in rows)


@pytest.mark.parametrize("frame_bytes", [1, 7, 64])
def test_every_cut_of_small_frames_gives_the_text_back(frame_bytes):
    units = ["a\n", "\n", "é\n", "longer line\n", "\n", "end"]
    text = "".join(units)
    frames = frames_of(text.encode(), frame_bytes)
    for first in range(7):
        for last in range(first, 7):
            prefix, middle, suffix = "".join(units[:first]), "".join(units[first:last]), "".join(units[last:])
            for form, expected in (("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"), ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}")):
                prefix_chars, middle_chars, output = arranged(frames, form, first, last)
                assert (prefix_chars, middle_chars) == (len(prefix), len(middle))
                assert b"".join(map(decompress, output)).decode() == expected
                assert b"".join(map(decompress, restored(output, form))).decode() == text


def test_empty_table(spark):
    assert with_digests(fill_in_middle(framed(spark.createDataFrame([], "doc_id long, text string")), 7)).count() == 0


def test_job_covers_all_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    got = document_middles(spark, sf0001)
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert by_id(got.collect()) == by_id(plain_middle(r.doc_id, r.text, 7) for r in docs)
