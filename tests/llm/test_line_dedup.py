import random
from collections import defaultdict

from eventide.llm.line_dedup import document_lines, keep_bitmaps, without_repeated_lines

BLANKS = " \t\n\v\f\r"


def plain_kept(rows, min_chars=40, min_docs=5):
    """What stays of each row, by a table of all lines."""

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    order = lambda i: (i is not None, i or 0)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line
            for line in lines
            if len(key(line)) < min_chars or len(holders[key(line)]) < min_docs or max(holders[key(line)], key=order) == doc_id
        ]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def by_row(rows):
    return sorted(map(tuple, rows), key=repr)


def made_rows():
    rng = random.Random(5)
    shared = [f"{word} É this line is shared by documents of the test" for word in ("Alpha", "beta", "GAMMA", "delta")]
    short = "x" * 39
    rows = [(None, None), (1, ""), (2, None), (3, "\n"), (4, short + "\n" + short)]
    for i in range(10, 60):
        lines = []
        for _ in range(rng.choice([1, 5, 70, 200])):
            line = rng.choice([*shared, short, "", f"only in {i} and nowhere else, whatever the others may say"])
            lines.append(rng.choice(["", " ", "\t\v", "\r"]) + (line.upper() if rng.random() < 0.2 and "É" in line else line) + rng.choice(["", "\f "]))
        rows.append((i, "\n".join(lines)))
    # Repeated rows, an id with two texts, rows without an id.
    return rows + [rows[-1], rows[-2], (59, shared[0]), (None, shared[1]), (None, shared[1] + "\n" + shared[2])]


def test_kept_texts_match_a_plain_table_of_lines(spark):
    rows = made_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS line", "'k' AS keep", "2 AS version", "3 AS id")
    assert by_row(without_repeated_lines(df.repartition(7)).collect()) == by_row(plain_kept(rows))
    assert by_row(without_repeated_lines(df, 10, 2).collect()) == by_row(plain_kept(rows, 10, 2))


def test_line_held_by_all_stays_in_the_last_document_alone(spark):
    line = "the same long line stands in every document of this table"
    df = spark.range(3000).selectExpr("id AS doc_id", f"concat(id, '\n{line}') AS text")
    kept = without_repeated_lines(df).where("n_dropped = 0").collect()
    assert [(r.doc_id, r.text) for r in kept] == [(2999, f"2999\n{line}")]


def test_bitmaps_leave_out_words_without_a_lost_line(spark):
    line = "a line that is long enough to be compared with other lines"
    rows = [(i, "\n".join(["short"] * 6400 + [line, "short"])) for i in range(5)]
    got = keep_bitmaps(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, [tuple(k) for k in r.keep]) for r in got) == [(i, [(100, -2)]) for i in range(4)]


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_job_reports_a_digest_of_what_stays(spark, sf0001):
    import hashlib

    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    expected = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in plain_kept([tuple(r) for r in docs])]
    got = document_lines(spark, sf0001)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert by_row(got.collect()) == by_row(expected)
