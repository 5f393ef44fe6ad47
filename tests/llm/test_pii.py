import hashlib
import random
import re

from eventide.llm.pii import document_identifiers, listed, personal_data, redacted


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        x = int(d) * (1 + i % 2)
        total += x - 9 if x > 9 else x
    return total % 10 == 0


def plain_spans(text):
    """The four rules, each match checked after it is found."""
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, ok in rules for m in re.finditer(p, text or "") if ok(m[0])]


def as_text(spans):
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


#: Made-up addresses and numbers for the test.
PARTS = [
    "a.b@mail.example.com", "x@y", "x@y.z_w@v.u", "@a.b", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8.9", "007.0.0.00255",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004", "1 2 3", "+1 (555) 010-9999", "+12", "+49 30 1234567.",
    "é", "🙂", " ", "\n", "the", "call", "--", "(", "+1 - - 2", "99 4111111111111111",
]


def test_rules_equal_the_plain_patterns(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(PARTS) + rng.choice(["", " "]) for _ in range(rng.randint(1, 30)))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, "7" * 2000), (903, "1 " * 2000), (904, "ab." * 1000), (905, "1.2.3.4 " * 800), rows[0]]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'s' AS rule_spans", "1 AS row", "2 AS other")
    found = personal_data(df.repartition(5))
    assert found.columns == ["doc_id", "text", "row", "other", "rule_spans", "all_spans"]
    got = found.select("doc_id", listed(found.rule_spans).alias("rule"), listed(found.all_spans).alias("all")).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        assert r.rule == as_text(plain_spans(texts[r.doc_id])), texts[r.doc_id][:200]
        assert set(r.rule.split(",")) <= {*r.all.split(","), ""}


def test_long_runs_take_linear_time(spark):
    texts = ["7" * 300_000, "1 " * 200_000, "ab." * 200_000 + "@", "+1" * 200_000, "1." * 200_000 + " a@b.cd"]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.s for r in found.select("doc_id", listed(found.rule_spans).alias("s")).collect()}
    assert [spans[i] for i in range(4)] == [""] * 4
    assert spans[4].startswith("email:400001:400007,ip:0:7,ip:8:15,") and spans[4].count("ip:") == 50_000


def test_contexts_of_known_numbers_find_unseen_ones(spark):
    rows = [(i, f"Nice town. Ring me: +1 555 010-{1000 + i} soon") for i in range(12)]
    rows += [(50, "é Ring  me: 555-0199 now"), (51, "order number 555-0199"), (52, "item 1234567"), (53, "ring me: never")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data(df)
    spans = {r.doc_id: r.s for r in found.select("doc_id", listed(found.all_spans).alias("s")).collect()}
    assert spans[50] == "phone:12:20" and spans[52] == spans[53] == spans[51] == ""
    texts = {r.doc_id: r.text for r in redacted(df).collect()}
    assert texts[50] == "é Ring  me: [phone] now" and texts[52] == "item 1234567"
    assert texts[3] == "Nice town. Ring me: [phone] soon"


def test_copies_and_common_unseen_numbers_are_found(spark):
    """Neither copies of a text nor many different unseen numbers hide a pattern; another kind and dates do."""
    # Made-up numbers for the test.
    texts = [f"Ring me: +1 555 010-{1000 + i}" for i in range(12)] + ["Ring me: 555-0199"] * 4
    texts += [f"Ring me: 555-{2000 + i}" for i in range(40)] + ["Ring me: 2024-05-06"]
    texts += [f"order number 555-{2000 + i}" for i in range(6)] + [f"order number 777-{2000 + i}" for i in range(40)]
    texts += [f"write to +1 555 020-{1000 + i}" for i in range(6)] + [f"write to u{i}@mail.example.com" for i in range(6)] + ["write to 555-0199"]
    texts += [f"seen on +1 555 030-{1000 + i}" for i in range(6)] + [f"seen on 2024-05-{10 + i}" for i in range(6)] + ["seen on 555-0198"]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.s for r in found.select("doc_id", listed(found.all_spans).alias("s")).collect()}
    for i, text in enumerate(texts):
        unseen = text.startswith("Ring me: 555")
        assert (spans[i] != "") == (unseen or "+" in text or "@" in text), text
        assert not unseen or spans[i] == "phone:9:17"


def test_identifiers_with_spaces_brackets_and_letters_are_found(spark):
    # Made-up numbers for the test.
    forms = [
        "555 010 0199", "0171 234 5678", "(555) 010-0199", "(0171)2345678", "0171/2345678", "1 (555) 010-0199", "01 23 45 67 89",
        "AB1234567", "C01X00T47", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "555-0199", "a@host",
    ]
    ends = ["", " now", " 3 times", ". 2024 was", " 1.2.3.4", " 12@mail.example.com", " 10:30"]
    texts = [f"Ring me: +1 555 010-{1000 + i}" for i in range(12)] + [f"Ring me: {form}{end}" for form in forms for end in ends]
    texts += ["Ring me: 12 3 4 5 6 7", "Ring me: 12 dogs", "Ring me: covid-19"]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.s for r in found.select("doc_id", listed(found.all_spans).alias("s")).collect()}
    for i, (form, end) in enumerate(((form, end) for form in forms for end in ends), 12):
        assert f"phone:9:{9 + len(form)}" in spans[i].split(","), (texts[i], spans[i])
    assert [spans[len(texts) - i] for i in (1, 2, 3)] == [""] * 3


def test_redaction_keeps_the_rest_of_the_text(spark):
    df = spark.createDataFrame([(1, "(4111 1111 1111 1111 a@b.cd)", "é"), (2, None, None)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, redacted(df).collect())) == [(1, "([card] [email])", "é"), (2, None, None)]


def test_documents_and_empty_table(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = document_identifiers(spark, sf0001).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(as_text(spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
