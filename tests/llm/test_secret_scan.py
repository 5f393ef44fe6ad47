import random
import re
from re import _parser as parser

from eventide.llm.secret_scan import RULES, find_secrets, trigram_query, with_secrets

#: Made-up credentials for the test; none was ever valid.
PARTS = [
    'token = "', "PassWord:", "api_key=", "APIKEY'  : '", "secret", "abc", "abcdef", "x" * 7, "AKIA" + "Q7" * 8, "AKIA" + "Z" * 9, "0af9" * 6,
    "deadbeef", "ghp_" + "a1" * 18, "xoxb-1234567890ab", "-----BEGIN RSA PRIVATE KEY-----", "é", "ſecret=abcdefg", "toKen=abcdefg", " ", "\n", "=",
]


def plain(text):
    """Every rule over every text, the basic three in their plainest form."""
    low = re.ASCII | re.IGNORECASE
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", m.start(), m.end()) for m in re.finditer(assign, text, low) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    found += [(r.kind, m.start(), m.end()) for r in RULES[3:] for m in re.finditer(r.pattern, text)]
    order = [r.kind for r in RULES]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def test_equals_a_search_without_index(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choice(PARTS) for _ in range(rng.randint(1, 12)))) for i in range(800)]
    rows += [(900, None), (901, ""), (902, "word " * 1_200_000 + "token=abcdef"), rows[0]]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS secrets", "2 AS kind")
    got = with_secrets(df.repartition(3)).select("doc_id", "secrets").collect()
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        assert [tuple(s) for s in r.secrets] == plain(texts[r.doc_id] or "")
    assert with_secrets(df.where("false")).count() == 0


def test_long_run_that_almost_is_a_token_takes_linear_time():
    run = "eyJ" * 1_700_000
    assert find_secrets([f"{run} BEGIN eyJ{'a' * 9}.eyJ{'b' * 9}.c"]) == [[{"kind": "signed_token", "start": 5_100_007, "end": 5_100_034}]]


def test_queries_name_mandatory_trigrams():
    query = lambda pattern: trigram_query(parser.parse(pattern))
    assert query("AKIA[A-Z0-9]+") == ["and", ["or", ["and", "aki", "kia"]]]
    assert query("[0-9a-f]+") == ["and"]
    assert query("(abc|abd)x*") == ["and", ["or", ["and", "abc"], ["and", "abd"]]]
    assert query("(abcd+|xyz.)") == ["and", ["or", ["and", ["or", ["and", "abc"]]], ["and", ["or", ["and", "xyz"]]]]]
    assert query("ab?c") == ["and"]
    assert find_secrets([]) == []
