"""Secrets in text, found with a trigram index and regular expressions.

Every rule is a regular expression. From it follows which three-character
strings a matching text must hold, as a Boolean query. Each batch of documents
is an index segment: the postings of the queried trigrams say which documents
hold them, the query intersects and unites postings, and only the remaining
candidates are searched with the expression. A rule without a mandatory trigram
searches every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cache
from itertools import product
from re import _constants as ops
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from eventide.llm.tables import read


class Rule(NamedTuple):
    kind: str
    pattern: str
    flags: int = re.ASCII
    #: A match counts only if this holds.
    check: Callable[[re.Match], bool] = lambda match: True


#: Rules every scan has, and rules for the key formats of common services.
BASIC_KINDS = ("assign", "access", "hex")
RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
        lambda match: len(match[2]) >= 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    # Begins no match inside a run of its characters, so that long runs take linear time.
    Rule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
#: Sets of fixed strings larger than this are not multiplied out.
MAX_STRINGS = 64
#: Bytes of text indexed at once.
STEP = 1 << 22

SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
)


def _strings(items: Iterable) -> set[str] | None:
    """All texts that parsed items can match, or None if there are too many."""
    whole = {""}
    for op, value in items:
        if op is ops.LITERAL:
            found = {chr(value)}
        elif op is ops.AT:
            found = {""}
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            found = {chr(c) for _, c in value}
        elif op is ops.SUBPATTERN:
            found = _strings(value[-1])
        elif op is ops.BRANCH:
            each = [_strings(branch) for branch in value[1]]
            found = None if None in each else set().union(*each)
        elif op is ops.MAX_REPEAT and value[1] is not ops.MAXREPEAT and value[1] <= 3:
            once = _strings(value[2])
            counts = range(value[0], value[1] + 1)
            found = once and {"".join(p) for n in counts for p in product(once, repeat=n)}
        else:
            found = None
        if found is None or len(whole) * len(found) > MAX_STRINGS:
            return None
        whole = {a + b for a, b in product(whole, found)}
    return whole


def _must_hold(strings: set[str]) -> list:
    """At least one string occurs, so all of its trigrams do; no demand if one is too short."""
    each = [frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in strings]
    return [] if not all(each) else [["or", *(["and", *sorted(t)] for t in sorted(set(each), key=sorted))]]


def trigram_query(items: Iterable) -> list:
    """The Boolean query that every matching text fulfils: ``["and", ...]`` over trigrams and ``["or", ...]``."""
    demands, run = [], {""}
    for item in items:
        found = _strings([item])
        if found is not None and len(run) * len(found) <= MAX_STRINGS:
            run = {a + b for a, b in product(run, found)}
            continue
        demands += _must_hold(run)
        run = found or {""}
        op, value = item
        if found is None and op is ops.SUBPATTERN:
            demands += trigram_query(value[-1])[1:]
        elif found is None and op is ops.MAX_REPEAT and value[0] > 0:
            demands += trigram_query(value[2])[1:]
        elif found is None and op is ops.BRANCH:
            branches = [trigram_query(branch) for branch in value[1]]
            demands += [["or", *branches]] if all(len(b) > 1 for b in branches) else []
    return ["and", *demands, *_must_hold(run)]


@cache
def _compiled() -> tuple[list, list[str], np.ndarray]:
    """Each rule with its expression and query, the queried trigrams, and a table from trigram to its number."""
    rules = [(r, re.compile(r.pattern, r.flags), trigram_query(parser.parse(r.pattern, r.flags))) for r in RULES]

    def leaves(query: list) -> set[str]:
        return set().union(*({q} if isinstance(q, str) else leaves(q) for q in query[1:]))

    trigrams = sorted(set().union(*(leaves(query) for *_, query in rules)))
    number = np.zeros(1 << 24, np.uint8 if len(trigrams) < 256 else np.uint16)
    for i, trigram in enumerate(trigrams):
        number[int.from_bytes(trigram.encode(), "big")] = i + 1
    return rules, trigrams, number


def _postings(texts: list[str]) -> np.ndarray:
    """Which text (column) holds which queried trigram (row), letters in either case."""
    _, trigrams, number = _compiled()
    postings = np.zeros((len(trigrams) + 1, len(texts)), bool)
    encoded = [t.encode().lower() + b"\n\n" for t in texts]
    ends = np.cumsum([len(t) for t in encoded])
    joined = np.frombuffer(b"".join(encoded), np.uint8)
    for at in range(0, len(joined), STEP):
        part = joined[at : at + STEP + 2].astype(np.uint32)
        found = number[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
        hits = np.flatnonzero(found)
        postings[found[hits], np.searchsorted(ends, hits + at, side="right")] = True
    return postings[1:]


def _holds(query: list | str, postings: np.ndarray) -> np.ndarray:
    if isinstance(query, str):
        return postings[_compiled()[1].index(query)]
    parts = [_holds(q, postings) for q in query[1:]]
    if query[0] == "or":
        return np.logical_or.reduce(parts)
    return np.logical_and.reduce(parts) if parts else np.ones(postings.shape[1], bool)


def find_secrets(texts: list[str]) -> list[list[dict]]:
    """The secrets of each text by start, then in the order of ``RULES``."""
    postings = _postings(texts)
    found: list[list[dict]] = [[] for _ in texts]
    for rule, expression, query in _compiled()[0]:
        for i in np.flatnonzero(_holds(query, postings)):
            found[i] += [
                {"kind": rule.kind, "start": m.start(), "end": m.end()} for m in expression.finditer(texts[i]) if rule.check(m)
            ]
    return [sorted(spans, key=lambda s: s["start"]) for spans in found]


def _segments(texts: pd.Series) -> pd.Series:
    """Index and search a batch in segments of about ``STEP`` characters."""
    out, segment, size = [], [], 0
    for text in texts:
        segment.append(text or "")
        size += len(segment[-1])
        if size >= STEP:
            out += find_secrets(segment)
            segment, size = [], 0
    return pd.Series(out + find_secrets(segment) if segment else out, dtype=object)


def with_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of ``kind, start, end`` in code points (end exclusive).

    Matches of one kind do not overlap; kinds may. Null and empty texts have
    none, texts are searched whole, and repeated rows get the same spans. An
    existing column ``secrets`` is replaced.
    """
    return docs.withColumn("secrets", F.pandas_udf(_segments, SPANS)(text_column))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the basic kinds, and all spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("secrets", lambda s: s.kind.isin(*BASIC_KINDS))
    return with_secrets(read(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *map(count, BASIC_KINDS), F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
