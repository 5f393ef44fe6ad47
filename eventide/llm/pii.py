"""Personal data in text: rules find plain cases, learned contexts find the rest.

Four rules find e-mail addresses, IP addresses, card numbers and phone numbers.
What they find seeds a search for identifiers that no rule covers, such as a
phone number without a country code. The two words before an identifier are its
pattern. Patterns and identifiers form a graph, scored in rounds: a pattern is
as good as the different identifiers behind it that are known to be personal,
against those of another kind and dates. Identifiers that nothing is known about
weigh little, and copies of a text add nothing. An identifier is as good as its
best pattern. Patterns that stay reliable mark every other identifier-like text
behind them, except dates.

Texts are read once, with built-in functions only. The graph holds matches and
their contexts, not texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read, stored

KINDS = ("email", "ip", "card", "phone")

# Loops are possessive, and no match starts inside a run of its first characters
# unless the previous match ended there, so long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
ADDRESS = r"[0-9]++(?:\.[0-9]++){3}"
#: What shows that digits belong to a word, an e-mail address or a time of day.
GOES_ON = r"[._%+-]*+[A-Za-z0-9@]|:[0-9]"
#: Identifier-like text that is no address, by form; the first form that fits counts.
FORMS = (
    # A name at a bare host.
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?!\.[A-Za-z0-9-])",
    # An international account number, in groups of four or in one piece.
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,7}+"
    r"(?: ?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3}(?![A-Za-z0-9]))?+(?![A-Za-z0-9])",
    # Six digits or more, in groups with spaces, slashes and brackets between them.
    r"(?<![A-Za-z0-9])(?=\(?[0-9](?:(?:[ ()/._-]{1,4}(?=[0-9][0-9)]))?[0-9]){5})"
    rf"(?:\([0-9]{{1,6}}\)|(?!{ADDRESS})[0-9](?:[._-]*+[0-9])*+(?!{GOES_ON}))"
    rf"(?:[ /-]{{0,3}}+(?:\([0-9]{{1,6}}\)|(?!{ADDRESS}|[0-9]{{9}})[0-9](?:[._-]*+[0-9])++(?!{GOES_ON})))*+",
    # Up to four letters before a word with five digits or more.
    r"(?<![A-Za-z0-9])[A-Za-z]{1,4}+-?(?=[0-9])(?=(?:[A-Za-z._-]{0,3}[0-9]){5})[A-Za-z0-9._-]*[A-Za-z0-9]",
    # Six characters or more from a digit on.
    r"[0-9](?<![A-Za-z0-9][0-9])(?![0-9]*+(?:\.[0-9]++){3})[A-Za-z0-9._-]{4,}[A-Za-z0-9]",
)
IDENTIFIER = "|".join(FORMS)
#: Short texts without which a pattern cannot match; most documents are skipped by them.
HINTS = {
    EMAIL: "@",
    IP: r"[0-9]\.[0-9]",
    CARD: "[0-9](?:[ -]?[0-9]){12}",
    PHONE: r"\+[0-9]",
    IDENTIFIER: "[0-9][A-Za-z0-9._-]{4}|[0-9][0-9 ()/._-]{4}|@",
}
IP_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: A reliable pattern stands before this many different known identifiers ...
MIN_IDENTIFIERS = 5
#: ... which make up this share of the different identifiers behind it, as weighted below.
MIN_SHARE = 0.8
#: Weight of an identifier that nothing is known about: ten of them to each known one still pass.
UNSEEN = 0.025
#: The same behind a pattern with fewer known identifiers, which rests on guesses: half of them must be shared.
UNSEEN_BY_GUESS = 0.25
#: Identifier-like text that is known to be none.
DATE = r"^(?:(?:19|20)[0-9]{2}([./_-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./_-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})$"
PART = 256

SPAN = "struct<start:int,end:int,value:string,before:string>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: start and end in code points, the value, and the two words before it.

    Positions are running sums over the texts between matches. They are summed
    up in parts of ``PART`` matches, as a growing array is copied at each step.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.array().cast(f"array<{SPAN}>")

    def step(done: Column, at: Column) -> Column:
        start = done.end + F.length(at.gap)
        # Read backwards, so that the search begins at the words wanted.
        context = F.reverse(F.regexp_extract(F.reverse(at.gap), r"^\s*+\S++(?:\s++\S++)?+", 0))
        before = F.trim(F.regexp_replace(F.regexp_replace(F.lower(context), "[0-9]", "0"), r"\s+", " "))
        end = start + F.length(at.value)
        span = F.struct(start.alias("start"), end.alias("end"), at.value.alias("value"), before.alias("before"))
        return F.struct(end.alias("end"), F.concat(done.spans, F.array(span)).alias("spans"))

    def placed(found: Column) -> Column:
        def part(i: Column) -> Column:
            return F.slice(found, i * PART + 1, F.lit(PART))

        def skip(done: Column, i: Column) -> Column:
            size = F.aggregate(part(i), F.lit(0), lambda n, at: n + F.length(at.gap) + F.length(at.value))
            here = F.struct(i.alias("part"), done.end.alias("end"))
            return F.struct((done.end + size).alias("end"), F.concat(done.parts, F.array(here)).alias("parts"))

        begun = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<part:int,end:int>>").alias("parts"))
        parts = F.aggregate(F.sequence(F.lit(0), F.floor(F.size(found) / PART).cast("int")), begun, skip, lambda done: done.parts)
        return F.flatten(
            F.transform(
                parts,
                lambda p: F.aggregate(part(p.part), F.struct(p.end.alias("end"), empty.alias("spans")), step, lambda done: done.spans),
            )
        )

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda at: at.value.isNotNull())
    return F.when(text.rlike(HINTS[pattern]), _bound(pairs, placed)).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum ends in 0."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        double = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, double).otherwise(digit)

    in_range = F.length(digits).between(13, 19)
    return in_range & (F.aggregate(F.sequence(F.lit(1), F.when(in_range, F.length(digits)).otherwise(1)), F.lit(0), add) % 10 == 0)


def rule_spans(text: Column) -> dict[str, Column]:
    """What each rule finds; a match that fails its check is dropped whole."""

    return {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), lambda s: s.value.rlike(rf"^(?:{IP_PART}\.){{3}}{IP_PART}$")),
        "card": F.filter(matches(text, CARD), lambda s: _is_card(s.value)),
        "phone": F.filter(matches(text, PHONE), lambda s: F.length(_digits(s.value)).between(9, 15)),
    }


def reliable_patterns(known: DataFrame, other: DataFrame) -> DataFrame:
    """Patterns ``before`` that announce one ``kind`` of identifier, scored over the pattern graph.

    ``known (before, value, kind)`` comes from the rules and ``other (before,
    value)`` is identifier-like text. An empty pattern never counts. Rounds go
    on until one finds no new pattern; patterns once found stay.
    """
    edges = stored(
        known.select("before", "value", "kind")
        .unionByName(other.select("before", "value", F.lit(None).cast("string").alias("kind")))
        .where("before <> ''")
        .distinct(),
        "pattern-graph",
    )
    is_date = F.col("value").rlike(DATE)
    totals = edges.groupBy("before").agg(
        F.count("kind").alias("known"),
        F.count_if(F.col("kind").isNull() & is_date).alias("dates"),
        F.count_if(F.col("kind").isNull() & ~is_date).alias("unseen"),
    )
    seeds = edges.where("kind IS NOT NULL").withColumns({"score": F.lit(1.0), "guess": F.lit(False)})
    unseen = edges.where(F.col("kind").isNull() & ~is_date).drop("kind")
    scored = seeds
    sure = F.col("identifiers") - F.col("guesses")
    weight = F.when(sure >= MIN_IDENTIFIERS, UNSEEN).otherwise(UNSEEN_BY_GUESS)
    # Known identifiers of every kind, so those of another kind count against the pattern.
    of_all = F.col("known") + F.col("guesses") + F.col("dates") + weight * (F.col("unseen") - F.col("guesses"))
    found = -1
    while True:
        patterns = stored(
            scored.groupBy("before", "kind")
            .agg(F.sum("score").alias("hits"), F.count("*").alias("identifiers"), F.count_if("guess").alias("guesses"))
            .join(totals, "before")
            .withColumn("share", F.col("hits") / of_all)
            .where((F.col("identifiers") >= MIN_IDENTIFIERS) & (F.col("share") >= MIN_SHARE))
            .select("before", "kind", "share"),
            "patterns",
        )
        before, found = found, patterns.count()
        if found <= before:
            break
        values = unseen.join(patterns, "before").groupBy("value", "kind").agg(F.max("share").alias("score"))
        scored = seeds.unionByName(unseen.join(values, "value").withColumn("guess", F.lit(True)))
    return patterns.groupBy("before").agg(F.max_by("kind", F.struct("share", "kind")).alias("kind"))


def personal_data(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, with ``rule_spans`` and ``all_spans``: where personal data stands.

    Both are arrays of ``kind, start, end`` in code points (end exclusive), by
    kind in the order of ``KINDS`` and then by start. ``all_spans`` adds what
    reliable patterns find outside the rules' spans. Null and empty texts have
    no spans, repeated rows get the same ones, and texts are read whole.
    Columns of the same names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rules = rule_spans(text)
    kept = [c for c in keep or docs.columns if c not in ("rule_spans", "all_spans")]
    return _with_patterns(
        docs.select(
            F.struct(*kept).alias("doc"),
            *(spans.alias(kind) for kind, spans in rules.items()),
            matches(text, IDENTIFIER).alias("other"),
        )
    )


def _tagged(kind: str) -> Column:
    rank = KINDS.index(kind)
    return F.transform(kind, lambda s: F.struct(F.lit(rank).alias("rank"), s.start.alias("start"), s.end.alias("end"), s.value.alias("value"), s.before.alias("before")))


def _with_patterns(found: DataFrame) -> DataFrame:
    def apart(found: Column) -> Column:
        # A group of digits that turned out to stand alone is too short.
        free = F.filter(found.other, lambda o: (F.length(o.value) >= 6) | o.value.contains("@"))
        free = F.filter(free, lambda o: ~F.exists(found.known, lambda k: (k.start < o.end) & (o.start < k.end)))
        return F.struct(found.known.alias("known"), free.alias("other"))

    # Written once, so that the row numbers hold for everything that follows.
    found = stored(
        found.select(
            F.monotonically_increasing_id().alias("row"),
            "doc",
            _bound(F.struct(F.concat(*(_tagged(kind) for kind in KINDS)).alias("known"), "other"), apart).alias("found"),
        ).select("row", "doc", "found.*"),
        "identifiers",
    )
    kinds = F.array(*map(F.lit, KINDS))
    known = found.select(F.explode("known").alias("s")).select("s.before", "s.value", kinds[F.col("s.rank")].alias("kind"))
    other = found.select("row", F.explode("other").alias("s")).select("row", "s.*")
    learned = (
        other.where(~F.col("value").rlike(DATE))
        .join(reliable_patterns(known, other), "before")
        .groupBy("row")
        .agg(F.collect_list(F.struct((F.array_position(kinds, F.col("kind")) - 1).cast("int").alias("rank"), "start", "end")).alias("learned"))
    )

    def named(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(kinds[s.rank].alias("kind"), s.start.alias("start"), s.end.alias("end")))

    plain = F.transform("known", lambda s: F.struct(s.rank.alias("rank"), s.start.alias("start"), s.end.alias("end")))
    more = F.coalesce("learned", F.array().cast("array<struct<rank:int,start:int,end:int>>"))
    return found.join(learned, "row", "left").select(
        "doc.*", named(plain).alias("rule_spans"), named(F.array_sort(F.concat(plain, more))).alias("all_spans")
    )


def redacted(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind in brackets, such as ``[email]``.

    Spans that overlap are replaced together, under the kind that starts first.
    Texts without personal data, null ones included, stay as they are.
    """
    text = F.col(text_column)
    spans = F.array_sort(F.transform("all_spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done.end + 1, s.start - done.end)
        return F.struct(
            F.greatest(done.end, s.end).alias("end"),
            F.when(s.start < done.end, done.parts).otherwise(F.concat(done.parts, F.array(gap, F.concat(F.lit("["), s.kind, F.lit("]"))))).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(
        spans, start, step, lambda done: F.concat(F.array_join(done.parts, ""), F.substring(text, done.end + 1, F.length(text)))
    )
    found = personal_data(docs, text_column)
    return found.withColumn(text_column, F.when(F.size("all_spans") > 0, clean).otherwise(text)).drop("rule_spans", "all_spans")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per rule, a digest of the rules' spans, and all spans."""
    found = personal_data(read(spark, tables_dir, "documents"), keep=["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("rule_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(F.col("rule_spans")), 256).alias("base_sha256"), listed(F.col("all_spans")).alias("spans")
    )
