"""Document fingerprints that follow edit distance, by order MinHash.

A text is a list of word triples. A triple's repetitions are numbered, so each
counts. Hashes of the numbered triples are split into 32 ranges, and each range
keeps the two smallest; a range with only one borrows the next hash above it.
The two are hashed together in the order in which they stand in the text, so
moving text changes a fingerprint as well as replacing it. The likeness of two
texts is the share of ranges whose hashes agree.

Everything is built-in array functions over one text, in time that grows with
its length; sorting arrays of longs is the main cost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.llm.tables import read

#: Low bits of a number that hold a position in the text; the hash is above them.
POSITION_BITS = 28
POSITION = (1 << POSITION_BITS) - 1
#: The top five bits of a hash name its range.
RANGE_SHIFT = 59
#: Neighbouring documents are compared within groups of about this many rows.
ROWS_PER_GROUP = 1024
#: Beyond so many groups, groups grow instead, so that the list of their borders stays within 2 MB.
MOST_GROUPS = 1 << 16


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _hash_at(value: Column, position: Column) -> Column:
    return value.bitwiseAND(F.lit(~POSITION)).bitwiseOR(position.cast("long"))


def _firsts(numbers: Column, shift: int) -> Column:
    """Indexes at which the bits above ``shift`` differ from those of the number before; null elsewhere is left out."""

    def begins(i: Column) -> Column:
        return (i == 0) | (F.shiftright(numbers[i], shift) != F.shiftright(F.get(numbers, i - 1), shift))

    return F.filter(F.sequence(F.lit(0), F.size(numbers) - 1), begins)


def sketch(text: Column) -> Column:
    """The order MinHash of a text: a range number and a 32-bit hash in each long.

    White space separates words. A text of one or two words counts as one
    triple; null, empty and blank texts have an empty sketch.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")

    def triples(words: Column) -> Column:
        hashed = F.transform(words, lambda w, i: _hash_at(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), i))
        return F.sort_array(F.slice(hashed, 1, F.greatest(F.size(words) - 2, F.lit(1))))

    def numbered(triples: Column) -> Column:
        """Hash each triple with the number of equal ones before it."""

        def repeats(starts: Column) -> Column:
            end = F.size(triples)
            return F.flatten(F.transform(starts, lambda s, i: F.sequence(F.lit(0), F.coalesce(F.get(starts, i + 1), end) - s - 1)))

        def ranked(occurrence: Column) -> Column:
            return F.transform(
                triples,
                lambda t, i: _hash_at(F.xxhash64(F.shiftright(t, POSITION_BITS), occurrence[i]), t.bitwiseAND(F.lit(POSITION))),
            )

        return F.sort_array(_bound(_bound(_firsts(triples, POSITION_BITS), repeats), ranked))

    def ordered(ranked: Column) -> Column:
        def pair(i: Column) -> Column:
            a, b = ranked[i], F.coalesce(F.get(ranked, i + 1), ranked[0])
            a_first = a.bitwiseAND(F.lit(POSITION)) < b.bitwiseAND(F.lit(POSITION))
            a_id, b_id = F.shiftright(a, POSITION_BITS), F.shiftright(b, POSITION_BITS)
            both = F.when(a_first, F.xxhash64(a_id, b_id)).otherwise(F.xxhash64(b_id, a_id))
            return F.shiftleft(F.shiftrightunsigned(a, RANGE_SHIFT), 32).bitwiseOR(both.bitwiseAND(F.lit(0xFFFFFFFF)))

        return F.transform(_firsts(ranked, RANGE_SHIFT), pair)

    def whole(words: Column) -> Column:
        made = _bound(_bound(triples(words), numbered), ordered)
        return F.when(F.size(words) > 0, made).otherwise(F.array().cast("array<bigint>"))

    return _bound(words, whole)


def likeness(a: Column, b: Column) -> Column:
    """The share of hash ranges, used by either sketch, whose hashes agree; 1 for two empty sketches."""

    def ranges(s: Column) -> Column:
        return F.transform(s, lambda x: F.shiftright(x, 32))

    used = F.size(F.array_union(ranges(a), ranges(b)))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)


def as_text(s: Column) -> Column:
    """A sketch as text, ten hexadecimal digits per range."""
    return F.array_join(F.transform(s, lambda x: F.lower(F.lpad(F.hex(x), 10, "0"))), "")


def _place() -> Column:
    """Text that sorts documents by descending ``doc_id``, null ids last, and rows with one id by a hash of their text."""
    descending = F.col("doc_id").cast("long").bitwiseXOR(F.lit((1 << 63) - 1))
    return F.concat(*[F.coalesce(F.lpad(F.hex(n), 16, "0"), F.lit("null")) for n in (descending, F.xxhash64("text"))])


def _borders(places: DataFrame) -> list[str]:
    """Every so many rows in the order of ``place``, the place of a row, beginning with the first row of all."""
    rows = places.count()
    step = max(ROWS_PER_GROUP, -(-rows // MOST_GROUPS))
    parts = max(1, rows // (1 << 20))
    # The lower 33 bits of these ids count the rows of a partition.
    count = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ordered = places.repartitionByRange(parts, "place").sortWithinPartitions("place").withColumn("count", count)
    return sorted({r.place for r in ordered.where(F.col("count") % step == 0).select("place").collect()})


def _group_of(place: Column, borders: list[str]) -> Column:
    """The index of the last border at or before ``place``, by binary search."""
    listed = F.split(F.lit(",".join(borders)), ",")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(borders).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(listed, at + step) <= place, at + step).otherwise(at))


def beside_next(docs: DataFrame) -> DataFrame:
    """Put the next document, by descending ``doc_id``, beside each row of ``docs (doc_id, text)``.

    The last document's next is the first. Adds ``sketch`` and ``next (text,
    sketch)``. Null ids come last; rows with one id are ordered by a hash of
    their text.

    The sorted rows are cut into groups of similar size, whatever the ids are,
    and only groups are sorted with their texts. The row at which a group
    begins also joins the group before, as the next of its last row. Only rows
    equal in both id and text can't be parted.
    """
    placed = docs.withColumn("place", _place())
    borders = _borders(placed.select("place"))
    if not borders:
        borders = [""]
    group = _group_of(F.col("place"), borders)
    before = F.when(F.col("group") == 0, len(borders) - 1).otherwise(F.col("group") - 1)
    begins = F.col("place") == F.get(F.split(F.lit(",".join(borders)), ","), F.col("group"))
    own = F.struct(F.col("group"), F.lit(False).alias("guest"))
    visited = F.struct(before.alias("group"), F.lit(True).alias("guest"))
    seats = F.when(begins, F.array(own, visited)).otherwise(F.array(own))
    return (
        placed.withColumn("group", group)
        .withColumn("sketch", sketch(F.col("text")))
        .select("doc_id", "text", "place", "sketch", F.inline(seats))
        .withColumn("next", F.lead(F.struct("text", "sketch")).over(W.partitionBy("group").orderBy("guest", "place")))
        .where("NOT guest")
        .drop("place", "group", "guest")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    In the edited version the second half of the text gives way to the
    beginning of the next document.
    """
    return edited_fingerprints(read(spark, tables_dir, "documents"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare each of ``docs (doc_id, text)`` with its edited version and with the next document; null texts are empty."""
    text = F.coalesce("text", F.lit(""))
    both = beside_next(docs.select("doc_id", text.alias("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half))
    made = both.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        "sketch",
        F.col("next.sketch").alias("next_sketch"),
        _bound(edited, lambda e: F.struct(F.sha2(e, 256).alias("sha256"), sketch(e).alias("sketch"))).alias("edited"),
    )
    return made.select(
        "doc_id",
        "n_chars",
        F.col("edited.sha256").alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited.sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited.sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
