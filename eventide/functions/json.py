"""JSON expressions over Spark's VARIANT type.

Text is parsed once with ``try_parse_json`` (malformed text gives null, never
an error) and fields are read from the binary variant with typed paths. A
variant keeps absent, JSON null, string, number and boolean apart, which the
validation rules need: ``"500"`` is text, ``500`` is a number.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """The parsed variant, or null when the text is not JSON."""
    return F.try_parse_json(text)


def marked_pair(text: Column) -> Column:
    """The text and a hash of it, parsed together as a JSON array of two.

    ``try_parse_json`` stops after the first complete value and ignores what
    follows, so ``{"a":1} {"b":2}`` alone would parse as ``{"a":1}``. Here the
    hash comes second only if the text is exactly one value: anything after it
    breaks the array, ends it early or takes the second place.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_single(text: Column, pair: Column) -> Column:
    """Whether the text behind ``pair``, made by :func:`marked_pair`, is exactly one JSON value, spacing aside."""
    return F.coalesce(F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(text), F.lit(False))


def first_of(pair: Column) -> Column:
    return F.variant_get(pair, "$[0]", "variant")


def single_value(text: Column) -> Column:
    """Whether the text is exactly one JSON value, spacing aside."""
    return is_single(text, marked_pair(text))


def is_object_text(text: Column) -> Column:
    """Whether a JSON value begins as an object does."""
    return text.rlike(r"^[ \t\n\r]*\{")


def is_object(text: Column, parsed: Column) -> Column:
    """Whether the text is exactly one JSON object.

    Text that parses, starts with ``{`` (JSON whitespace aside) and holds
    nothing after the value is an object.
    """
    return parsed.isNotNull() & is_object_text(text) & single_value(text)


def field(parsed: Column, name: str) -> Column:
    """The value under a top-level key as a variant; SQL null when absent."""
    if any(c in name for c in "'\"\\"):  # a path cannot hold these characters
        return F.try_element_at(F.try_variant_get(parsed, "$", "map<string,variant>"), F.lit(name))
    return F.variant_get(parsed, f"$['{name}']", "variant")


def kind(value: Column) -> Column:
    """'absent', 'null', 'string', 'number', 'boolean', 'object' or 'array'."""
    shape = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(shape == "STRING", F.lit("string"))
        .when(shape == "BOOLEAN", F.lit("boolean"))
        .when(shape.startswith("OBJECT"), F.lit("object"))
        .when(shape.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def as_type(value: Column, spark_type: str) -> Column:
    return F.try_variant_get(value, "$", spark_type)


def field_as(parsed: Column, name: str, spark_type: str) -> Column:
    """The value under a top-level key, cast to a type; null when absent or of no use as that type.

    A plain path is read straight from the column, so a scan of a variant that
    is stored by field reads that field only.
    """
    if any(c in name for c in "'\"\\"):
        return as_type(field(parsed, name), spark_type)
    return F.try_variant_get(parsed, f"$['{name}']", spark_type)


def holds(parsed: Column, pattern: dict) -> Column:
    """True when a variant has every key of the flat ``pattern`` with an equal
    scalar value (strings exactly, numbers by value, booleans, or null)."""
    cond = parsed.isNotNull()
    for key, expected in pattern.items():
        k = kind(field(parsed, key))
        if expected is None:
            cond = cond & (k == "null")
        elif isinstance(expected, bool):
            cond = cond & (k == "boolean") & (field_as(parsed, key, "boolean") == F.lit(expected))
        elif isinstance(expected, (int, float)):
            cond = cond & (k == "number") & (field_as(parsed, key, "double") == F.lit(float(expected)))
        elif isinstance(expected, str):
            cond = cond & (k == "string") & (field_as(parsed, key, "string") == F.lit(expected))
        else:
            raise TypeError(f"pattern values must be scalars, got {json.dumps(expected)}")
    return cond


def json_contains(text: Column, pattern: dict) -> Column:
    """True when ``text`` is a JSON object that :func:`holds` the pattern."""
    parsed = parse(text)
    # Field comparisons come first: ``&`` stops at the first false term, so
    # the whole-text object check only runs on rows whose fields match.
    return holds(parsed, pattern) & is_object(text, parsed)


def normal_form(text: Column) -> Column:
    """A text key under which two payloads are equal exactly when they are
    equal as JSON values.

    Every number of the text gives way to a string of its exact value, so no
    digit is lost to a double. Valid JSON then becomes ``J`` plus its canonical
    serialisation: ``to_json`` of the variant sorts keys, drops spacing, decodes
    escapes and keeps the last of a repeated key. Anything else becomes ``T``
    plus the text itself, so it only equals byte-identical text.
    """
    # Re-escape backslashes and quotes inside strings as \u005c and \u0022:
    # the same JSON value, but every string is then a plain "[^"]*" run.
    quoted = F.regexp_replace(F.regexp_replace(text, r"\\\\", r"\\u005c"), r'\\"', r"\\u0022")
    tokens = F.regexp_extract_all(quoted, F.lit(_TOKEN), F.lit(0))
    exact = F.array_join(F.transform(tokens, _by_value), "")
    return F.when(single_value(text), F.concat(F.lit("J"), F.to_json(parse(exact)))).otherwise(F.concat(F.lit("T"), text))


#: A string (which holds no quote by then), a number or word, or a punctuation mark.
_TOKEN = r'"[^"]*"|[^"\[\]{},:\s]+|[\[\]{},:]'
_NUMBER = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"
#: Begins the strings that stand for numbers. JSON can only spell this character
#: this way, so doubling it keeps strings that begin with it apart.
_MARK = r"\u0001"


def _by_value(token: Column) -> Column:
    """A number as a marked string of its significant digits and a power of ten, other tokens as they are.

    ``1.0E7`` and ``10000000`` both become ``1e7``. A power beyond 64 bits stays as written.
    """
    sign, whole, fraction, power = (F.regexp_extract(token, _NUMBER, i) for i in range(1, 5))
    digits = F.concat(whole, fraction)
    kept = F.rtrim(digits, F.lit("0"))
    given = F.when(power == "", F.lit(0).cast("long")).otherwise(power.try_cast("bigint"))
    exponent = F.try_add(given, F.length(digits) - F.length(kept) - F.length(fraction))
    number = F.when(kept == "", F.lit("0")).otherwise(
        F.coalesce(F.concat(sign, F.ltrim(kept, F.lit("0")), F.lit("e"), exponent.cast("string")), F.lower(token))
    )
    return (
        F.when(token.rlike(_NUMBER), F.concat(F.lit(f'"{_MARK}'), number, F.lit('"')))
        .when(token.startswith(f'"{_MARK}'), F.concat(F.lit(f'"{_MARK}'), F.substring(token, F.lit(2), F.length(token))))
        .otherwise(token)
    )
