"""JSON helpers built from native Spark expressions.

Payload fields are read as text first so that one parse serves every column,
and typed afterwards with regular expressions and ``try_cast`` (ANSI mode
raises on bad casts, message data is full of them).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer as JSON writes it, or a string holding a decimal integer.
INT_TEXT = r"^-?[0-9]+$"
# A finite decimal number: digits with an optional fraction, optional sign.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"

# Parser options: strict JSON text, the raw text kept for malformed input.
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "mode": "PERMISSIVE",
}


# A string as JSON writes it, and the other plain values where a value can stand.
STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
SCALAR = r"(?<=[:,\[\s])(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)(?=[\s,}\]])(?!\s*+:)"
# Numbers that a JSON parser writes in another way than it read them.
REWRITTEN = r"[:,\[]\s*+(?:-?[0-9]++[.eE]|-0)"
# Values in a parser's output that may have been such numbers: a plain value, and those inside an object.
MAYBE_REWRITTEN = r'^(?:-?[0-9]++[.E]|0$|["{\[]|-?Inf)'
MAYBE_REWRITTEN_INSIDE = r'[:,\[](?:-?[0-9]++[.E]|0(?![0-9])|"?-?Inf)'
# Control signs that begin a kept value, and a marked string; as raw signs they are invalid in JSON.
KEPT, TEXT = "\x01", "\x02"


def keep_written(text: Column, always: bool = False) -> Column:
    """JSON text in which numbers are strings that begin with a control sign, so that a parser keeps them as written.

    ``true``, ``false`` and ``null`` are treated alike.  Text without numbers that
    a parser would change stays as it is, unless ``always`` is set.
    """
    cut = F.replace(F.regexp_replace(text, f"({STRING})|({SCALAR})", f"$1{KEPT}$2{KEPT}"), F.lit(KEPT * 2), F.lit(""))
    kept = F.regexp_replace(cut, f"{KEPT}([^{KEPT}]*){KEPT}", r'"\\u0001$1"')
    wanted = ~text.contains(KEPT)
    return F.when(wanted if always else wanted & text.rlike(REWRITTEN), kept).otherwise(text)


def written(value: Column) -> Column:
    """A member parsed from :func:`keep_written` text, with its numbers as they stood; ``null`` becomes null."""
    nested = F.when(value.contains("\\u0001"), F.regexp_replace(value, r'"\\u0001([^"]*)"', "$1")).otherwise(value)
    return F.when(~value.startswith(KEPT), nested).when(value != KEPT + "null", F.substr(value, F.lit(2)))


def raw_member(text: Column, name: str) -> Column:
    """A struct with the ``member`` called ``name``, for :func:`described`; null when the text isn't a JSON object.

    Strings begin with a control sign of their own.
    """
    marked = F.regexp_replace(text, f"\"({STRING[1:]})", r'"\\u0002$1')
    found = json_object(keep_written(marked, always=True), T.StructType([T.StructField(TEXT + name, T.StringType())]))
    return found.cast("struct<member:string>")


def described(raw: Column) -> Column:
    """Value and JSON type of a raw member, as a struct; both null when there is none.

    Strings are without quotes, numbers as written, objects and lists as JSON text.
    """
    nested, value = raw.startswith("{") | raw.startswith("["), F.substr(raw, F.lit(2))
    kind = (F.when(raw.startswith(TEXT), "string").when(raw.startswith("{"), "object").when(raw.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean").when(value == "null", "null")
            .when(value.rlike(INT_TEXT), "integer").when(raw.isNotNull(), "number"))
    plain = F.regexp_replace(F.replace(raw, F.lit("\\u0002"), F.lit("")), r'"\\u0001([^"]*)"', "$1")
    return F.struct(F.when(nested, plain).when(raw.startswith(TEXT) | (value != "null"), value).alias("value"), kind.alias("kind"))


def json_object(text: Column, schema: T.StructType | str, source: Column | None = None) -> Column:
    """The members of ``text`` when it is exactly one JSON object, else null.

    A parser stops at the end of an object and passes over what follows.  So the
    text is read as the first of two elements of a list, the second of which
    carries the text's checksum: whatever else stands behind the object, a
    closing bracket included, loses or displaces that element.  Where ``text`` is
    costly to compute, the checksum can be that of its ``source``.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    check = F.crc32((text if source is None else source).cast("binary")).cast("string")
    both = F.concat(F.lit("["), text, F.lit(',{"_end":"'), check, F.lit('"}]'))
    found = F.from_json(both, T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.StringType())])), options)
    own = [f.name for f in schema.fields]
    # a fold refers to the parse once, so it runs once
    start = F.struct(F.lit(0).alias("n"), F.lit(None).cast(schema).alias("own"), F.lit(None).cast("string").alias("end"))
    return F.aggregate(found, start, lambda s, x: F.struct(
        (s["n"] + 1).alias("n"),
        F.when(s["n"] > 0, s["own"]).when(x.isNotNull(), F.struct(*[x[name].alias(name) for name in own])).alias("own"),
        x["_end"].alias("end")), lambda s: F.when((s["n"] == 2) & (s["end"] == check), s["own"]))


def int_or_null(text: Column, type_name: str = "int") -> Column:
    """``text`` as an integer when it is one, else null."""
    return F.when(F.regexp_like(text, F.lit(INT_TEXT)), text.try_cast(type_name))


def decimal_or_null(text: Column) -> Column:
    """``text`` as a double when it is a finite decimal number, else null.

    Empty strings, ``N/A``, ``NaN`` and decimal commas give null.
    """
    return F.when(F.regexp_like(text, F.lit(DECIMAL_TEXT)), text.try_cast("double"))


def json_kind(raw: Column) -> Column:
    """JSON type name of a value given as its JSON text.

    One of string, integer, number, boolean, object, array, null.
    """
    trimmed = F.ltrim(raw)
    first = F.substring(trimmed, 1, 1)
    return (F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(first == '"', "string")
            .when(first == "{", "object")
            .when(first == "[", "array")
            .when(trimmed.isin("true", "false"), "boolean")
            .when(trimmed == "null", "null")
            .when(F.regexp_like(trimmed, F.lit(INT_TEXT)), "integer")
            .otherwise("number"))
