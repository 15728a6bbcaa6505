"""Parsers that turn raw text lines into typed records and set malformed lines aside.

Each parser returns ``Parsed(valid, invalid)``: two lazy DataFrames over the same
input, so a job can write the quarantine next to its result without a second
parser.  Validation is a column expression (regular expressions, JSON parsing to
a variant), so it runs inside the JVM with no Python on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import WHITESPACE_CHARS


class Parsed(NamedTuple):
    valid: DataFrame
    invalid: DataFrame


# --- JSON objects, one per line ------------------------------------------------------------

JSON_INTEGER, JSON_STRING, JSON_NUMBER = "integer", "string", "number"

_VARIANT_NUMBER = ("BIGINT", "DOUBLE", "FLOAT")


def _variant_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_field(v: Column, name: str, kind: str) -> Column:
    """Field ``name`` of a parsed object when its JSON type is ``kind``, else null."""
    return json_value(F.variant_get(v, f"$['{name}']", "variant"), kind)


def json_value(sub: Column, kind: str) -> Column:
    """A parsed value when its JSON type is ``kind``, else null."""
    t = _variant_kind(sub)
    if kind == JSON_INTEGER:
        return F.when(t == "BIGINT", F.variant_get(sub, "$", "bigint"))
    if kind == JSON_STRING:
        return F.when(t == "STRING", F.variant_get(sub, "$", "string"))
    if kind == JSON_NUMBER:
        return F.when(t.isin(*_VARIANT_NUMBER) | t.startswith("DECIMAL"), F.variant_get(sub, "$", "double"))
    raise ValueError(kind)


def json_objects(lines: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(objects with a variant column ``v``, malformed lines).

    Empty lines are neither.  The parser stops after the first value of a line, so a
    line counts as one object only if it starts with a brace and is one element as an
    array and one value as an object's member; further values and stray text fail there.
    """
    value = F.col(value_col)
    parsed = lines.where(value != "").withColumn("v", F.try_parse_json(value))
    blank = F.lit(WHITESPACE_CHARS)
    alone = ((F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1)
             & (F.json_object_keys(F.concat(F.lit('{"v":'), value, F.lit("}"))) == F.array(F.lit("v"))))
    ok = F.coalesce(F.col("v").isNotNull() & F.ltrim(value, blank).startswith("{")
                    & F.rtrim(value, blank).endswith("}") & alone, F.lit(False))
    return parsed.where(ok), parsed.where(~ok).select(value_col)


def parse_json_records(lines: DataFrame, fields: dict[str, str], value_col: str = "value") -> Parsed:
    """Typed records: each field is kept only when its JSON type matches, else null."""
    objects, malformed = json_objects(lines, value_col)
    cols = [json_field(F.col("v"), name, kind).alias(name) for name, kind in fields.items()]
    return Parsed(objects.select(*cols), malformed)


# --- ratings: user,item,rating -------------------------------------------------------------

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def _finite(text: Column, kind: str = "double") -> Column:
    """Whether a decimal number fits ``kind``: very long ones become infinite."""
    return F.abs(text.try_cast(kind)) < F.lit(float("inf"))


def _int32(s: Column) -> Column:
    as_long = s.try_cast("bigint")
    ok = s.rlike(r"^[+-]?[0-9]+$") & as_long.between(INT32_MIN, INT32_MAX)
    return F.when(ok, as_long.cast("int"))


def parse_ratings(lines: DataFrame, value_col: str = "value") -> Parsed:
    """(user int, item int, rating float) from headerless ``user,item,rating`` lines.

    Exactly three fields; ids are base-10 32-bit integers without spaces; the rating
    is a finite decimal, surrounding spaces allowed.  Anything else is invalid.
    """
    fields = F.split(F.col(value_col), ",", -1)
    rating_text = F.trim(fields[2])
    user, item = _int32(fields[0]), _int32(fields[1])
    rating = F.when(rating_text.rlike(f"^{_DECIMAL}$") & _finite(rating_text, "float"), rating_text.cast("double"))
    typed = lines.select(value_col, F.size(fields).alias("_n"), user.alias("user"), item.alias("item"),
                         rating.alias("_r"))
    ok = F.coalesce((F.col("_n") == 3) & F.col("user").isNotNull() & F.col("item").isNotNull()
                    & F.col("_r").isNotNull(), F.lit(False))
    valid = typed.where(ok).select("user", "item", F.col("_r").cast("float").alias("rating"))
    invalid = typed.where(~ok).select(value_col)
    return Parsed(valid, invalid)


# --- labelled digit images: label,p1,...,p784 ----------------------------------------------

PIXELS = 784


def parse_labeled_csv(lines: DataFrame, width: int = PIXELS, value_col: str = "value",
                      keep: tuple[str, ...] = ("path",)) -> Parsed:
    """(keep..., label double, features array<double>) from ``label,f1,...,fN`` lines.

    A line is valid when it has exactly ``width + 1`` comma-separated fields and each
    is a finite decimal number (surrounding spaces allowed).  A character-class test
    on the whole line admits only digits, signs, points, spaces, tabs and commas, so
    exponents, ``NaN`` and ``Infinity`` are out; within that alphabet a field is a
    decimal number exactly when it casts to a finite double.
    """
    fields = F.split(F.col(value_col), ",", -1)
    numbers = F.transform(fields, lambda x: F.trim(x, F.lit(" \t")).try_cast("double"))
    charset_ok = F.col(value_col).rlike("^[0-9+. \\t,-]+$")
    finite = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    ok = F.coalesce(charset_ok & (F.size(fields) == width + 1) & finite, F.lit(False))
    typed = lines.select(*keep, value_col, ok.alias("_ok"))
    valid = (typed.where("_ok")
                  .select(*keep, numbers[0].alias("label"), F.slice(numbers, 2, width).alias("features")))
    invalid = typed.where(~F.col("_ok")).select(*keep, value_col)
    return Parsed(valid, invalid)


def split_name(path: Column) -> Column:
    """'train' or 'test' from the folder named in a file path."""
    return (F.when(path.contains("/train/"), F.lit("train"))
             .when(path.contains("/test/"), F.lit("test")))


# --- LIBSVM lines: label index:value ... --------------------------------------------------

_PAIR_AFTER_GAP = f"[ \\t]+[0-9]+:{_DECIMAL}(?=[ \\t]|$)"


def parse_libsvm_lines(lines: DataFrame, value_col: str = "value") -> Parsed:
    """(label double, indices array<int>, values array<double>), indices made 0-based.

    Lines are trimmed; empty lines and ``#`` comments are skipped (neither data nor
    errors).  Pairs are separated by runs of spaces or tabs; indices must be at least
    1, strictly ascending and within 32 bits, and all numbers finite.

    The shape test strips every well-formed pair with one global replace and checks
    that only a number is left, so no per-token arrays are built for it; one fold
    over the extracted indices checks that they start at 1 or more and ascend.
    """
    text = F.trim(F.col(value_col), F.lit(" \t"))
    data = lines.select(value_col, text.alias("_t")).where((F.col("_t") != "") & ~F.col("_t").startswith("#"))
    t = F.col("_t")
    shape_ok = F.regexp_replace(t, _PAIR_AFTER_GAP, "").rlike(f"^{_DECIMAL}$")
    index_text = F.regexp_extract_all(t, F.lit("[ \\t]([0-9]+):"), 1)
    ascending = F.aggregate(
        index_text, F.struct(F.lit(0).cast("bigint").alias("prev"), F.lit(True).alias("ok")),
        lambda acc, x: F.struct(x.try_cast("bigint").alias("prev"),
                                (acc["ok"] & (F.coalesce(x.try_cast("bigint"), F.lit(0)) > acc["prev"])).alias("ok")),
        lambda acc: acc["ok"] & (F.coalesce(acc["prev"], F.lit(0)) <= INT32_MAX))
    value_text = F.regexp_extract_all(t, F.lit(":([^ \\t]+)"), 1)
    finite = _finite(F.regexp_extract(t, f"^({_DECIMAL})", 1)) & F.forall(value_text, lambda x: _finite(x))
    ok = F.coalesce(shape_ok & ascending & finite, F.lit(False))
    valid = data.where(ok).select(
        F.regexp_extract(t, f"^({_DECIMAL})", 1).cast("double").alias("label"),
        F.transform(F.regexp_extract_all(t, F.lit("[ \\t]([0-9]+):"), 1), lambda x: x.cast("int") - 1).alias("indices"),
        F.transform(F.regexp_extract_all(t, F.lit(":([^ \\t]+)"), 1), lambda x: x.cast("double")).alias("values"))
    return Parsed(valid, data.where(~ok).select(value_col))
