"""Tokenisers, segmenters and decoders as Spark column expressions.

Three ways of cutting text into words are in use, and they differ on empty tokens:

* ``split_single_space`` cuts at every U+0020 space.  Like a JVM ``String.split``,
  leading and inner empty tokens stay, trailing ones go, an empty string gives
  ``[""]`` and a string of separators only gives ``[]``.
* ``split_whitespace_runs`` cuts at runs of the six ASCII whitespace characters with
  the same rules for the ends; ``whitespace_words`` also drops empty tokens.
* ``lowercase_tokens`` lower-cases and then cuts at every single whitespace character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace set of the JVM's \s class: space, tab, LF, VT, FF, CR.
WHITESPACE_CHARS = " \t\n\x0b\f\r"
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_like_jvm(value, separator_regex: str, separator_chars: str) -> Column:
    """Split with JVM ``String.split`` semantics (limit 0).

    Trailing separators are trimmed before the split so no trailing empty token
    appears; an input of separators only yields an empty array; an empty input
    yields one empty token.
    """
    value = _as_col(value)
    body = F.rtrim(value, F.lit(separator_chars))
    return (F.when(value == "", F.array(F.lit("")))
            .when(body == "", _empty_strings())
            .otherwise(F.split(body, separator_regex)))


def split_single_space(value) -> Column:
    """Tokens between single spaces; tabs and other characters stay inside tokens."""
    return split_like_jvm(value, " ", " ")


def split_whitespace_runs(value) -> Column:
    """Tokens between runs of whitespace; a leading run yields one empty token."""
    return split_like_jvm(value, WHITESPACE_CLASS + "+", WHITESPACE_CHARS)


def whitespace_split(value) -> Column:
    """Tokens between runs of whitespace, with the empty ones a leading or trailing run
    leaves; callers that explode the array drop those with a filter."""
    return F.split(_as_col(value), WHITESPACE_CLASS + "+")


def whitespace_words(value) -> Column:
    """Non-empty tokens between runs of whitespace."""
    return F.filter(whitespace_split(value), lambda t: t != "")


def lowercase_tokens(value) -> Column:
    """Lower-case (full Unicode mapping), then cut at every single whitespace character."""
    return split_like_jvm(F.lower(_as_col(value)), WHITESPACE_CLASS, WHITESPACE_CHARS)


# Chinese-text terms come from maximal runs of Han characters or of Latin letters and
# decimal digits; everything else only separates them.
HAN_OR_LATIN_RUN = r"\p{IsHan}+|[\p{IsLatin}\p{Nd}]+"


def han_latin_terms(text) -> Column:
    """Terms of a Chinese text in order of their first character: each two neighbours in a
    run of Han characters, a Han character that stands alone, and each Latin run."""
    def terms(run: Column) -> Column:
        chars = F.split(run, "")
        n = F.size(chars) - 1
        pairs = F.zip_with(F.slice(chars, 1, n), F.slice(chars, 2, n), lambda a, b: F.concat(a, b))
        return F.when((F.length(run) > 1) & run.rlike(r"^\p{IsHan}"), pairs).otherwise(F.array(run))

    return F.flatten(F.transform(F.regexp_extract_all(_as_col(text), F.lit(HAN_OR_LATIN_RUN), 0), terms))


def decode_utf8(raw) -> Column:
    """Bytes to text, each invalid UTF-8 sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(_as_col(raw).cast("string"))


def basename(path) -> Column:
    """The text after the last '/', undecoded."""
    return F.substring_index(_as_col(path), "/", -1)
