"""String functions for title casing and for LIKE patterns stored in columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    like,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    upper,
    when,
)

_WORD_AND_SEPARATOR = r"[\p{L}\p{N}]*+[^\p{L}\p{N}]?"
_ESCAPED_CHARACTER = r"(?s)\\(.)"
_NEEDED_OR_NEEDLESS_ESCAPE = r"(?s)(\\[%_\\])|\\(.)"
_LITERAL_RUN = r"(?s)(?:[^%_\\]++|\\.)++"


def title_case(text: Column) -> Column:
    """Convert text to title case, treating any non-alphanumeric character as a word boundary.

    Spark's `initcap` splits only on spaces, so it mishandles `O'Neil` and `Jean-Luc`.
    """
    words = regexp_extract_all(text, lit(_WORD_AND_SEPARATOR), 0)
    return array_join(transform(words, _capitalize), "")


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return when(text != "", text)


def fits_pattern(text: Column, pattern: Column) -> Column:
    """Match all of `text` against a LIKE pattern column, without raising on malformed patterns.

    `%` matches any sequence of characters, `_` matches one, and a backslash escapes any character.
    A pattern with a trailing unescaped backslash matches nothing. Spark's built-in LIKE raises on
    such a pattern, and on a backslash before an ordinary character.
    """
    normalized_pattern = regexp_replace(pattern, _NEEDED_OR_NEEDLESS_ESCAPE, "$1$2")
    return when(_strip_escaped_characters(pattern).endswith("\\"), False).otherwise(
        like(text, normalized_pattern)
    )


def has_wildcard(pattern: Column) -> Column:
    """Return whether a LIKE pattern contains an unescaped `%` or `_`."""
    return _strip_escaped_characters(pattern).rlike("[%_]")


def is_open_ended(pattern: Column) -> Column:
    """Return whether a LIKE pattern contains an unescaped `%`, allowing variable-length matches."""
    return _strip_escaped_characters(pattern).contains("%")


def min_match_length(pattern: Column) -> Column:
    """Return the length in characters of the shortest string that a LIKE pattern matches."""
    return length(regexp_replace(pattern, f"{_ESCAPED_CHARACTER}|%", "$1"))


def literal_segments(pattern: Column) -> Column:
    """Extract and unescape the literal segments between a LIKE pattern's wildcards."""
    segments = regexp_extract_all(pattern, lit(_LITERAL_RUN), 0)
    return transform(
        segments, lambda segment: regexp_replace(segment, _ESCAPED_CHARACTER, "$1")
    )


def _capitalize(word: Column) -> Column:
    return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))


def _strip_escaped_characters(pattern: Column) -> Column:
    return regexp_replace(pattern, _ESCAPED_CHARACTER, "")
