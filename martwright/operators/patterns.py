"""Match strings against a table of LIKE patterns, using blocking keys to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    regexp_extract_all,
    transform,
    when,
)

from martwright.functions.text import (
    fits_pattern,
    has_wildcard,
    is_open_ended,
    min_match_length,
    literal_segments,
)
from martwright.operators.joins import lookup_join, salted_join
from martwright.operators.ranking import first_per_key

_NGRAM_LENGTH = 4


def match_patterns(texts_df: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Return every matching `(text, pattern)` from two single-column DataFrames of distinct values.

    Patterns without wildcards use an equi-join. A wildcard pattern can only match texts that have
    a compatible length and contain every n-gram of its literal segments. It is evaluated only on
    texts with the most selective of these blocking keys, which never drops a match. For a pattern
    made up entirely of wildcards, every candidate is a match.
    """
    texts_df = texts_df.toDF("text")
    patterns_df = patterns_df.toDF("pattern")
    pattern = col("pattern")
    literal_text = array_join(literal_segments(pattern), "")
    exact_df = patterns_df.filter(~has_wildcard(pattern)).withColumn(
        "text", literal_text
    )
    candidates_df = find_candidate_pairs(
        texts_df, patterns_df.filter(has_wildcard(pattern))
    )
    return candidates_df.unionByName(exact_df.join(texts_df, "text")).filter(
        fits_pattern(col("text"), pattern)
    )


def find_candidate_pairs(texts_df: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Pair each `pattern` with every `text` that shares its most selective blocking key."""
    text, pattern = col("text"), col("pattern")
    # Patterns totaling n characters have fewer than sqrt(2n) + 1 distinct minimum match lengths.
    min_lengths = patterns_df.select(collect_set(min_match_length(pattern))).scalar()
    satisfied_lengths = F.filter(
        "minimums", lambda min_length: min_length <= F.length(text)
    )
    text_keys = concat(
        *(_extract_ngrams(text, length) for length in range(1, _NGRAM_LENGTH + 1)),
        array(_length_blocking_key(F.length(text), lit(False))),
        transform(
            satisfied_lengths,
            lambda min_length: _length_blocking_key(min_length, lit(True)),
        ),
    )
    blocking_key = explode(array_distinct(text_keys)).alias("trait")
    index_df = texts_df.withColumn("minimums", min_lengths).select(text, blocking_key)
    pattern_keys_df = patterns_df.select(
        pattern, explode(_required_blocking_keys(pattern)).alias("trait")
    )
    key_counts_df = lookup_join(
        pattern_keys_df, index_df.groupBy("trait").count(), ["trait"]
    ).fillna({"count": 0})
    rarest_keys_df = first_per_key(key_counts_df, ["pattern"], ["count", "trait"]).drop(
        "count"
    )
    return salted_join(index_df, rarest_keys_df, ["trait"], spread_by="text").drop(
        "trait"
    )


def _required_blocking_keys(pattern: Column) -> Column:
    def extract_segment_keys(segment: Column) -> Column:
        is_short = F.length(segment) < _NGRAM_LENGTH
        return when(is_short, array(segment)).otherwise(
            _extract_ngrams(segment, _NGRAM_LENGTH)
        )

    length_key = _length_blocking_key(min_match_length(pattern), is_open_ended(pattern))
    return array_append(
        flatten(transform(literal_segments(pattern), extract_segment_keys)), length_key
    )


def _length_blocking_key(length: Column, is_minimum: Column) -> Column:
    """Build a length-based blocking key. It is longer than any n-gram, so the two never collide."""
    return concat_ws(" ", lit("length"), length, when(is_minimum, "or more"))


def _extract_ngrams(text: Column, length: int) -> Column:
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1)
