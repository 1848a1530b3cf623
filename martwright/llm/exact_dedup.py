"""Exact deduplication that avoids skew by keeping hot keys (frequent texts) out of the shuffle.

A Misra-Gries summary finds candidate frequent digests, and an exact count verifies them and picks
the row to keep for each. The result is broadcast, so their duplicates are resolved map-side. Every
remaining digest accounts for less than a `support` fraction of the rows and is shuffled as usual.
Only built-in Spark expressions are used.

Texts are compared after collapsing each run of ASCII whitespace to one space, and null is treated
as the empty string. The row with the smallest id is kept (nulls last); on a tie, exactly one is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from martwright.folders import materialize, materialized
from martwright.llm.tables import text_or_empty

# Matches any whitespace run except a single space, which is already normalized.
_WHITESPACE_TO_NORMALIZE = r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]"
# A single task merges the summaries, so cap their number rather than the rows per summary.
_MAX_SUMMARIES = 4096


def find_exact_duplicates(documents: DataFrame, *, support: float = 1e-3) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for every document."""
    # Row ids break ties between equal doc ids. Materializing keeps them stable across retries.
    digests = materialize(
        _hash_documents(documents).withColumn("row", monotonically_increasing_id())
    )
    hot_keys = find_frequent_digests(digests, support)
    candidates = digests.join(broadcast(hot_keys), "text_sha256").filter(
        ~_is_hot_key_duplicate()
    )
    first_rows = candidates.groupBy(hot_keys.columns).agg(
        F.min("row").alias("keep_row")
    )
    hot_key_lookup = broadcast(materialize(first_rows))
    digest_window = Window.partitionBy("text_sha256")
    regular_rows = digests.join(hot_key_lookup, "text_sha256", "left_anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
            "kept": row_number().over(digest_window.orderBy(asc_nulls_last("doc_id")))
            == 1,
        }
    )
    is_kept = col("row") == col("keep_row")
    hot_key_rows = digests.join(hot_key_lookup, "text_sha256").withColumn(
        "kept", is_kept
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return regular_rows.select(columns).union(hot_key_rows.select(columns))


def drop_exact_duplicates(documents: DataFrame, *, support: float = 1e-3) -> DataFrame:
    """Deduplicate rows by text, keeping all columns. A row hash breaks ties between equal ids."""
    with materialized(_hash_documents(documents)) as digests:
        hot_keys = materialize(find_frequent_digests(digests, support))
    rows = documents.select("doc_id", _text_digest(), struct("*").alias("row"))
    row_hash = xxhash64(col("row").cast("string"))
    digest_window = Window.partitionBy("text_sha256").orderBy(
        asc_nulls_last("doc_id"), row_hash
    )
    return (
        rows.join(broadcast(hot_keys), "text_sha256", "left")
        .filter(~_is_hot_key_duplicate())
        .withColumn("place", row_number().over(digest_window))
        .filter(col("place") == 1)
        .select("row.*")
    )


def find_frequent_digests(digests: DataFrame, support: float) -> DataFrame:
    """Return keep_id and group_size for each text_sha256 whose fraction of rows exceeds `support`.

    The result has fewer than 1 / `support` rows. Spark rejects a support below 1e-4.
    """
    summary = digests.coalesce(_MAX_SUMMARIES).freqItems(["text_sha256"], support)
    candidates = summary.select(explode(summary[0]).alias("text_sha256"))
    return (
        digests.join(broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > max(1, support * digests.count()))
    )


def _hash_documents(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", _text_digest())


def _text_digest() -> Column:
    return sha2(
        regexp_replace(text_or_empty(), _WHITESPACE_TO_NORMALIZE, " "), 256
    ).alias("text_sha256")


def _is_hot_key_duplicate() -> Column:
    """True for rows that matched a hot key and whose doc_id differs from its keep_id."""
    return col("keep_id").isNotNull() & ~col("keep_id").eqNullSafe(col("doc_id"))
