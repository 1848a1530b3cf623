"""Tests for exact deduplication, with and without heavy hitters."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from martwright.llm import queries, sql
from martwright.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    check_and_drop_extra_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_final_plan


def test_query_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_copies(spark, corpus_dir), sql.EXACT_DUPLICATES, corpus_dir
    )


def test_result_is_independent_of_support_threshold(spark):
    df = create_documents_df(spark, make_edge_case_documents())
    shuffle_only_rows = find_exact_duplicates(df, support=1.0).collect()
    for support in (0.2, 1e-3):
        assert_rows_equal(find_exact_duplicates(df, support=support), shuffle_only_rows)


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    texts = ["a b", "a \t\x0b\x0c\r\n b", " a b", "a\u00a0b", "A b", None, ""]
    groups_df = find_exact_duplicates(
        create_documents_df(spark, list(enumerate(texts)))
    ).select("doc_id", "keep_id")
    assert_rows_equal(groups_df, enumerate([0, 0, 2, 3, 4, 5, 5]))


@pytest.mark.parametrize("support", [1.0, 1e-3])
def test_filter_keeps_one_unchanged_row_per_text(spark, documents, support):
    deduplicated_df = check_and_drop_extra_columns(
        drop_exact_duplicates(create_documents_df(spark, documents), support=support)
    )
    assert_rows_equal(deduplicated_df, brute_force.deduplicate_by_text(documents))


def test_only_verified_heavy_hitters_are_broadcast(spark):
    row_id = col("id")
    digest = when(row_id % 3 == 1, "third").when(row_id % 30 == 2, "some")
    digests_df = spark.range(0, 30_000, numPartitions=7).select(
        row_id.alias("doc_id"),
        coalesce(digest, F.hex(row_id % 9001)).alias("text_sha256"),
    )
    assert_rows_equal(
        find_frequent_digests(digests_df, 0.02),
        [("third", 1, 10_000), ("some", 2, 1000)],
    )


def test_plan_has_no_python_udfs(spark):
    df = create_documents_df(spark, make_edge_case_documents())
    for result_df in (find_exact_duplicates(df), drop_exact_duplicates(df)):
        assert "Python" not in get_final_plan(result_df)
