"""Tests for detecting benchmark contamination and removing contaminated documents or spans."""

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import queries, sql
from martwright.llm.decontamination import (
    NgramIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from martwright.llm.tables import read_table
from martwright.llm.words import ALPHANUMERIC_LOWER_TABLE, WordBatch
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    check_and_drop_extra_columns,
    read_stored_rows,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_final_plan, table


@pytest.fixture
def items(awkward_corpus):
    return read_stored_rows(awkward_corpus, "benchmark", "item_id", "text")


def create_benchmark_df(spark, items):
    return table(spark, "item_id bigint, text string", items)


def test_query_matches_sql(spark, corpus_dir):
    overlap_df = queries.benchmark_overlap(spark, corpus_dir)
    assert_matches_sql(overlap_df, sql.BENCHMARK_OVERLAP, corpus_dir)


def test_benchmark_over_broadcast_limit_is_scanned_in_chunks(spark, items):
    documents = make_edge_case_documents()
    inputs = create_documents_df(spark, documents), create_benchmark_df(spark, items)
    chunked_df = find_contamination(*inputs, window=4, max_broadcast_bytes=1500)
    assert_rows_equal(
        chunked_df.drop("spans"), brute_force.compute_contamination(documents, items, 4)
    )
    assert_rows_equal(chunked_df, find_contamination(*inputs, window=4).collect())


def test_filter_keeps_uncontaminated_rows_unchanged(spark, documents, items):
    clean_df = drop_contaminated(
        create_documents_df(spark, documents), create_benchmark_df(spark, items)
    )
    expected_overlaps = zip(
        documents, brute_force.compute_contamination(documents, items, 10), strict=True
    )
    assert_rows_equal(
        check_and_drop_extra_columns(clean_df),
        [row for row, overlap in expected_overlaps if not overlap[2]],
    )


def test_removes_only_contaminated_spans(spark):
    cases = {
        "Été: the QUICK, brown-fox. Fin é!": "Été: . Fin !",
        "the quick": "the quick",
        "brown fox": "brown fox",
        "quick brown fox": "",
        "": "",
        None: None,
    }
    benchmark_df = create_benchmark_df(spark, [(1, "The quick brown fox"), (2, "é")])
    clean_df = remove_contaminated_spans(
        create_documents_df(spark, list(enumerate(cases))), benchmark_df, window=3
    )
    assert_rows_equal(check_and_drop_extra_columns(clean_df), enumerate(cases.values()))


def test_hash_collision_is_not_a_match():
    words = WordBatch(pa.array(["one two"]), ALPHANUMERIC_LOWER_TABLE)
    (colliding_hash,) = words.window_hashes(np.array([0]), 2).view(np.int64)
    entries = {"item_id": ["a", "b"], "hash": [colliding_hash] * 2, "size": [2, 2]}
    index = NgramIndex(pa.table({**entries, "phrase": [b"not this", b"one two"]}))
    ((start, end, ngram_id),) = index.occurrences(words)
    assert (start, end, index.item_ids(np.array([ngram_id]))) == (0, 2, ["b"])


def test_documents_are_not_shuffled(spark, sample_dir):
    inputs = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    plan = get_final_plan(drop_contaminated(*inputs))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
