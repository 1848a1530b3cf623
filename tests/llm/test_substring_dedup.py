"""Tests for word n-gram deduplication and its count-min sketch prefilter."""

import pyarrow as pa
import pytest

from martwright.llm import blocks, queries, sql
from martwright.llm.arrays import unpack
from martwright.llm.substring_dedup import CountMinSketch, remove_repeated_windows
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_final_plan


def test_query_matches_sql(spark, corpus_dir):
    result_df = queries.repeated_passages(spark, corpus_dir)
    assert_matches_sql(result_df, sql.REPEATED_PASSAGES, corpus_dir)


@pytest.mark.parametrize("counters_per_word", [16, 0.5])
def test_result_is_exact_despite_sketch_collisions(spark, documents, counters_per_word):
    deduped_df = remove_repeated_windows(
        create_documents_df(spark, documents),
        window=4,
        counters_per_word=counters_per_word,
        slice_words=10_000,
        block_bytes=20_000,
    )
    assert_rows_equal(deduped_df, brute_force.remove_repeated_ngrams(documents, 4))


def test_multi_stage_sketch_merge_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 3)
    documents = make_edge_case_documents()
    deduped_df = remove_repeated_windows(
        create_documents_df(spark, documents), slice_words=3000, block_bytes=10_000
    )
    assert_rows_equal(deduped_df, brute_force.remove_repeated_ngrams(documents, 35))


def test_windows_overlap_and_never_cross_documents(spark):
    texts = ["x a a a a y", "p q", "r s", "o p q r s", "k\tl\nm n", "j k l m"]
    deduped_df = remove_repeated_windows(
        create_documents_df(spark, list(enumerate(texts))), window=3
    )
    expected = ["x y", "p q", "r s", "o p q r s", "n", "j"]
    assert_rows_equal(deduped_df.select("doc_id", "text"), enumerate(expected))


def test_sketch_has_low_false_positive_rate():
    block = pa.record_batch({"block": [0], "text": [generate_text(0, 20_000)]})
    sketch = CountMinSketch(slices=1, slice_keys=2 * 16 * 20_000, depth=2, window=35)
    _, counters = sketch.ask(block)
    (candidates,) = sketch.use(block, counters)["suspects"].to_pylist()
    assert len(unpack(candidates)) < 0.01 * 20_000


def test_stored_blocks_are_not_reshuffled(spark):
    documents_df = create_documents_df(
        spark, [(n, generate_text(n % 20, 99)) for n in range(40)]
    )
    plan = get_final_plan(remove_repeated_windows(documents_df, block_bytes=2000))
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
