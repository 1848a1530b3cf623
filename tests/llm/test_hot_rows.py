"""Tests for skewed corpora dominated by duplicates of one row, including its ID."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from martwright.llm.blocks import BlockedCorpus
from martwright.llm.exact_dedup import find_exact_duplicates
from martwright.llm.substring_dedup import remove_repeated_windows
from martwright.llm.suffix_dedup import remove_repeated_bytes
from martwright.llm.token_files import read_token_files, write_token_files
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_rows_equal

NUM_DUPLICATES = 600
HOT_TEXT = generate_text(0, 40)


@pytest.fixture(params=[150, None])
def hot_id(request):
    return request.param


@pytest.fixture
def crowded(hot_id):
    other_rows = [(n, generate_text(n, 40)) for n in range(2, 300) if n != hot_id]
    return [(1, HOT_TEXT[:100]), *other_rows, *[(hot_id, HOT_TEXT)] * NUM_DUPLICATES]


def test_blocks_stay_small_under_skew(spark, crowded):
    blocks = BlockedCorpus(create_documents_df(spark, crowded), 10_000)
    sizes = blocks.each(
        lambda block: pa.table({"rows": [len(block)]}), "rows bigint"
    ).collect()
    assert sum(size.rows for size in sizes) == len(crowded)
    assert max(size.rows for size in sizes) < NUM_DUPLICATES / 8


def test_removes_repeated_bytes_from_duplicate_rows(spark, crowded):
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, crowded), merge_bytes=5000, block_bytes=10_000
    )
    assert_rows_equal(deduped_df, brute_force.without_repeated_bytes(crowded, 50))


def test_removes_repeated_windows_from_duplicate_rows(spark, crowded):
    deduped_df = remove_repeated_windows(
        create_documents_df(spark, crowded), window=9, block_bytes=10_000
    )
    assert_rows_equal(deduped_df, brute_force.remove_repeated_ngrams(crowded, 9))


def test_exact_dedup_breaks_ties_without_partition_skew(spark, crowded, hot_id):
    result_df = find_exact_duplicates(create_documents_df(spark, crowded)).withColumn(
        "task", spark_partition_id()
    )
    digest = hashlib.sha256(HOT_TEXT.encode()).hexdigest()
    duplicates = [row for row in result_df.collect() if row.text_sha256 == digest]
    outcomes = Counter((row.keep_id, row.group_size, row.kept) for row in duplicates)
    assert outcomes == {
        (hot_id, NUM_DUPLICATES, True): 1,
        (hot_id, NUM_DUPLICATES, False): NUM_DUPLICATES - 1,
    }
    assert max(Counter(row.task for row in duplicates).values()) < NUM_DUPLICATES / 2


def test_duplicates_are_split_across_token_files(
    spark, crowded, encoder, plain_ids, small_batches, tmp_path
):
    write_token_files(create_documents_df(spark, crowded), encoder, str(tmp_path))
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    sorted_rows = sorted(crowded, key=lambda row: brute_force.nulls_last_key(row[0]))
    expected = [
        (doc_id, brute_force.pack_token_ids(plain_ids(text)))
        for doc_id, text in sorted_rows
    ]
    assert [(row.doc_id, row.token_ids) for row in stored_rows] == expected
    assert (
        max(pq.read_table(tmp_path / "manifest")["documents"].to_pylist())
        < NUM_DUPLICATES
    )
