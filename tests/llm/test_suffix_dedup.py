"""Tests for the Burrows-Wheeler transform (BWT), shard merging and byte-level deduplication."""

import hashlib
import random
from collections import defaultdict
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import blocks, bwt, queries
from martwright.llm.anchors import find_candidate_excerpts
from martwright.llm.arrays import flatten_bytes
from martwright.llm.blocks import BlockedCorpus
from martwright.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, generate_text, read_stored_rows
from tests.support import assert_rows_equal

strings = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=12).map(bytes)
shard_lists = st.lists(
    st.lists(strings, min_size=1, max_size=4), min_size=1, max_size=4
)


def compute_bwt(texts: list[bytes]) -> np.ndarray:
    return bwt.transform(*flatten_bytes(pa.array(texts, pa.binary())))


def test_bwt_of_single_word():
    symbols = compute_bwt([b"banana"])
    assert (
        "".join(chr(symbol - 1) if symbol else "$" for symbol in symbols) == "annb$aa"
    )


@settings(deadline=None)
@given(shard_lists, st.integers(1, 7))
def test_merged_shards_match_unsharded_bwt(shards, stride):
    texts = [text for shard in shards for text in shard]
    sharded_bwt = bwt.ShardedBwt([compute_bwt(shard) for shard in shards])
    rows, lcp = sharded_bwt.merge(13, stride)
    assert sharded_bwt.symbols[rows].tolist() == compute_bwt(texts).tolist()
    suffixes = [text[pos:] for text in texts for pos in range(len(text) + 1)]
    merged_suffixes = [
        suffixes[pos]
        for pos in sharded_bwt.positions(np.array(list(map(len, texts))))[rows]
    ]
    assert merged_suffixes == sorted(suffixes)
    exact_lcp = [0, *(len(commonprefix(pair)) for pair in pairwise(merged_suffixes))]
    assert lcp.tolist() == [length - length % stride for length in exact_lcp]


def test_merges_shards_too_large_for_packed_sort_keys(monkeypatch):
    texts = [generate_text(n % 3, 40).encode() for n in range(6)]
    expected = compute_bwt(texts).tolist()
    monkeypatch.setattr(bwt, "_WORD_BITS", 8)
    sharded_bwt = bwt.ShardedBwt([compute_bwt(texts[:4]), compute_bwt(texts[4:])])
    rows, _ = sharded_bwt.merge(1000, 5)
    assert sharded_bwt.symbols[rows].tolist() == expected


def test_query_matches_brute_force(spark, corpus_dir):
    documents = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force.without_repeated_bytes(
            documents, 50
        )
    ]
    assert_rows_equal(queries.repeated_bytes(spark, corpus_dir), expected)


def test_result_is_exact_when_groups_span_multiple_merges(spark, documents):
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, documents), merge_bytes=1000, block_bytes=20_000
    )
    assert_rows_equal(deduped_df, brute_force.without_repeated_bytes(documents, 50))


@pytest.mark.parametrize("length", [8, 15, 17])
def test_deduplicates_random_two_letter_text_with_multi_stage_shuffle(
    spark, length, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 2)
    rng = random.Random(length)
    documents = [
        (n % 70, "".join(rng.choices("aé", k=rng.randrange(40)))) for n in range(90)
    ]
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, documents),
        length=length,
        merge_bytes=300,
        block_bytes=200,
    )
    assert_rows_equal(deduped_df, brute_force.without_repeated_bytes(documents, length))


def test_repeat_requires_full_length_match_in_earlier_document(spark):
    shared_text = "".join(map(chr, range(48, 98)))
    texts = [
        shared_text * 2,
        f"<{shared_text}>",
        shared_text[:49],
        shared_text[:25],
        shared_text[25:],
    ]
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, list(enumerate(texts)))
    )
    assert_rows_equal(deduped_df.filter("size(spans) > 0"), [(1, 52, [(1, 51)], b"<>")])


def test_candidate_excerpts_are_mostly_limited_to_duplicated_text(spark):
    passage = generate_text(0, 300)
    rows = [
        (n, f"{generate_text(n, 3000)} {passage if n % 10 == 1 else ''}")
        for n in range(1, 41)
    ]
    excerpt_bytes = defaultdict(int)
    for row in find_candidate_excerpts(
        BlockedCorpus(create_documents_df(spark, rows), 100_000), 50
    ).collect():
        excerpt_bytes[row.seniority % 10 == 1] += len(row.excerpt)
    assert 1 <= excerpt_bytes[True] / (4 * len(passage.encode())) < 1.2
    assert excerpt_bytes[False] < 1000
