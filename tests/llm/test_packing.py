"""Tests for the least-squares packing plan and the resulting packed sequences."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import packing, queries
from martwright.llm.packing import assemble_sequences, pack_documents
from martwright.llm.packing_plan import Combinations, plan_patterns, solve_repeats
from tests.llm.brute_force import check_packing, pack_token_ids
from tests.llm.corpus import create_documents_df, read_stored_rows
from tests.support import assert_rows_equal, get_final_plan, table
from tests.support import settings as session_settings

counts = st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11])


@settings(deadline=None, max_examples=300)
@given(st.lists(counts, min_size=1, max_size=40))
def test_plan_fills_windows_using_only_available_pieces(counts_by_size):
    remaining = np.array([0, *counts_by_size])
    for pattern in plan_patterns(remaining.copy()):
        assert pattern.repeats > 0
        assert sum(pattern.pieces.elements()) == len(counts_by_size)
        for size, count in pattern.pieces.items():
            remaining[size] -= count * pattern.repeats
    assert remaining.min() >= 0


def test_least_squares_reproduces_perfectly_packable_histogram():
    histogram = np.bincount([7, 5, 4, 9, 7, 10, 2], [300, 300, 300, 50, 50, 20, 60], 17)
    columns, repeats = solve_repeats(Combinations(16), histogram)
    assert repeats.min() >= 0
    assert np.abs(repeats @ columns - histogram).max() < 1


def test_plan_covers_nearly_all_of_realistic_histogram():
    lengths = np.random.default_rng(0).lognormal(6.3, 1.0, 1_000_000).astype(int) % 4096
    histogram = np.bincount(lengths // 8 + 1, minlength=513)
    num_planned = sum(
        pattern.repeats * pattern.pieces.total() for pattern in plan_patterns(histogram)
    )
    assert num_planned > 0.999 * histogram.sum()


def test_each_token_belongs_to_exactly_one_piece(
    spark, documents, encoder, plain_ids, tiny_slices
):
    pieces = pack_documents(
        create_documents_df(spark, documents), encoder, window=512, granule=4
    ).collect()
    check_packing(
        pieces, [(doc_id, plain_ids(text)) for doc_id, text in documents], 512
    )


def test_packs_edge_case_and_duplicate_rows_across_blocks(
    spark, documents, encoder, plain_ids, monkeypatch
):
    duplicated_rows = documents * 2
    monkeypatch.setattr(packing, "_BLOCK_DOCUMENTS", 4)
    pieces = pack_documents(
        create_documents_df(spark, duplicated_rows), encoder, window=512, granule=4
    ).collect()
    check_packing(
        pieces, [(doc_id, plain_ids(text)) for doc_id, text in duplicated_rows], 512
    )


@pytest.mark.parametrize("partitions", [2, 500])
def test_join_shuffles_placements_but_not_token_ids(spark, encoder, partitions):
    documents_df = create_documents_df(spark, [(n, "a " * n) for n in range(100)])
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": partitions,
    }
    with session_settings(spark, no_broadcast_conf):
        plan = get_final_plan(
            pack_documents(documents_df, encoder, window=64, granule=1)
        )
    assert "Bucketed: true" in plan
    assert (plan.count("Exchange"), plan.count("Sort")) == (1, 0)


def test_bucket_count_scales_with_corpus_size(spark):
    small_count, large_count = (
        packing._bucket_count(spark.range(num_rows)) for num_rows in (2**24, 2**26)
    )
    assert large_count == 4 * small_count


def test_unpackable_lengths_are_split_instead_of_padded(spark, encoder, plain_ids):
    documents = [(n, "a " * 35) for n in range(100)]
    pieces = pack_documents(
        create_documents_df(spark, documents), encoder, window=64, granule=1
    ).collect()
    lengths = check_packing(pieces, [(n, plain_ids(text)) for n, text in documents], 64)
    assert lengths == [64] * 56 + [16]


def test_query_has_low_padding_and_split_rates(spark, sample_dir, plain_ids):
    documents = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    token_ids_by_doc = {doc_id: plain_ids(text) for doc_id, text in documents}
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        checksum = zlib.crc32(
            pack_token_ids(token_ids[piece.start : piece.start + piece.length])
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(token_ids))
    num_tokens = sum(piece.length for piece in pieces)
    assert num_tokens == sum(map(len, token_ids_by_doc.values()))
    assert num_tokens > 0.99 * 4096 * len({piece.sequence_id for piece in pieces})
    assert len(pieces) < 1.02 * sum(
        -(-len(token_ids) // 4096) for token_ids in token_ids_by_doc.values()
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    pieces_df = table(
        spark,
        "sequence_id bigint, offset bigint, length bigint, token_ids binary",
        [(*placement, len(ids), pack_token_ids(ids)) for *placement, ids in rows],
    )
    assert_rows_equal(
        assemble_sequences(pieces_df, window=8, pad_id=9),
        [
            (0, 3, [0, 2], pack_token_ids([5, 6, 7, 9, 9, 9, 9, 9])),
            (1, 4, [0], pack_token_ids([1, 2, 3, 4])),
        ],
    )


def test_rejects_window_not_divisible_by_granule(spark, encoder):
    with pytest.raises(ValueError, match="granules"):
        pack_documents(create_documents_df(spark, []), encoder, window=100, granule=8)
