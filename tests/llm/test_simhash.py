"""Tests for SimHash fingerprints, near-duplicate edges and connected components."""

import random

import pytest

from martwright.llm import queries
from martwright.llm.components import find_component_roots
from martwright.llm.simhash import drop_near_duplicates, find_fingerprint_edges
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    check_and_drop_extra_columns,
    read_stored_rows,
)
from tests.support import assert_rows_equal, table


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_query_matches_brute_force(spark, corpus_dir):
    groups = brute_force.group_near_duplicates(
        read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{brute_force.fingerprint(text):016x}", group[0][0])
        for group in groups
        for doc_id, text in group
    ]
    assert_rows_equal(queries.near_copies(spark, corpus_dir), expected)


def test_filter_keeps_one_full_row_per_group(spark, documents):
    deduped_df = check_and_drop_extra_columns(
        drop_near_duplicates(create_documents_df(spark, documents))
    )
    assert_rows_equal(
        deduped_df, [group[0] for group in brute_force.group_near_duplicates(documents)]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_connect_exactly_the_fingerprints_within_radius(spark, radius):
    rng, fingerprints = random.Random(radius), [0, -1]
    for num_flips in [1, 2, 3, 4, 5] * 30:
        flipped = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), num_flips)
        )
        fingerprints.append((flipped + 2**63) % 2**64 - 2**63)
    edges_df = find_fingerprint_edges(
        table(spark, "fingerprint bigint", zip(set(fingerprints))), radius
    )
    assert all(hamming_distance(*edge) <= radius for edge in edges_df.collect())
    roots = brute_force.find_connected_components(
        set(fingerprints), lambda left, right: hamming_distance(left, right) <= radius
    )
    assert_rows_equal(
        find_component_roots(edges_df),
        [pair for pair in roots.items() if pair[0] != pair[1]],
    )


def test_edge_count_is_linear_in_dense_bucket(spark):
    hamming_ball_df = table(
        spark, "fingerprint bigint", zip([0, *(1 << bit for bit in range(63))])
    )
    assert find_fingerprint_edges(hamming_ball_df, 1).count() <= 2 * 64


def test_finds_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(2000, 2500)),
        (7000, 7000),
    ]
    expected = [
        *((n, 0) for n in range(1, 1000)),
        *((n, 2000) for n in [*range(2001, 2500), 5000]),
    ]
    assert_rows_equal(
        find_component_roots(table(spark, "a bigint, b bigint", edges)), expected
    )
