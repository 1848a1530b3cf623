"""Graph traversal and pattern matching, checked against brute-force implementations."""

from __future__ import annotations

import itertools
import math
import random
import re

from martwright.operators.graphs import node_pairs, resolve_roots, shortest_paths
from martwright.operators.patterns import find_candidate_pairs, match_patterns
from tests.support import assert_rows_equal, table

EDGES_SCHEMA = "source int, target int, length bigint"


def test_shortest_paths_match_floyd_warshall(spark):
    randrange = random.Random(3).randrange
    edges = [(randrange(16), randrange(18), randrange(4) ** 3) for _ in range(45)]
    dist = dict.fromkeys(itertools.product(range(18), repeat=2), math.inf)
    for source, target, length in edges:
        dist[source, target] = min(dist[source, target], length)
    for via, source, target in itertools.product(range(18), repeat=3):
        dist[source, target] = min(
            dist[source, target], dist[source, via] + dist[via, target]
        )
    expected = [
        (a, b, length)
        for (a, b), length in dist.items()
        if a != b and length < math.inf
    ]
    assert_rows_equal(shortest_paths(table(spark, EDGES_SCHEMA, edges)), expected)


def test_shortest_paths_prefer_cheaper_multi_hop_path_to_direct_edge(spark):
    edges = [(n, n + 1, 1) for n in range(14)] + [(0, 14, 99)]
    expected = [(a, b, b - a) for a, b in itertools.combinations(range(15), 2)]
    assert_rows_equal(shortest_paths(table(spark, EDGES_SCHEMA, edges)), expected)


def test_node_pairs_cover_each_pair_once_across_blocks(spark, tiny_slices):
    nodes_df = table(spark, "n int", [(n,) for n in (*range(150), 7, None)])
    assert_rows_equal(
        node_pairs(nodes_df), [(b, a) for a, b in itertools.combinations(range(150), 2)]
    )


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    chain_edges = [(n, n - 1) for n in range(70)]
    cycle_edges = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    nodes_df = table(
        spark, "id int, boss int", [*chain_edges, *cycle_edges, (200, None)]
    )
    expected = [(n, 0, n) for n in range(70)] + [
        (n, None, None) for n, _ in cycle_edges
    ]
    assert_rows_equal(resolve_roots(nodes_df, "id", "boss"), [*expected, (200, 200, 0)])


def matches_pattern(text: str, pattern: str) -> bool:
    tokens = re.findall(r"\\.|.", pattern, re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return "\\" not in tokens and re.fullmatch(regex, text, re.DOTALL) is not None


def test_pattern_matching_agrees_with_brute_force(spark):
    rng = random.Random(5)
    tokens = ["a", "b", "abab", "😀", "\n", "%", "%", "_", "\\"]
    words = {"".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(400)}
    words_df = table(spark, "word string", [(word,) for word in words])
    expected = [
        pair for pair in itertools.product(words, repeat=2) if matches_pattern(*pair)
    ]
    assert_rows_equal(match_patterns(words_df, words_df), expected)


def test_wildcard_only_patterns_produce_no_false_positive_candidates(spark):
    texts = ["x" * n for n in range(60)]
    patterns = [*("_" * n for n in range(1, 50)), "%", "_" * 55 + "%"]
    input_dfs = table(spark, "text string", zip(texts)), table(
        spark, "pattern string", zip(patterns)
    )
    expected = [
        pair for pair in itertools.product(texts, patterns) if matches_pattern(*pair)
    ]
    assert_rows_equal(find_candidate_pairs(*input_dfs), expected)
