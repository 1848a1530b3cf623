"""Tests for URL allowlist/blocklist rules and mined rules. All URLs are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from martwright.llm import queries
from martwright.llm.url_filter import (
    ListedRule,
    classify_urls,
    apply_listed_rules,
    mine_rules,
    url_tokens,
)
from tests.llm.corpus import read_stored_rows, add_conflicting_columns
from tests.support import assert_rows_equal, get_final_plan, table


def create_pages_df(spark, urls):
    return add_conflicting_columns(
        table(spark, "page_id bigint, url string", enumerate(urls))
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return URLs labelled as blocked for a "spam" host, or a "free" host with a "win" path."""
    rng = random.Random(0)
    rows = [(None, True), ("http://spam.test/", None)]
    for _ in range(600):
        host = rng.choice(["free", "news", "spam", "shop"])
        path = rng.choice(["win", "read", "buy"])
        url = f"https://{rng.choice('abc')}.{host}.test/{path}/{rng.randrange(10_000)}"
        rows.append((url, host == "spam" or (host, path) == ("free", "win")))
    return add_conflicting_columns(table(spark, "url string, blocked boolean", rows))


@pytest.fixture(scope="module")
def mined(labelled):
    return mine_rules(labelled)


def test_longest_listed_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/en/17?a=/b": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
        ),
        "https://example.org/en/27#/es/": ("example.org", "/en/27", "org/"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/"),
        "https://example.org?x/es/": ("example.org", "", None),
        "https://example.org:80/es/": ("example.org:80", "/es/", None),
        "x://com/de/a\nb://org/": ("com", "/de/a\nb://org/", "com/de/"),
        "://É.com/fr/": ("É.com", "/fr/", "com/fr/"),
        "example.org/es/": ("", "", None),
        None: ("", "", None),
    }
    verdicts = {rule.name: rule.verdict for rule in queries.LISTED_RULES}
    expected = [(url, *parts, verdicts.get(parts[2])) for url, parts in cases.items()]
    classified_df = apply_listed_rules(
        create_pages_df(spark, cases), queries.LISTED_RULES
    )
    assert_rows_equal(classified_df.drop("page_id"), expected)


def test_mining_finds_minimal_high_confidence_rules(labelled, mined):
    examples = (
        labelled.dropna(subset="blocked").select(url_tokens(), "blocked").collect()
    )
    labels_by_rule = {}
    for tokens, blocked in examples:
        for size in range(1, len(tokens) + 1):
            for rule in combinations(sorted(tokens), size):
                labels_by_rule.setdefault(rule, []).append(blocked)
    candidates = [
        rule
        for rule, labels in labels_by_rule.items()
        if sum(labels) >= max(5, 0.95 * len(labels))
    ]
    minimal_rules = [
        rule
        for rule in candidates
        if not any(set(other) < set(rule) for other in candidates)
    ]
    assert sorted(minimal_rules) == [("host:free", "path:win"), ("host:spam",)]
    expected = [
        (list(rule), sum(labels_by_rule[rule]) / len(examples), 1.0)
        for rule in minimal_rules
    ]
    assert_rows_equal(mined.drop("key_token"), expected)


def test_mined_rules_apply_when_no_listed_rule_matches(spark, mined):
    cases = {
        "http://free.other/big/WIN": ("block", "host:free path:win"),
        "http://free.other/read": ("allow", None),
        "http://win.other/free": ("allow", None),
        "http://my-spam.other/" + "long/" * 20_000: ("block", "host:spam"),
        "http://spam.trusted/": ("allow", None),
        None: ("allow", None),
    }
    pages_df = create_pages_df(spark, cases)
    pages_df = pages_df.union(pages_df).union(pages_df.withColumn("page_id", lit(None)))
    classified_df = classify_urls(pages_df, [ListedRule("allow", "trusted")], mined)
    expected = [
        (page_id, *case)
        for n, case in enumerate(cases.values())
        for page_id in (n, n, None)
    ]
    assert_rows_equal(
        classified_df.select("page_id", "verdict", "mined_rule"), expected
    )
    assert "Python" not in get_final_plan(classified_df)


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    url = "http://x.test/" + "/".join(f"part{n}" for n in range(60))
    rows = [(url, True)] * 50 + [("http://x.test/", False)] * 100
    rules = mine_rules(table(spark, "url string, blocked boolean", rows)).collect()
    assert [len(rule.tokens) for rule in rules] == [1] * 60


def test_mining_combines_low_confidence_tokens_in_long_urls(spark):
    base_url = "http://x.test/" + "/".join(f"part{n}" for n in range(40))
    rows = [(f"{base_url}?free&gift&win", True)] * 20
    rows += [(f"{base_url}?free&gift", False), (f"{base_url}?win", False)] * 5
    rows += [("http://x.test/?free&gift", False), ("http://x.test/?win", False)] * 50
    rules_df = mine_rules(table(spark, "url string, blocked boolean", rows))
    expected = [(["query:free", "query:win"],), (["query:gift", "query:win"],)]
    assert_rows_equal(rules_df.select("tokens"), expected)
    classified_df = classify_urls(
        create_pages_df(spark, ["http://y.other/?win&gift", base_url]), [], rules_df
    )
    assert_rows_equal(
        classified_df.select("page_id", "verdict"), [(0, "block"), (1, "allow")]
    )


def test_mining_matches_brute_force_for_long_and_short_urls(spark):
    rng = random.Random(1)
    rows = []
    labels_by_rule = {}
    for _ in range(150):
        words = sorted(rng.sample("abcdefghijklm", rng.choice([3, 4, 5, 6, 11, 12])))
        blocked = {*"ab"} <= {*words} or {*"klm"} <= {*words} or rng.random() < 0.05
        rows.append(("x:///" + "/".join(words), blocked))
        for size in range(1, len(words) + 1):
            for rule in combinations(words, size):
                labels_by_rule.setdefault(rule, []).append(blocked)
    minimal_rules = []
    for rule in sorted(labels_by_rule, key=len):
        meets_thresholds = (
            sum(labels_by_rule[rule]) >= 5
            and sum(labels_by_rule[rule]) / len(labels_by_rule[rule]) >= 0.95
        )
        if meets_thresholds and not any(
            set(other) < set(rule) for other in minimal_rules
        ):
            minimal_rules.append(rule)
    assert {2, 3, 4} <= set(map(len, minimal_rules))
    expected = [
        (
            [f"path:{word}" for word in rule],
            sum(labels) / len(rows),
            sum(labels) / len(labels),
        )
        for rule in minimal_rules
        for labels in [labels_by_rule[rule]]
    ]
    rules_df = mine_rules(table(spark, "url string, blocked boolean", rows))
    assert_rows_equal(rules_df.drop("key_token"), expected)


def test_query_classifies_every_page(spark, corpus_dir):
    classified_df = queries.url_verdicts(spark, corpus_dir)
    page_ids_df = classified_df.filter(col("verdict").isin("allow", "block")).select(
        "page_id"
    )
    assert_rows_equal(page_ids_df, read_stored_rows(corpus_dir, "pages", "page_id"))


def test_mining_and_classification_handle_url_with_many_distinct_tokens(
    spark, labelled
):
    url = "http://spam.test/" + "/".join(map(str, range(100_000)))
    examples_df = labelled.select("url", "blocked")
    rules_df = mine_rules(
        examples_df.union(table(spark, "url string, blocked boolean", [(url, True)]))
    )
    assert_rows_equal(
        classify_urls(create_pages_df(spark, [url]), [], rules_df).select("verdict"),
        [("block",)],
    )
