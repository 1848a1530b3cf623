"""Allow or block URLs using listed host and path rules, and rules mined from labelled URLs.

FP-growth finds the sets of URL tokens associated with the blocked label. Minimal rules (those that
contain no shorter rule) with enough support and confidence go into an inverted index keyed by their
rarest token, so a URL is only compared with rules whose key token it contains. Everything runs in
native Spark expressions and MLlib.

FP-growth enumerates all 2^n subsets of a URL's n frequent tokens. To limit that cost, single-token
rules are extracted first, tokens that always co-occur are collapsed into one, and URLs that are
still long use a level-wise search that stops at minimal rules. These optimizations lose no rules.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from martwright.folders import materialize, materialized
from martwright.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_BLOCKED_ITEM = "label:blocked"
# Longer baskets use level-wise search. This only selects the algorithm; the rules are the same.
_FP_GROWTH_TOKENS = 10


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for a host and all its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Return page_id, url, host, path, and the longest matching rule and its verdict (or nulls).

    The host follows the first `://` and has A-Z lowercased. The path excludes the query and
    fragment. A null URL, or one without `://`, has an empty host and path.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            listed_rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    longest_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed_urls = pages.select(
        "page_id", "url", _host().alias("host"), _url_part(2).alias("path")
    )
    return parsed_urls.withColumn("longest", longest_match).select(
        *parsed_urls.columns, "longest.*"
    )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, mined_rule and confidence for every page.

    The longest matching listed rule takes precedence, and block wins ties. Any other page is
    blocked if its URL contains all tokens of a rule from `mine_rules`, and the highest-confidence
    match is reported. The remaining pages, including those with a null URL, are allowed. Duplicate
    rows and null ids are classified like any other row.
    """
    classified = apply_listed_rules(pages, listed_rules).withColumn(
        "url_digest", unhex(sha2("url", 256))
    )
    join_keys = ["page_id", "url_digest"]
    unlisted = classified.filter(col("rule").isNull()).select(*join_keys, url_tokens())
    match = struct("confidence", array_join("tokens", " ").alias("mined_rule"))
    best_matches = (
        _join_matching_rules(unlisted, mined_rules)
        .groupBy(join_keys)
        .agg(F.max(match).alias("best"))
    )
    verdict = coalesce("verdict", when(col("best").isNull(), ALLOW).otherwise(BLOCK))
    return (
        lookup_join(classified, best_matches, join_keys, match_nulls=True)
        .withColumn("verdict", verdict)
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
            "best.mined_rule",
            "best.confidence",
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.005,
    min_examples: int = 5,
    min_confidence: float = 0.95,
    max_examples: int = 1_000_000,
) -> DataFrame:
    """Mine blocking rules from rows of `url` and `blocked`, ignoring rows with a null label.

    Returns tokens, support, confidence and key_token. The blocked URLs that a rule matches must
    number at least `min_examples` and make up at least `min_support` of all examples. The model is
    fitted on a uniform sample of at most roughly `max_examples` rows. Every minimal rule that holds
    on the sample is returned, regardless of how many tokens the URLs have.
    """
    valid_urls = labelled_urls.dropna(subset=["blocked"])
    fraction = min(1.0, max_examples / max(valid_urls.count(), 1))
    sample = valid_urls.sample(fraction=fraction, seed=0).select(
        url_tokens(), "blocked"
    )
    confidence = col("hits") / col("uses")
    with ExitStack() as stack:

        def materialize_temp(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        examples = materialize_temp(
            sample.withColumn("example", monotonically_increasing_id())
        )
        num_examples = max(examples.count(), 1)
        min_hits = max(min_examples, min_support * num_examples)
        frequent_tokens = materialize_temp(_frequent_tokens(examples, min_hits))
        single_token_rules = frequent_tokens.filter(
            confidence >= min_confidence
        ).select(
            array("token").alias("tokens"),
            "uses",
            "hits",
            col("token").alias("key_token"),
        )
        weak_tokens = materialize_temp(
            _collapse_equivalent_tokens(
                frequent_tokens.filter(confidence < min_confidence)
            )
        )
        multi_token_rules = materialize_temp(
            _mine_multi_token_rules(
                examples, weak_tokens, min_hits, min_confidence, materialize_temp
            )
        )
        rules = single_token_rules.unionByName(
            _with_key_token(
                _expand_equivalent_tokens(multi_token_rules, weak_tokens),
                frequent_tokens,
            )
        )
        metrics = (col("hits") / num_examples).alias("support"), confidence.alias(
            "confidence"
        )
        return materialize(rules.select("tokens", *metrics, "key_token"))


def url_tokens() -> Column:
    """Return the distinct words of the URL's host, path and query, prefixed with the part name."""

    def tokenize_part(part: str, text: Column) -> Column:
        words = regexp_extract_all(_ascii_lower(text), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    token_arrays = [
        tokenize_part(part, _url_part(i))
        for i, part in enumerate(("host", "path", "query"), 1)
    ]
    return array_distinct(concat(*token_arrays)).alias("tokens")


def _frequent_tokens(examples: DataFrame, min_hits: float) -> DataFrame:
    """Return each frequent token with its counts and a 128-bit `digest` of its example ids."""
    digest = array(*(bit_xor(xxhash64(lit(salt), "example")) for salt in range(2)))
    return (
        examples.select(explode("tokens").alias("token"), "blocked", "example")
        .groupBy("token")
        .agg(
            count("*").alias("uses"),
            count_if("blocked").alias("hits"),
            digest.alias("digest"),
        )
        .filter(col("hits") >= min_hits)
    )


def _collapse_equivalent_tokens(frequent_tokens: DataFrame) -> DataFrame:
    """Group tokens found in exactly the same examples as `twins`, with a representative `token`."""
    grouped = frequent_tokens.groupBy("digest", "uses", "hits")
    return grouped.agg(
        F.min("token").alias("token"), collect_list("token").alias("twins")
    )


def _expand_equivalent_tokens(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its tokens' equivalents (`twins`)."""
    positions = range(rules.agg(F.max(size("tokens"))).first()[0] or 1)
    expanded = (
        rules.withColumn("token", explode("tokens"))
        .join(token_groups.select("token", "twins"), "token")
        .groupBy("tokens", "uses", "hits")
        .agg(collect_list("twins").alias("choices"))
    )
    for i in positions:
        expanded = expanded.withColumn(f"twin_{i}", explode_outer(get("choices", i)))
    tokens = sort_array(array_compact(array(*(f"twin_{i}" for i in positions))))
    return expanded.select(tokens.alias("tokens"), "uses", "hits")


def _mine_multi_token_rules(
    examples: DataFrame,
    weak_tokens: DataFrame,
    min_hits: float,
    min_confidence: float,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the minimal rules that combine several `weak_tokens`, with their `uses` and `hits`.

    Weak tokens are frequent, but fall below `min_confidence` on their own.
    """
    baskets = materialize_temp(_build_baskets(examples, weak_tokens))
    counts = count("*").alias("uses"), count_if("blocked").alias("hits")
    distinct_baskets = materialize_temp(
        baskets.groupBy("tokens", "is_long").agg(*counts)
    )
    candidates = materialize_temp(
        _mine_fp_growth_rules(baskets.filter(~col("is_long")), min_hits, min_confidence)
    )
    matches = _join_matching_rules(
        distinct_baskets, materialize_temp(_with_key_token(candidates, weak_tokens))
    )
    candidate_counts = matches.groupBy("tokens").agg(*_summed_counts())
    confident_rules = candidate_counts.filter(
        col("hits") / col("uses") >= min_confidence
    )
    for level_rules in _mine_rules_by_level(
        distinct_baskets, weak_tokens, min_hits, min_confidence, materialize_temp
    ):
        confident_rules = confident_rules.unionByName(level_rules)
    rules = materialize_temp(_with_key_token(confident_rules, weak_tokens))
    subset_pairs = _join_matching_rules(
        rules.select("tokens", col("tokens").alias("outer")), rules
    )
    redundant_rules = subset_pairs.filter(size("outer") > size("tokens")).select(
        col("outer").alias("tokens")
    )
    return rules.join(redundant_rules, "tokens", "left_anti")


def _build_baskets(examples: DataFrame, weak_tokens: DataFrame) -> DataFrame:
    """Return each example's sorted weak `tokens` and label, omitting examples with no weak token."""
    tokens = examples.select("example", "blocked", explode("tokens").alias("token"))
    return (
        lookup_join(tokens, weak_tokens.select("token"), ["token"], "inner")
        .groupBy("example", "blocked")
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .select(
            "tokens", "blocked", (size("tokens") > _FP_GROWTH_TOKENS).alias("is_long")
        )
    )


def _mine_fp_growth_rules(
    short_baskets: DataFrame, min_hits: float, min_confidence: float
) -> DataFrame:
    """Run FP-growth on the short baskets and return the `tokens` of candidate blocking rules.

    The candidates include every rule that matches no long blocked basket, since long baskets can
    then only lower its confidence. For the same reason, they must be recounted on all baskets.
    """
    label = array_compact(array(when(col("blocked"), _BLOCKED_ITEM)))
    items = short_baskets.select(concat("tokens", label).alias("items"))
    # Subtract 0.5 so that rounding cannot raise the minimum count.
    support = min(1.0, (min_hits - 0.5) / max(short_baskets.count(), 1))
    model = FPGrowth(minSupport=support, minConfidence=min_confidence).fit(items)
    blocking_rules = model.associationRules.filter(
        col("consequent")[0] == _BLOCKED_ITEM
    )
    return blocking_rules.select(sort_array("antecedent").alias("tokens"))


def _mine_rules_by_level(
    baskets: DataFrame,
    weak_tokens: DataFrame,
    min_hits: float,
    min_confidence: float,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield the minimal rules that match a long blocked basket, one itemset size at a time.

    Counts cover all baskets. An itemset is extended only while it is frequent, contains no rule,
    and each of its tokens excludes an allowed example. If a token excludes none, any longer rule
    would be at least as good without it.
    """
    long_and_blocked = col("is_long") & (col("hits") > 0)
    if baskets.filter(long_and_blocked).isEmpty():
        return
    is_confident = col("hits") / col("uses") >= min_confidence
    allowed_count = col("uses") - col("hits")
    next_token = explode(
        F.filter("present", lambda token: token > element_at("tokens", -1))
    )
    parent = explode(transform("tokens", lambda token: array_remove("tokens", token)))
    # Repartition because a small input expands into many itemsets; its size must not set parallelism.
    repartitioned = baskets.repartition(
        baskets.sparkSession.sparkContext.defaultParallelism
    )
    frontier = weak_tokens.select(array("token").alias("tokens"), "uses", "hits")
    while not frontier.isEmpty():
        parents = frontier.select(
            col("tokens").alias("parent"), allowed_count.alias("allowed_before")
        )
        candidates = (
            _join_matching_rules(
                repartitioned,
                materialize_temp(
                    _with_key_token(frontier.select("tokens"), weak_tokens)
                ),
            )
            .withColumn("token", next_token)
            .groupBy(array_append("tokens", col("token")).alias("tokens"))
            .agg(*_summed_counts(), bool_or(long_and_blocked).alias("wanted"))
            .filter(col("wanted") & (col("hits") >= min_hits))
        )
        itemsets = materialize_temp(
            lookup_join(
                candidates.withColumn("parent", parent), parents, ["parent"], "inner"
            )
            .groupBy("tokens", "uses", "hits")
            .agg(count_if(allowed_count < col("allowed_before")).alias("needed_tokens"))
            .filter(col("needed_tokens") == size("tokens"))
            .drop("needed_tokens")
        )
        yield itemsets.filter(is_confident)
        frontier = itemsets.filter(~is_confident)


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("uses", "hits")]


def _with_key_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Deduplicate `rules` and add each rule's rarest token as `key_token`."""
    token_frequencies = frequent_tokens.select(
        "token", struct("uses", "token").alias("rarity")
    )
    tokens = rules.withColumn("token", explode("tokens")).join(
        token_frequencies, "token"
    )
    return tokens.groupBy(*rules.columns).agg(
        F.min("rarity")["token"].alias("key_token")
    )


def _join_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose `tokens` are a subset of its own, using `key_token`.

    Rows retain only the tokens that appear in some rule. For mined rules, that vocabulary is
    bounded by the average number of tokens per example divided by `min_support`.
    """
    vocabulary = [
        token for (token,) in rules.select(explode("tokens")).distinct().collect()
    ]
    present_tokens = F.filter("tokens", lambda token: token.isin(vocabulary))
    return (
        urls.withColumn("present", present_tokens)
        .drop("tokens")
        .withColumn("key_token", explode("present"))
        .join(rules, "key_token")
        .filter((size("tokens") == 1) | (size(array_except("tokens", "present")) == 0))
    )


def _host() -> Column:
    return _ascii_lower(_url_part(1))


def _url_part(group_index: int) -> Column:
    """Extract the host (1), path (2) or query (3) from `url`."""
    return regexp_extract(
        coalesce("url", lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group_index
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
