"""URL allow/block filtering without UDFs.

Explicit host and path rules take precedence. All other URLs are matched, through an inverted index, against token
combinations that FP-growth mines from the blocked URLs in labelled examples.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import first_match
from rollbook.llm.corpus import ascii_lower
from rollbook.operators.joins import broadcast_if_small, lookup
from rollbook.operators.reduce import record
from rollbook.operators.shaping import drop_null_rows, with_expensive_columns
from rollbook.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PART_GROUPS = {"host": 1, "path": 2, "query": 3}
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# FP-growth enumerates all subsets of a frequent basket, so long URLs are split into baskets built from chunks this big.
_TOKENS_PER_CHUNK = 3


class SiteRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for accepting a token combination as a block rule.

    A rule has at most `longest_rule` tokens. The blocked URLs it matches must number at least `min_urls`, and make up
    at least `min_support` of all labelled URLs and `min_confidence` of its matches. URL tokens are never truncated.
    """

    min_support: float = 0.002
    min_urls: int = 5
    min_confidence: float = 0.9
    longest_rule: int = 3


def extract_url_part(url: Column, part: str) -> Column:
    """Extract the `host` (ASCII-lowercased), `path` or `query`. The result is empty if `url` is null or lacks `://`."""
    extracted = F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PATTERN, _URL_PART_GROUPS[part]
    )
    return ascii_lower(extracted) if part == "host" else extracted


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct lowercase alphabetic or numeric tokens, prefixed by URL part, e.g. `host:example`."""

    def tokenize_part(part: str) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(extract_url_part(url, part)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{part}:"), token))

    return F.array_distinct(F.concat(*map(tokenize_part, _URL_PART_GROUPS)))


def match_site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Ties go to the first rule listed."""

    def matches_rule(rule: SiteRule) -> Column:
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    cases = [
        (matches_rule(rule), F.struct(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted_rules
    ]
    return first_match(cases).cast("struct<name: string, verdict: string>")


def mine_block_rules(
    labelled_df: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine block rules from `url` and `blocked` columns. Returns a materialized, possibly empty, table of rules.

    Each rule has its sorted `tokens`, `support`, `confidence` and an index `key`, which is its rarest token.
    A rule must still reach the minimum support after excluding the URLs covered by a broader or shorter rule, which
    prunes redundant and spurious rules. Rows with a null `url` or `blocked` are ignored. URLs are deduplicated, and
    count as blocked if any of their rows is.
    """
    deduped_df = (
        drop_null_rows(labelled_df, "url", "blocked")
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    examples_df = materialize(
        deduped_df.select(
            "url", "blocked", tokenize_url(F.col("url")).alias("own_tokens")
        )
    )
    total_urls = max(examples_df.count(), 1)
    min_count = max(math.ceil(config.min_support * total_urls), config.min_urls, 1)

    url_tokens_df = examples_df.select(
        "url", "blocked", F.explode("own_tokens").alias("token")
    )
    count_aggs = [
        F.count("*").alias("urls"),
        F.count_if("blocked").alias("blocked_urls"),
    ]
    token_counts_df = url_tokens_df.groupBy("token").agg(*count_aggs)
    frequent_df = broadcast_if_small(
        materialize(token_counts_df.filter(F.col("blocked_urls") >= min_count))
    )

    confident_token = F.when(
        F.col("blocked_urls") / F.col("urls") >= config.min_confidence, F.col("token")
    )
    token_aggs = [
        F.sort_array(F.collect_list("token")).alias("own_tokens"),
        F.collect_list(confident_token).alias("decisive"),
    ]
    pruned_df = materialize(
        lookup(url_tokens_df, frequent_df, ["token"], "inner")
        .groupBy("url", "blocked")
        .agg(*token_aggs)
        .drop("url")
    )
    # Once rare tokens are dropped, most URLs share a token set, so rules are matched once per distinct set.
    token_sets_df = materialize(pruned_df.groupBy("own_tokens").agg(*count_aggs))

    candidates_df = _mine_candidate_rules(
        pruned_df.filter("blocked"), min_count, config
    )
    rule_tokens_df = lookup(
        candidates_df.withColumn("token", F.explode("tokens")),
        frequent_df,
        ["token"],
        "inner",
    )
    index_df = materialize(
        rule_tokens_df.groupBy("tokens").agg(
            F.min(F.struct("urls", "token"))["token"].alias("key")
        )
    )
    blocked_count = F.sum("blocked_urls")
    metric_aggs = [
        (blocked_count / total_urls).alias("support"),
        (blocked_count / F.sum("urls")).alias("confidence"),
    ]
    metrics_df = (
        _join_matching_rules(token_sets_df, index_df)
        .groupBy("tokens", "key")
        .agg(*metric_aggs)
    )
    confident_df = materialize(
        metrics_df.filter(F.col("confidence") >= config.min_confidence)
    )

    support_rank = F.rank().over(
        Window.partitionBy("own_tokens").orderBy(F.desc("support"), F.size("tokens"))
    )
    top_rules_df = (
        _join_matching_rules(token_sets_df, confident_df)
        .withColumn("rank", support_rank)
        .filter(F.col("rank") == 1)
    )
    coverage_df = top_rules_df.groupBy(*confident_df.columns).agg(
        blocked_count.alias("explained")
    )
    return materialize(
        coverage_df.filter(F.col("explained") >= min_count).drop("explained")
    )


def classify_urls(
    pages_df: DataFrame, site_rules: Sequence[SiteRule], block_rules_df: DataFrame
) -> DataFrame:
    """Return each page as a `row` struct, with the `host` and `path` of its `url` and a `verdict`.

    `rule` is the name of the site rule that applied. If none did, the URL is blocked when it contains all `tokens` of
    a mined rule, and allowed otherwise. The matching rule with the highest `confidence` is reported. A URL that is
    null or lacks `://` has an empty host and path and is allowed. Duplicate rows get identical results.
    """
    url = F.col("url")
    urls_df = pages_df.select(record(pages_df.columns).alias("row"), url.cast("string"))
    parsed_df = with_expensive_columns(
        urls_df, {part: extract_url_part(url, part) for part in ("host", "path")}
    )
    with_site_rule_df = parsed_df.withColumn(
        "stated", match_site_rule(F.col("host"), F.col("path"), site_rules)
    )

    unmatched_df = with_site_rule_df.filter(F.col("stated").isNull()).select(
        "url", tokenize_url(url).alias("own_tokens")
    )
    best_rule = F.max(F.struct("confidence", "support", "tokens")).alias("mined")
    blocked_df = materialize(
        _join_matching_rules(unmatched_df, block_rules_df).groupBy("url").agg(best_rule)
    )
    verdict = F.coalesce(
        "stated.verdict", F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
    )
    classified_df = lookup(with_site_rule_df, blocked_df, ["url"]).withColumns(
        {"rule": F.col("stated.name"), "verdict": verdict}
    )
    return classified_df.select(
        "row", "host", "path", "rule", "verdict", "mined.tokens", "mined.confidence"
    )


def _mine_candidate_rules(
    blocked_urls_df: DataFrame, min_count: int, config: RuleMiningConfig
) -> DataFrame:
    """Return candidate rules as sorted `tokens`, including every possible rule shared by at least `min_count` URLs.

    Baskets overlap, so some infrequent itemsets are also returned. They are dropped when support is counted by URL.
    """
    baskets_df = _build_baskets(blocked_urls_df, config.longest_rule)
    if not (num_baskets := baskets_df.count()):
        return baskets_df
    # Subtract 0.5 so that floating-point error can't raise the minimum count that FP-growth derives from minSupport.
    model = FPGrowth(itemsCol="tokens", minSupport=(min_count - 0.5) / num_baskets).fit(
        baskets_df
    )
    itemsets_df = model.freqItemsets.filter(F.size("items") <= config.longest_rule)
    return itemsets_df.select(F.sort_array("items").alias("tokens"))


def _build_baskets(urls_df: DataFrame, max_rule_length: int) -> DataFrame:
    """Split each URL's `own_tokens` into small baskets, so that any `max_rule_length` tokens share at least one.

    A `decisive` token, which meets the confidence threshold alone, gets its own basket, since any rule extending it
    is narrower and would be pruned. The other tokens are chunked, and each combination of `max_rule_length` chunks
    forms a basket. A short URL has only one such combination.
    """
    combinable = F.col("combinable")
    extra_chunks = F.greatest(
        F.ceil(F.size(combinable) / _TOKENS_PER_CHUNK) - max_rule_length, F.lit(0)
    ).cast("int")
    combinations_df = urls_df.select(
        F.array_except("own_tokens", "decisive").alias("combinable")
    )
    chunks, start_index = [], F.lit(0)
    for i in range(max_rule_length):
        combinations_df = combinations_df.withColumn(
            f"run{i}", F.explode(F.sequence(start_index, extra_chunks + i))
        )
        chunks.append(
            F.slice(
                combinable, F.col(f"run{i}") * _TOKENS_PER_CHUNK + 1, _TOKENS_PER_CHUNK
            )
        )
        start_index = F.col(f"run{i}") + 1
    singletons_df = urls_df.select(F.explode("decisive").alias("token")).select(
        F.array("token")
    )
    return combinations_df.select(F.concat(*chunks).alias("tokens")).union(
        singletons_df
    )


def _join_matching_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join rows to the rules whose tokens are a subset of their `own_tokens`, using the rule `key` as the join key."""
    joined_df = lookup(
        df.withColumn("key", F.explode("own_tokens")),
        broadcast_if_small(rules_df),
        ["key"],
        "inner",
    )
    return joined_df.filter(F.size(F.array_except("tokens", "own_tokens")) == 0)
