"""Tests for the URL filter against pure-Python parsing and brute-force rule mining. The URLs are synthetic."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from rollbook.llm.queries import url_verdicts
from rollbook.llm.url_filter import (
    ALLOW,
    RuleMiningConfig,
    SiteRule,
    classify_urls,
    mine_block_rules,
)
from tests.builders import collect_sorted
from tests.llm.corpora import (
    make_label_table,
    lower,
    write_tables,
    read_stored_rows,
    add_conflicting_columns,
)

EXPLICIT_URL_RULES = dict.fromkeys(["org/", "com/fr/"], "allow")
EXPLICIT_URL_RULES |= dict.fromkeys(
    ["example.org/es/", "example.org/en/1", "com/de/"], "block"
)
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http:///de/",
        "http://org",
        "http://org/",
        "http://notorg/",
        "http://.org/",
    ),
    *(
        "HTTP://WWW.Example.ORG/es/1",
        "http://example.org/ES/",
        "http://myexample.org/es/",
        "http://example.org/en/12",
    ),
    *(
        "http://example.org?x=/es/",
        "http://a.com#/de/",
        "http://a.com:80/de/",
        "http://É.com/de/",
        "http://a.com/de",
    ),
    *(
        "a/b?c=ftp://x.com/de/y://z",
        "http://a.org\n/",
        "http://a.com/de/\nb?c",
        "http://a.net/" + "long/" * 20_000,
    ),
]


def stated(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower(host), slash + path
    parsed_rules = {rule: rule.split("/", 1) for rule in EXPLICIT_URL_RULES}
    matching_rules = [
        rule
        for rule, (domain, prefix) in parsed_rules.items()
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}")
    ]
    return host, path, max(matching_rules, key=len, default=None)


def tokens(url: str) -> set[str]:
    host, path, _ = stated(url)
    return {
        f"{part}:{token}"
        for part, text in (("host", host), ("path", path))
        for token in re.findall(r"\w+", text)
    }


def make_shop_urls(rng: Random, count: int) -> dict[str, bool]:
    """Generate labelled URLs, blocking nearly all from one host and any with a pair of individually benign tokens."""
    labels = {}
    for _ in range(count):
        host = rng.choice(["free", "news", "shop", "wiki", "spam"])
        segments = rng.sample(
            ["prizes", "help", "about", "maps", "jobs", "art", "food", "tech"], 3
        )
        is_blocked = (
            rng.random() < 0.97
            if host == "spam"
            else host == "free" and "prizes" in segments
        )
        labels[f"https://{host}.test/{'/'.join(segments)}"] = is_blocked
    return labels


@pytest.mark.parametrize(
    "urls", [None, [], EDGE_CASE_URLS * 2], ids=["sample", "empty", "odd"]
)
def test_url_parsing_and_explicit_rules_match_reference(
    spark, large_dir, tmp_path, urls
):
    data_dir = large_dir
    if urls is not None:
        page_ids = pa.array([i % 5 or None for i in range(len(urls))], pa.int64())
        pages = pa.table({"page_id": page_ids, "url": pa.array(urls, pa.string())})
        data_dir = write_tables(
            tmp_path,
            pages=pages,
            labels=make_label_table([(None, 0, 1), (1, None, None), (12, 0, 0)]),
        )
    verdicts = url_verdicts(spark, data_dir).collect()
    expected = [
        (page_id, *stated(url))
        for page_id, url in read_stored_rows(data_dir, "pages", "page_id", "url")
    ]
    assert Counter(tuple(row)[:4] for row in verdicts) == Counter(expected)
    assert all(
        row.verdict
        == EXPLICIT_URL_RULES.get(row.rule, "block" if row.mined_rule else "allow")
        for row in verdicts
    )
    if urls is None:
        assert all(
            (row.verdict == "block") == ("-" in row.host)
            for row in verdicts
            if not row.rule
        )


def test_mined_rules_match_brute_force(spark):
    labels = make_shop_urls(Random(1), 900)
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in labels.items():
        itemsets = [
            itemset
            for size in range(1, 6)
            for itemset in combinations(sorted(tokens(url)), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if is_blocked else [])
    confident_rules = [
        rule
        for rule, count in blocked_counts.items()
        if count >= 5 and count / total_counts[rule] >= 0.9
    ]
    best_match_counts = Counter()
    for url in filter(labels.get, labels):
        scores = {
            rule: (blocked_counts[rule], -len(rule))
            for rule in confident_rules
            if tokens(url).issuperset(rule)
        }
        best_match_counts.update(
            rule for rule, score in scores.items() if score == max(scores.values())
        )
    expected_rules = sorted(
        rule for rule, count in best_match_counts.items() if count >= 5
    )

    rows = [
        *labels.items(),
        *labels.items(),
        (None, True),
        ("https://news.test/", None),
    ]
    rules_df = mine_block_rules(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )
    assert expected_rules == [("host:free", "path:prizes"), ("host:spam",)]
    assert collect_sorted(rules_df, "tokens support confidence") == [
        (
            list(rule),
            blocked_counts[rule] / len(labels),
            blocked_counts[rule] / total_counts[rule],
        )
        for rule in expected_rules
    ]

    unseen_urls = [
        "http://FREE.other/x/prizes-1",
        "http://free.test/art",
        "http://prizes.test/free",
        "http://spam.edu/",
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(enumerate(unseen_urls), "page_id int, url string")
    )
    verdicts_df = classify_urls(pages_df, [SiteRule(ALLOW, "edu")], rules_df)
    assert [
        verdict for _, verdict in collect_sorted(verdicts_df, "row.page_id verdict")
    ] == ["block", "allow", "allow", "allow"]
    assert (
        classify_urls(pages_df, [], rules_df)
        .filter("verdict = 'block'")
        .select("row.*")
        .count()
        == 2
    )


def test_many_shared_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    rows = [(f"http://a.test/{path}?{i}", True) for i in range(20)]
    rows += [(f"http://a.test/{i}", False) for i in range(20)]
    rules_df = mine_block_rules(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )
    assert [
        len(rule_tokens) for rule_tokens, in collect_sorted(rules_df, "tokens")
    ] == [1] * 64


@pytest.mark.parametrize("telling", [("aa", "zz"), ("aa", "mm", "zz")])
def test_finds_rule_among_lowest_confidence_tokens_of_long_urls(spark, telling):
    """A URL is blocked only if it has every token in `telling`. Each alone has lower confidence than the filler tokens."""
    filler = "/".join(first + second for first in "cdst" for second in "abcde")
    rows = [
        (f"http://a.test/{filler}/{'/'.join(telling)}?{i}", True) for i in range(10)
    ]
    for partial_path in map("/".join, combinations(telling, len(telling) - 1)):
        rows += [
            (f"http://a.test/{filler if i < 10 else ''}/{partial_path}?{i}", False)
            for i in range(50)
        ]
    labelled_df = spark.createDataFrame(rows, "url string, blocked boolean")
    rules_df = mine_block_rules(
        labelled_df, RuleMiningConfig(longest_rule=len(telling))
    )
    assert collect_sorted(rules_df, "tokens support confidence") == [
        ([f"path:{token}" for token in telling], 10 / len(rows), 1)
    ]
