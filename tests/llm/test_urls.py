"""Tests for site rules and mined rules against a pure-Python reference. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from kithgraph.llm.queries import SITE_RULES, url_verdicts
from kithgraph.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    TokenRule,
    classify_urls,
    mine_rules,
)
from tests.llm.support import (
    create_partitioned_df,
    get_physical_plan,
    with_extra_columns,
)
from tests.support import read_rows, collect_sorted_rows

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"

URL_PARSING_CASES = [
    (None, "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    ("a.net/x", "", "", None, ALLOW),
    ("http://A.NET/X", "a.net", "/X", "net/", BLOCK),
    ("http://net/", "net", "/", "net/", BLOCK),
    ("http://a.net", "a.net", "", None, ALLOW),
    ("http://planet/x", "planet", "/x", None, ALLOW),
    ("http://a.net:80/x", "a.net:80", "/x", None, ALLOW),
    (
        "http://É.example.net/en/1?a://b.org/",
        "É.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
    (
        "://m.example.com/de/a\nb#/c",
        "m.example.com",
        "/de/a\nb",
        "example.com/de/",
        BLOCK,
    ),
    ("http://example.com?/de/", "example.com", "", None, ALLOW),
    (
        "http://x.org/fr/" + "a" * 100_000,
        "x.org",
        "/fr/" + "a" * 100_000,
        "org/fr/",
        ALLOW,
    ),
]


def generate_crawl(rng, size):
    """Generate URLs, labelled blocked for the casino host or a path with "free" and "pills"."""
    hosts = ["news", "shop", "casino", "wiki"]
    words = ["free", "pills", "maps", "cats", "tea"]
    pages = [(rng.choice(hosts), rng.sample(words, 2)) for _ in range(size)]
    return [
        (
            f"http://{host}.test/{'-'.join(path)}",
            host == "casino" or set(path) == {"free", "pills"},
        )
        for host, path in pages
    ]


def brute_force_rules(labelled, min_count, min_confidence):
    itemset_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in labelled:
        host, path = re.match("http://([^/]*)/(.*)", url).groups()
        tokens = [f"host:{w}" for w in host.split(".")] + [
            f"path:{w}" for w in path.split("-")
        ]
        for size in (1, 2, 3):
            itemset_counts.update(combinations(sorted(tokens), size))
            blocked_counts.update(
                combinations(sorted(tokens), size) if is_blocked else []
            )
    candidates = [
        s
        for s, n in blocked_counts.items()
        if n >= min_count and n / itemset_counts[s] >= min_confidence
    ]
    minimal_itemsets = [
        s for s in candidates if not any(set(other) < set(s) for other in candidates)
    ]
    total_blocked = sum(is_blocked for _, is_blocked in labelled)
    return {
        TokenRule(
            s, blocked_counts[s] / total_blocked, blocked_counts[s] / itemset_counts[s]
        )
        for s in minimal_itemsets
    }


def test_longest_matching_site_rule_takes_precedence(spark):
    pages_df = create_partitioned_df(
        spark,
        [(page_id, case[0]) for page_id, case in enumerate(URL_PARSING_CASES)],
        PAGES,
    )
    classified_df = classify_urls(pages_df, SITE_RULES, []).orderBy("page_id")
    assert (
        list(map(tuple, classified_df.drop("page_id", "mined_rule").collect()))
        == URL_PARSING_CASES
    )


def test_block_rule_overrides_allow_rule_of_equal_length(spark):
    rules = [SiteRule(ALLOW, "a.test"), SiteRule(BLOCK, "test", "/x/")]
    classified_df = classify_urls(
        create_partitioned_df(spark, [(1, "http://a.test/x/")], PAGES), rules, []
    )
    assert collect_sorted_rows(classified_df.select("rule", "verdict")) == [
        ("test/x/", BLOCK)
    ]


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(0)
    noisy_rows = [
        (url, blocked != (rng.random() < 0.05))
        for url, blocked in generate_crawl(rng, 600)
    ]
    with_nulls_df = create_partitioned_df(
        spark, [*noisy_rows, (None, True), ("http://news.test/", None)], LABELLED
    )
    mined_rules = mine_rules(
        with_extra_columns(with_nulls_df, "tokens"), min_urls=8, min_confidence=0.85
    )
    assert set(mined_rules) == brute_force_rules(noisy_rows, 8, 0.85)
    assert {("host:casino",), ("path:free", "path:pills")} <= {
        rule.tokens for rule in mined_rules
    }


@pytest.mark.parametrize("basket_tokens", [0, 10, 20])
def test_mines_all_rules_from_urls_with_many_tokens(spark, basket_tokens):
    rng = random.Random(2)
    words = [letter * 3 for letter in "abcdefghijklmn"]
    paths = [rng.sample(words, rng.randint(2, 13)) for _ in range(300)]
    labelled = [(f"http://a.test/{'-'.join(path)}", len(path) > 7) for path in paths]
    options = {"min_urls": 60, "min_confidence": 0.9, "basket_tokens": basket_tokens}
    mined_rules = mine_rules(
        create_partitioned_df(spark, labelled, LABELLED), **options
    )
    assert len(mined_rules) > 50 and set(mined_rules) == brute_force_rules(
        labelled, 60, 0.9
    )


def test_tokens_that_always_cooccur_get_separate_rules(spark):
    long_path = "-".join(a + b for a in "abcde" for b in "abcdefgh")
    pages = [("x", long_path, True), ("y", long_path, False), ("x", "other", False)] * 9
    labelled = [
        (f"http://{host}.test/{path}", blocked) for host, path, blocked in pages
    ]
    mined_rules = mine_rules(create_partitioned_df(spark, labelled, LABELLED))
    assert len(mined_rules) == 40 and set(mined_rules) == brute_force_rules(
        labelled, 5, 0.95
    )


def test_mined_rules_classify_unseen_urls_unless_overridden_by_site_rules(
    spark, capsys
):
    rng = random.Random(1)
    mined_rules = mine_rules(
        create_partitioned_df(spark, generate_crawl(rng, 400), LABELLED)
    )
    unseen_rows = [
        (f"{url}/new?page=2", blocked) for url, blocked in generate_crawl(rng, 100)
    ]
    pages_df = create_partitioned_df(
        spark, [*unseen_rows, ("http://casino.test/help/", False)], LABELLED
    )
    classified_df = classify_urls(
        pages_df, [SiteRule(ALLOW, "casino.test", "/help/")], mined_rules
    )
    assert all((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())
    plan = get_physical_plan(classified_df, capsys)
    assert "Exchange" not in plan and plan.count("EvalPython") == 1


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    long_path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    labelled = [(f"http://spam.test/{long_path}", True)] * 50 + [
        ("http://news.test/", False)
    ] * 100
    assert len(mine_rules(create_partitioned_df(spark, labelled, LABELLED))) == 65


@pytest.mark.parametrize(
    "labelled", [[], [("http://news.test/", False)], [("no url", True)] * 9]
)
def test_mines_no_rules_without_blocked_tokens(spark, labelled):
    assert mine_rules(create_partitioned_df(spark, labelled, LABELLED)) == []


def test_preserves_duplicate_rows_and_replaces_conflicting_columns(spark):
    pages_df = with_extra_columns(
        create_partitioned_df(spark, [(None, "http://a.net/")] * 2, PAGES),
        "HOST",
        "verdict",
        "x",
    )
    classified_df = classify_urls(pages_df, SITE_RULES, [])
    assert (
        collect_sorted_rows(classified_df.select("host", "verdict", "x"))
        == [("a.net", BLOCK, "x")] * 2
    )
    assert classify_urls(create_partitioned_df(spark, [], PAGES), [], []).count() == 0


def test_query_blocks_unwanted_sites_not_covered_by_site_rules(spark, large_dir):
    classified_rows = url_verdicts(spark, large_dir).collect()
    assert len(classified_rows) == len(read_rows(large_dir, "pages"))
    unmatched_rows = [row for row in classified_rows if row.rule is None]
    assert {row.verdict for row in unmatched_rows if "casino" in row.host} == {BLOCK}
    assert (
        sum(row.verdict == BLOCK for row in unmatched_rows) < len(unmatched_rows) / 10
    )
