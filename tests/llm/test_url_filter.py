import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, multiset
from tests.made_up import make_df
from tickgrove.llm.bloom_cascade import build_cascade
from tickgrove.llm.url_filter import classify_urls

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_cascade_is_exact_over_universe_despite_first_level_false_positives(spark):
    universe_df = spark.range(100_000).select(
        F.col("id").cast("string").alias("key"), (F.col("id") % 20 == 0).alias("listed")
    )
    cascade = build_cascade(universe_df.filter("listed"), universe_df)
    error_counts = [
        F.count_if(predicate(F.col("key")) != F.col("listed"))
        for predicate in (cascade.contains, cascade.levels[0].might_contain)
    ]
    cascade_errors, first_level_errors = universe_df.agg(*error_counts).first()
    assert cascade_errors == 0 < first_level_errors and len(cascade.levels) > 2
    assert sum(64 * len(level.words) for level in cascade.levels) < 16 * 5000


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Site.ORG", None, "block"),
        ("a.site.org", "", None),
        ("site.org", "/x", "allow"),
        (None, "/", "block"),
    ]
    rules += [("org", "both/", "allow"), ("org", "/both/", "block")]
    long_path = "/x" + "y" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("site.org/x", "", "", None, "allow"),
        ("HTTP://WWW.SITE.ORG?q=/x", "www.site.org", "", "site.org", "block"),
        ("http://site.org/X#://b", "site.org", "/X", "site.org", "block"),
        ("http://É.notsite.org/", "É.notsite.org", "/", None, "allow"),
        ("http://a.site.org/x", "a.site.org", "/x", "a.site.org", "allow"),
        ("http://b.org/both/1\n2", "b.org", "/both/1\n2", "org/both/", "block"),
        (f"://site.org{long_path}", "site.org", long_path, "site.org/x", "allow"),
    ] * 2
    classified_df = classify_urls(
        documents(spark, [(None, url) for url, *_ in cases], PAGES),
        documents(spark, rules, RULES),
    )
    assert multiset(classified_df) == multiset(
        (None, *expected) for _, *expected in cases
    )


@pytest.mark.parametrize("rules_per_pass", [1000, 150])
def test_large_rule_set_matches_brute_force_without_join(spark, rules_per_pass):
    rng = random.Random(0)

    def make_host_and_path(n_labels, n_path_chars):
        return ".".join(rng.choices("abcdef", k=n_labels)), "/" + "".join(
            rng.choices("xyz", k=n_path_chars)
        )

    rules = {
        make_host_and_path(rng.randint(2, 3), rng.randint(0, 3)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(250)
    }
    urls = [
        make_host_and_path(rng.randint(1, 4), rng.randint(0, 5)) for _ in range(3000)
    ]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )
    pages_df = make_df(
        spark,
        PAGES,
        [
            (page_id, f"https://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
    )
    classified_df = classify_urls(
        pages_df,
        make_df(spark, RULES, [(*rule, verdict) for rule, verdict in rules.items()]),
        "block",
        rules_per_pass,
    )
    assert multiset(classified_df) == multiset(expected)
    assert "Join" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_empty_rule_set_returns_default_verdict(spark):
    classified_df = classify_urls(
        make_df(spark, PAGES, [(1, "a://b/c")]), make_df(spark, RULES, [])
    )
    assert classified_df.collect() == [(1, "b", "/c", None, "allow")]
