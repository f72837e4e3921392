from __future__ import annotations

import pytest

from shelfloom.llm.queries import SITE_RULES
from shelfloom.llm.url_filter import SiteRule, Vocabulary, classify_urls

# Synthetic URLs, each followed by its expected host, path, matched rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/1", "", "", None, "allow"),
    ("casino.test/x", "", "", None, "block"),
    (
        "HTTP://A.Example.ORG/es/X?q#f",
        "a.example.org",
        "/es/X",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
    ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
    ("http://casino.example.org/en/2", "casino.example.org", "/en/2", "org/", "allow"),
    ("http://example.org?next=/es/", "example.org", "", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("x://com/de/\n?u=http://example.org/", "com", "/de/\n", "com/de/", "block"),
    ("http://É.example.com/fr/xxx", "É.example.com", "/fr/xxx", "com/fr/", "allow"),
    ("http://a.test/%43asino7", "a.test", "/%43asino7", None, "block"),
    ("http://specialist.test/?essex-alphabets", "specialist.test", "/", None, "allow"),
    ("http://poker.test/poker/poker", "poker.test", "/poker/poker", None, "allow"),
    ("http://a.test/free-download", "a.test", "/free-download", None, "allow"),
    ("http://free-bets.test/", "free-bets.test", "/", None, "block"),
    ("http://free-bets.test/", "free-bets.test", "/", None, "block"),
    (f"http://a.test/?{'q=1&' * 100_000}keygen", "a.test", "/", None, "block"),
]


def create_pages_df(spark, urls):
    rows = [(url, 1, 2) for url in urls]
    return spark.createDataFrame(rows, "url string, host int, rule int").coalesce(2)


def test_parses_and_classifies_urls(spark):
    classified_df = classify_urls(
        create_pages_df(spark, [case[0] for case in CASES]), SITE_RULES
    )
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == CASES
    )


def test_custom_vocabulary_sums_weights_of_distinct_terms(spark):
    vocabulary = Vocabulary(["Bad"], {"ab": 0.6, "ab-cd": 0.3, "cd": 0.1})
    classified_df = classify_urls(
        create_pages_df(spark, ["ab-cd", "ab/cd/ab", "bad/abcd"]), vocabulary=vocabulary
    )
    counts_df = classified_df.select(
        "verdict", "strict_hits", "soft_hits", "soft_weight", "terms"
    )
    assert counts_df.collect() == [
        ("block", 0, 3, 1.0, ["ab", "ab-cd", "cd"]),
        ("allow", 0, 2, 0.7, ["ab", "cd"]),
        ("block", 1, 0, 0.0, ["bad"]),
    ]


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [SiteRule("block", "test", "/ab"), SiteRule("allow", "a.test", "/")]
    rules += [SiteRule("allow", "b.test"), SiteRule("block", "b.test")]
    classified_df = classify_urls(
        create_pages_df(spark, ["x://a.test/ab", "x://b.test"]),
        rules,
        Vocabulary((), {}),
    )
    assert [row.verdict for row in classified_df.collect()] == ["allow", "block"]


def test_vocabulary_rejects_soft_weight_at_block_threshold():
    with pytest.raises(ValueError):
        Vocabulary(soft={"word": 1.0})


def test_empty_table(spark):
    assert classify_urls(create_pages_df(spark, [])).collect() == []
