"""Tests for the Bloom filter cascade and URL rule matching."""

import random

import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, get_physical_plan
from tickerloom.llm.bloom_cascade import build_cascade
from tickerloom.llm.url_filter import apply_url_rules

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"


def test_multi_level_cascade_is_exact_for_all_keys_in_universe(spark):
    universe_df = spark.range(20_000).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = build_cascade(
        universe_df.filter("id % 40 = 0"), universe_df, error_rate=0.25
    )
    assert len(cascade.levels) > 4
    assert universe_df.filter(
        cascade.contains(col("key")) != expr("id % 40 = 0")
    ).isEmpty()


def test_parses_urls_and_returns_expected_verdicts(spark):
    rules = [
        ("allow", "org", "/"),
        ("block", "Example.org", "/en/1"),
        ("block", "bad.test", None),
    ]
    rules += [
        ("allow", "a.b.test", "/"),
        ("block", "b.test", "/xy"),
        ("allow", "both", "/"),
        ("block", "both", "/"),
    ]
    long_host = "x." * 50_000 + "org"
    cases = [
        (
            "HTTP://WWW.Example.ORG/en/15?q=/#f",
            "www.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
        ("http://example.org?/en/1", "example.org", "", None, "block"),
        ("http://example.org:80/en/1", "example.org:80", "/en/1", None, "block"),
        ("x://É.bad.test#/://org/", "É.bad.test", "", "bad.test", "block"),
        ("http://a.b.test/xy", "a.b.test", "/xy", "a.b.test/", "allow"),
        ("http://both/\n", "both", "/\n", "both/", "block"),
        (f"http://{long_host}/", long_host, "/", "org/", "allow"),
        *[
            (url, "", "", None, "block")
            for url in (None, None, "", "example.org/en/1", "://")
        ],
    ]
    pages_df = with_conflicting_columns(
        create_documents_df(spark, [(None, case[0]) for case in cases], PAGES)
    )
    verdicts_df = apply_url_rules(
        pages_df, create_df(spark, RULES, *rules), default="block"
    )
    assert_rows_equal(verdicts_df, [(None, *case[1:]) for case in cases])
    assert not any(
        operator in get_physical_plan(verdicts_df)
        for operator in ("Join", "Python", "Arrow")
    )


def test_random_rules_match_brute_force(spark):
    rng = random.Random(0)

    def random_host_and_path(num_labels, path_length):
        return ".".join(rng.choices("abcd", k=num_labels)), "/" + "".join(
            rng.choices("xy/", k=path_length)
        )

    verdicts = {
        random_host_and_path(rng.randint(2, 4), rng.randint(0, 3)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(150)
    }
    urls = [
        random_host_and_path(rng.randint(1, 5), rng.randint(0, 5)) for _ in range(1500)
    ]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in verdicts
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
                verdicts.get(longest_match, "allow"),
            )
        )
    pages_df = create_documents_df(
        spark,
        [
            (page_id, f"https://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
        PAGES,
    )
    rules_df = create_df(
        spark, RULES, *[(verdict, *rule) for rule, verdict in verdicts.items()]
    )
    assert_rows_equal(apply_url_rules(pages_df, rules_df), expected)


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    pages_df = create_df(spark, PAGES, (1, "http://a.org/"))
    rules_df = create_df(spark, RULES, ("block", "org", "/"))
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    assert_rows_equal(
        apply_url_rules(pages_df, rules_df.limit(0)), [(1, "a.org", "/", None, "allow")]
    )
    for invalid_rule in [
        ("block", None, "/"),
        ("block", "org", "en"),
        ("maybe", "org", "/"),
    ]:
        with pytest.raises(ValueError, match="A rule needs"):
            apply_url_rules(pages_df, create_df(spark, RULES, invalid_rule))
