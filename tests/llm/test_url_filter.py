"""Tests for the Bloom filter cascade and URL filtering. All hosts are fictional."""

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import with_conflicting_columns
from tests.rows import count_rows, index_by_key, frame
from wingledger.llm import url_filter
from wingledger.llm.bloom_cascade import Cascade
from wingledger.llm.queries import URL_RULES

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    "https://WWW.Example.org/es/1?x=/fr/": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/123#top": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "a://com/de/://b": ("com", "/de/://b", "com/de/", "block"),
    "http://m.spam.com/fr/1": ("m.spam.com", "/fr/1", "com/fr/", "allow"),
    "http://m.spam.com/en/1": ("m.spam.com", "/en/1", None, "block"),
    "http://me@spam.com.:80/fr/": ("me@spam.com.:80", "/fr/", None, "block"),
    "http://nospam.com/\n": ("nospam.com", "/\n", None, "allow"),
    "http://tie.test/": ("tie.test", "/", "tie.test", "block"),
    "http://É.org/🛫": ("É.org", "/🛫", "org/", "allow"),
    f"http://{'a.' * 50_000}spam.com/{'b' * 100_000}": (
        f"{'a.' * 50_000}spam.com",
        f"/{'b' * 100_000}",
        None,
        "block",
    ),
    "spam.com/de/": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def evaluate_test_urls(spark, urls, rules=(), blocked_domains=()):
    pages_df = with_conflicting_columns(
        frame(spark, "page_id long, url string", list(urls))
    )
    rules = frame(spark, "verdict string, host string, path string", list(rules))
    return url_filter.apply_url_rules(
        pages_df,
        rules,
        frame(spark, "domain string", [(domain,) for domain in blocked_domains]),
    )


def test_cascade_is_exact_over_universe_despite_first_level_false_positives(spark):
    universe_df = spark.range(60_000).toDF("key")
    blocklist_df = spark.range(0, 90_000, 11).toDF("key")
    cascade = Cascade.build(blocklist_df.union(blocklist_df), universe_df)
    key = F.col("key")
    assert len(cascade.levels) >= 3
    assert not universe_df.filter(
        cascade.levels[0].may_contain(key) & (key % 11 != 0)
    ).isEmpty()
    assert universe_df.filter(cascade.contains(key) != (key % 11 == 0)).isEmpty()
    with pytest.raises(ValueError, match="max_bits"):
        Cascade.build(blocklist_df, universe_df, max_bits=1_000)


def test_applies_longest_matching_rule_or_blocklist_fallback_without_join(
    spark, capsys
):
    edge_case_rules = [
        ("allow", "tie.test", ""),
        ("block", "TIE.test", None),
        ("block", None, "/"),
        ("maybe", "com", "/"),
    ]
    verdicts_df = evaluate_test_urls(
        spark,
        enumerate(CASES),
        [*URL_RULES * 2, *edge_case_rules],
        ["spam.com", "Spam.com", "", None],
    )
    assert index_by_key(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == dict(enumerate(CASES.values()))
    verdicts_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_preserves_all_rows_and_handles_empty_inputs(spark):
    urls = [(1, "http://a.com/"), (1, "http://a.com/"), (None, None)]
    assert count_rows(evaluate_test_urls(spark, urls), "page_id", "verdict") == {
        (1, "allow"): 2,
        (None, "allow"): 1,
    }
    assert evaluate_test_urls(spark, [], URL_RULES, ["spam.com"]).collect() == []
