"""Tests for Bloom filter cascade exactness, and for URL classification against known cases and reference SQL."""

import re

import pytest
from pyspark.sql import functions as F

from airshed.llm import queries
from airshed.llm.bloom_cascade import BloomCascade
from airshed.llm.url_filter import classify_urls
from tests.llm.support import add_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

RULES = [
    *queries.URL_RULES,
    ("Tie.net", None, "allow"),
    ("tie.net", "", "block"),
    (None, "/", "block"),
]

# Input URL, followed by the expected host, path, matched rule and verdict.
CASES = [
    (
        "https://A.Example.ORG/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?to=/es/", "example.org", "", None, "allow"),
    ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
    ("http://É.com/de", "É.com", "/de", None, "allow"),
    ("http://m.bad.com/en/", "m.bad.com", "/en/", None, "block"),
    ("http://me@bad.com.:80/fr/", "me@bad.com.:80", "/fr/", None, "block"),
    ("http://bad.com/fr/", "bad.com", "/fr/", "com/fr/", "allow"),
    ("http://notbad.com/", "notbad.com", "/", None, "allow"),
    ("http://tie.net", "tie.net", "", "tie.net", "block"),
    (
        "http://a.org/\n" + "b" * 100_000,
        "a.org",
        "/\n" + "b" * 100_000,
        "org/",
        "allow",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_filter_dfs(spark, rules=RULES, domains=("BAD.com", "bad.com", None, "")):
    rules = (dict(zip(("host", "path", "verdict"), rule)) for rule in rules)
    blocklist_df = create_df(
        spark, ({"domain": domain} for domain in domains), "domain string"
    )
    return (
        create_df(spark, rules, "host string, path string, verdict string"),
        blocklist_df,
    )


def create_pages_df(spark, cases=CASES):
    return create_df(spark, ({"url": case[0]} for case in cases), "url string")


def test_cascade_is_exact_on_its_universe_despite_high_false_positive_rate(spark):
    universe = spark.range(3000).select("id", F.col("id").cast("string").alias("key"))
    cascade = BloomCascade.build(
        universe.filter("id % 30 = 0").select("key"), universe, 0, min_hashes=2
    )
    assert len(cascade.levels) > 3
    assert universe.filter(cascade.levels[0].takes(F.col("key"))).count() > 300
    assert collect_sorted_rows(
        universe.filter(cascade.contains(F.col("key"))), "id"
    ) == list(zip(range(0, 3000, 30)))


@pytest.mark.parametrize("entries_per_cascade", [100, 5])
def test_longest_matching_rule_takes_precedence_over_domain_blocklist(
    spark, entries_per_cascade
):
    duplicated_df = add_conflicting_columns(
        create_pages_df(spark, CASES * 2), "host", "rule", "key"
    )
    classified_df = classify_urls(
        duplicated_df, *create_filter_dfs(spark), entries_per_cascade
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict", "key"),
        [(*c, "mine") for c in CASES * 2],
    )


def test_handles_empty_tables_and_rejects_invalid_verdict(spark):
    assert (
        classify_urls(create_pages_df(spark, []), *create_filter_dfs(spark)).collect()
        == []
    )
    assert set(
        collect_sorted_rows(
            classify_urls(create_pages_df(spark), *create_filter_dfs(spark, [], [])),
            "rule",
            "verdict",
        )
    ) == {(None, "allow")}
    with pytest.raises(Exception, match="allow or block, not deny"):
        classify_urls(
            create_pages_df(spark), *create_filter_dfs(spark, [("org", "/", "deny")])
        )


def test_sample_verdicts_match_sql_without_joins_shuffles_or_python_udfs(
    spark, sample_dir
):
    result = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(result, queries.URL_VERDICTS_SQL, sample_dir)
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(result))
