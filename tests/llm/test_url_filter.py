"""Test URL rules and blocklists on synthetic URLs against a pure-Python reference."""

import itertools
import re

import pytest
from pyspark.sql.functions import col, concat, count_if, lit, nullif

from lateclock.llm.bloom import BlockedBloomFilter
from lateclock.llm.url_filter import canonical_url, classify_urls
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, final_plan, physical_plan

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("a.net", "/e", "allow"),
    ("org", "", "block"),
    ("org", "", "allow"),
]
HOSTS = "com xcom a.com EXAMPLE.com notexample.com m.www.example.com a.com:80 a.net É.org".split()
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/es/1?u=http://org/",
    "?/en/",
    "#/en/",
    "/en/a\nb#c",
]
URLS = [f"http://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
URLS += [None, "", "example.com/en/", "://", "http:///en/", "x://org/" + "y" * 200_000]


def make_pages_df(spark, urls):
    return spark.createDataFrame(enumerate(urls), "page_id long, url string")


def reference_verdict(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict, False


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_longest_matching_rule_takes_precedence(spark, max_bytes):
    rules = spark.createDataFrame(
        [*RULES, (None, "/", "block"), ("com", "/", None)], RULE_SCHEMA
    )
    pages = with_conflicting_columns(make_pages_df(spark, URLS))
    blocklist = make_pages_df(spark, [None, "no host"])
    classified_df = classify_urls(
        pages.union(pages), rules, blocklist, max_broadcast_bytes=max_bytes
    )
    assert_rows_equal(
        classified_df, [(i, *reference_verdict(url)) for i, url in enumerate(URLS)] * 2
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", final_plan(classified_df)
    )


@pytest.mark.parametrize("max_bytes, shuffled_joins", [(0, 2), (1 << 20, 1)])
def test_rules_use_shuffle_join_only_above_broadcast_threshold(
    spark, max_bytes, shuffled_joins
):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    pages = make_pages_df(spark, URLS)
    plan = physical_plan(
        classify_urls(pages, rules, pages, max_broadcast_bytes=max_bytes)
    )
    assert plan.count("ShuffledHashJoin [key") == shuffled_joins


def test_empty_tables_block_nothing(spark):
    empty_rules = spark.createDataFrame([], RULE_SCHEMA)
    empty_pages = make_pages_df(spark, [])
    assert classify_urls(empty_pages, empty_rules, empty_pages).isEmpty()
    classified_df = classify_urls(
        make_pages_df(spark, ["http://a.org/b"]), empty_rules, empty_pages
    )
    assert_rows_equal(classified_df, [(0, "a.org", "/b", None, "allow", False)])


def test_equivalent_urls_have_same_canonical_url(spark):
    equivalent_urls = [
        "http://example.org/a/b+c?x=1&y=2",
        " HTTPS://user@WWW.Example.org.:443//a/./z/../b+%63/?y=2&utm_source=feed&x=1#top ",
    ]
    other_urls = ["http://example.org/A/%zz", "http://example.org:8080/..", None]
    actual = make_pages_df(spark, equivalent_urls + other_urls).select(
        canonical_url(col("url"))
    )
    expected = ["example.org/a/b+c?x=1&y=2"] * 2 + [
        "example.org/A/%zz",
        "example.org:8080/",
        None,
    ]
    assert_rows_equal(actual, [(url,) for url in expected])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(120_000).select(col("id").cast("string").alias("key"), "id")
    hits = BlockedBloomFilter.of(keys.where("id < 20000"), "key").possible_hits(
        keys, "key"
    )
    true_positives, false_positives = hits.agg(
        *map(count_if, [keys.id < 20_000, keys.id >= 20_000])
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 300


@pytest.mark.parametrize("max_blocks", [1, 1 << 20])
def test_blocks_only_blocklisted_pages_even_with_saturated_bloom_filter(
    spark, max_blocks
):
    url = concat(lit("https://site.example/"), col("id")).alias("url")
    pages = spark.range(6000).select(nullif("id", lit(0)).alias("page_id"), url)
    blocklist = spark.range(0, 6000, 3).select(
        concat(url, lit("/?utm_id=1")).alias("url")
    )
    rules = spark.createDataFrame([("site.example", "/9", "allow")], RULE_SCHEMA)
    actual = classify_urls(pages, rules, blocklist, max_blocks)[
        "page_id", "verdict", "listed"
    ]
    blocked_ids = {i for i in range(0, 6000, 3) if not str(i).startswith("9")}
    expected = [
        (i or None, "block" if i in blocked_ids else "allow", i % 3 == 0)
        for i in range(6000)
    ]
    assert_rows_equal(actual, expected)
