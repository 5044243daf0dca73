"""Classify URLs against allow/block rules and a blocklist, using only DataFrame functions.

Rules and blocklisted URLs share one table of entries, which can be any size. Each page URL is
exploded into the few candidate keys that could match an entry. A Bloom filter of the entries drops
nearly all keys during the scan, and an exact hash join removes the remaining false positives.

A single rule, such as the one for `com`, can match most pages. To avoid that skew, rules and
blocklisted URLs are joined separately, and the rules are broadcast if their measured size allows.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    left,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    translate,
    trim,
    try_url_decode,
    when,
)

from lateclock.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from lateclock.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|$)"
MAX_BROADCAST_BYTES = 32 << 20

# Hash table overhead per entry, excluding the key.
_ENTRY_BYTES = 128
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?`, `#` or the end, lowercasing A-Z."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, which follows the host up to `?`, `#` or the end."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, `www.`, fragment and tracking parameters. The path
    is percent-decoded, its empty, `.` and `..` segments are resolved, and parameters are sorted.
    """
    host = regexp_replace(url_host(trim(url)), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = url_path(trim(url))
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    segments = F.filter(split(decoded, "/"), lambda segment: ~segment.isin("", "."))
    resolved = aggregate(
        segments,
        array().cast("array<string>"),
        lambda acc, segment: when(
            segment != "..", concat(acc, array(segment))
        ).otherwise(F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))),
    )
    segments = when(decoded.contains(".."), resolved).otherwise(segments)
    parameters = split(_extract_url_part(trim(url), 3), "&")
    parameters = sort_array(
        F.filter(parameters, lambda p: (p != "") & ~p.rlike(TRACKING_PARAM_PATTERN))
    )
    base_url = concat(host, lit("/"), array_join(segments, "/"))
    query = nullif(array_join(parameters, "&"), lit(""))
    return when(_extract_url_part(url, 1) != "", concat_ws("?", base_url, query))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_blocks: int = MAX_BLOCKS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `listed` for every page.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path, which is
    empty or starts with `/`, is a prefix of the page's path. The longest rule takes precedence,
    with ties broken by the longer host and then by `block`. If no rule matches, a page is blocked
    when it is `listed`, meaning its canonical URL equals that of a `url` in the blocklist.

    A null URL, or one without `://`, has an empty host and path and is allowed. Duplicate pages are
    preserved. Rules without a host or verdict, and blocklisted URLs without a host, are ignored.
    The Bloom filter has at most `max_blocks` blocks of 64 bytes. If the rules exceed
    `max_broadcast_bytes`, a shuffle join is used, in which adaptive execution splits hot keys.
    """
    entries = materialize(_build_filter_entries(rules, blocklist), "url-entries")
    bloom = BlockedBloomFilter.of(entries, "key", max_blocks)
    rule_entries = entries.filter("is_rule")
    blocklist_entries = entries.filter("NOT is_rule")
    # One row per combination of host label count and path length among the rules.
    n_bytes = F.sum(octet_length("key") + _ENTRY_BYTES).alias("n_bytes")
    rule_stats = sorted(
        rule_entries.groupBy("host_labels", "path_length").agg(n_bytes).collect()
    )
    can_broadcast = sum(row.n_bytes for row in rule_stats) <= max_broadcast_bytes
    url = col("url").cast("string")
    parsed = pages.select(
        "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    rule_keys = [
        concat(
            lit("*"), substring_index("host", ".", -n_labels), left("path", lit(length))
        )
        for n_labels, length, _ in rule_stats
    ]
    rule_key = explode(array_distinct(array(rule_keys).cast("array<string>")))

    def find_matches(key: Column, lookup_df: DataFrame) -> DataFrame:
        probes = parsed.select("page_id", "url", key.alias("key"))
        return bloom.possible_hits(probes, "key").join(lookup_df, "key")

    precedence = struct(F.length("key"), -col("path_length"), "verdict", "key")
    hits = (
        find_matches(
            rule_key,
            rule_entries.hint("broadcast" if can_broadcast else "shuffle_hash"),
        )
        .union(
            find_matches(_blocklist_key(url), blocklist_entries.hint("shuffle_hash"))
        )
        .groupBy(col("page_id").alias("hit_id"), col("url").alias("hit_url"))
        .agg(
            F.max(when(col("is_rule"), precedence)).alias("best"),
            bool_or(~col("is_rule")).alias("listed"),
        )
    )
    join_condition = col("page_id").eqNullSafe(col("hit_id")) & (url == col("hit_url"))
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return parsed.join(hits, join_condition, "left").select(
        "page_id",
        "host",
        "path",
        substr("best.key", lit(2)).alias("rule"),
        coalesce("best.verdict", blocklist_verdict).alias("verdict"),
        coalesce("listed", lit(False)).alias("listed"),
    )


def _build_filter_entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the distinct rules (key prefix `*`) and blocklisted URLs (key prefix `=`)."""
    path = coalesce("path", lit(""))
    rule_entries = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        concat(lit("*"), _ascii_lower(col("host")), path).alias("key"),
        lit(True).alias("is_rule"),
        "verdict",
        size(split("host", r"\.")).alias("host_labels"),
        F.length(path).alias("path_length"),
    )
    blocklist_entries = blocklist.filter(url_host(col("url")) != "").select(
        _blocklist_key(col("url")).alias("key"), lit(False).alias("is_rule")
    )
    return rule_entries.unionByName(
        blocklist_entries, allowMissingColumns=True
    ).distinct()


def _blocklist_key(url: Column) -> Column:
    """Build the key as a generator, so the optimizer can't inline the long expression in filters."""
    return explode(array(concat(lit("="), canonical_url(url))))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
