"""URL allowlists and blocklists, applied with Bloom filter cascades to avoid joining the corpus."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrove.llm.bloom_cascade import build_cascade, build_bloom_filter
from tickgrove.session import materialize

ALLOW, BLOCK = "allow", "block"

# Limits the filters serialized with each task to about 8 MB, even for a universe of 10^12 keys.
RULES_PER_PASS = 1_000_000

_HOST_BLOOM_FPP = 0.02
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RANKED_RULE_TYPE = (
    "struct<fit: struct<length: int, host_length: int, rule: string>, blocks: boolean>"
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id, url``).

    ``rules`` has ``host, path, verdict``. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest match wins, with ties broken by the longer host. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    A URL's lookup keys combine the suffixes of its host with the prefixes of its path. One cascade, built over the
    keys of the whole corpus, determines exactly which keys are rules; a second, built over the rules, determines which
    rules block. More than ``rules_per_pass`` rules are applied in multiple passes, with the same result.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A rule without a host is
    ignored, a null path matches every path, any verdict other than ``block`` allows, and a rule with conflicting
    verdicts blocks. Long URLs are not truncated, and empty ``pages`` input returns no rows.
    """
    urls = pages.select(
        "page_id",
        _lower_ascii(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
        F.lit(None).cast(_RANKED_RULE_TYPE).alias("best"),
    )
    unique_rules = materialize(_deduplicate_rules(rules))
    num_passes = math.ceil(unique_rules.count() / rules_per_pass)
    for pass_index in range(num_passes):
        rule_batch = unique_rules.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        )
        urls = _apply_rules(materialize(urls) if pass_index else urls, rule_batch)
    verdict = (
        F.when(F.col("best").isNull(), default)
        .when(F.col("best.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    return urls.select(
        "page_id",
        "host",
        "path",
        F.col("best.fit.rule").alias("rule"),
        verdict.alias("verdict"),
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
    return (
        rules.filter(F.length("host") > 0)
        .groupBy(
            F.concat(host, path).alias("key"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.bool_or(F.col("verdict").eqNullSafe(BLOCK)).alias("blocks"))
    )


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Update ``best`` wherever one of ``rules`` is a more specific match."""
    keys = _candidate_keys(rules)
    rule_cascade = build_cascade(rules, urls.select(F.explode(keys).alias("key")))
    block_cascade = build_cascade(rules.filter("blocks"), rules)

    def to_ranked_rule(key: Column) -> Column:
        host_length = F.length(F.substring_index(key, "/", 1))
        sort_key = F.struct(
            F.length(key).alias("length"),
            host_length.alias("host_length"),
            key.alias("rule"),
        )
        return F.struct(
            sort_key.alias("fit"), block_cascade.contains(key).alias("blocks")
        )

    matches = F.transform(F.filter(keys, rule_cascade.contains), to_ranked_rule)
    return urls.withColumn("best", F.greatest("best", F.array_max(matches)))


def _candidate_keys(rules: DataFrame) -> Column:
    """Return a URL's lookup keys, limited to the host label counts and path lengths that occur in ``rules``.

    Host suffixes are prefiltered with a Bloom filter of the rule hosts, so most URLs produce no keys.
    """
    label_counts, path_lengths, num_rules = rules.agg(
        F.collect_set("labels"), F.collect_set("path_length"), F.count("*")
    ).first()
    host_filter = build_bloom_filter(
        rules.select(F.substring_index("key", "/", 1).alias("key")),
        num_rules,
        _HOST_BLOOM_FPP,
    )
    path_lengths = F.filter(
        F.lit(sorted(path_lengths)).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )

    def build_keys(suffix: Column) -> Column:
        return F.transform(
            path_lengths, lambda length: F.concat(suffix, F.left("path", length))
        )

    suffixes = F.array(
        *(F.substring_index("host", ".", -count) for count in sorted(label_counts))
    ).cast("array<string>")
    return F.flatten(
        F.transform(
            F.filter(F.array_distinct(suffixes), host_filter.might_contain), build_keys
        )
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
