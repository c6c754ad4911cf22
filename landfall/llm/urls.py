"""Classify URLs against a few site rules and a blocklist of any size, using only Spark built-ins.

A blocked Bloom filter (Putze, Sanders and Singler, 2007) is built from the blocklist and broadcast
to every executor. Only possible matches are shuffled for an exact join with the blocklist.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import null_if_empty
from landfall.llm.frames import (
    ascii_lower,
    hash_bucket,
    required_group_count,
    materialize,
    materialize_with_metric,
)

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first `://`.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Stripped when normalizing a host: credentials, `www.`, a trailing dot and a default port.
_HOST_STRIP_PATTERN = r"\A(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z"
# Tracking parameters, which only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"\A(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|\z)"

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each.
_BLOOM_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_BLOOM_WORD_COLUMNS)


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, or an empty string if there is none.

    The host is everything between the first `://` and the next `/`, `?` or `#`.
    """
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path (after the host, up to `?` or `#`), or an empty string if there is none."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Normalizes the host, removes the scheme, repeated and trailing slashes, tracking parameters and
    the fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, "")
    path = F.regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = null_if_empty(F.array_join(F.sort_array(parameters), "&"))
    return F.concat(null_if_empty(host), F.concat_ws("?", path, query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    bits_per_url: int = 16,
    max_filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Classify each (page_id, url) row as allowed or blocked.

    Returns the columns page_id, host, path, rule, verdict, canonical_url and listed.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a
    page is blocked when its canonical URL equals that of a `url` in `blocklist`. The Bloom filter
    is capped at `max_filter_bytes`; a larger blocklist sends more rows to the exact join but does
    not affect correctness.

    A URL that is null or lacks `://` has an empty host and path and is allowed; such blocklist
    entries are ignored. URL length is unlimited. Null and duplicate ids pass through, and all other
    columns are ignored. An empty blocklist blocks nothing, and empty `pages` produces empty output.
    """
    url = F.col("url")
    blocked_urls, url_count = materialize_with_metric(
        blocklist.select(canonical_url(url).alias("canonical_url")).dropna().distinct(),
        F.count("*"),
    )
    n_blocks = required_group_count(
        min(url_count * bits_per_url, max_filter_bytes * 8), _BLOCK_BITS
    )
    parsed = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    probed = _probe_bloom_filter(
        parsed, materialize(_build_bloom_filter(blocked_urls, n_blocks)), n_blocks
    )
    unmatched = probed.filter("NOT possible").withColumn("listed", F.lit(False))
    matched_rule = _match_site_rule(rules)
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return unmatched.unionByName(
        _confirm_blocklist_matches(probed.filter("possible"), blocked_urls)
    ).select(
        "page_id",
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        F.coalesce(matched_rule["verdict"], blocklist_verdict).alias("verdict"),
        "canonical_url",
        "listed",
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group_index), F.lit(""))


def _add_bloom_hashes(urls: DataFrame, n_blocks: int) -> DataFrame:
    """Add each URL's `block` index and `bits`, an independent hash supplying six bits per word."""
    return urls.withColumns(
        {
            "block": hash_bucket(n_blocks, "canonical_url"),
            "bits": F.xxhash64(F.lit(1), "canonical_url"),
        }
    )


def _bit_masks() -> dict[str, Column]:
    return {
        word: F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * index}) & 63))")
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    }


def _build_bloom_filter(blocked_urls: DataFrame, n_blocks: int) -> DataFrame:
    """Build the Bloom filter as one row of 64-bit words per non-empty block."""
    words = [F.bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
    return _add_bloom_hashes(blocked_urls, n_blocks).groupBy("block").agg(*words)


def _probe_bloom_filter(
    urls: DataFrame, bloom_filter: DataFrame, n_blocks: int
) -> DataFrame:
    """Add `possible`, which is true for every blocklisted URL and a few false positives."""
    bit_checks = [
        F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()
    ]
    is_candidate = F.coalesce(reduce(operator.and_, bit_checks), F.lit(False))
    with_block = _add_bloom_hashes(urls, n_blocks).join(
        F.broadcast(bloom_filter), "block", "left"
    )
    return with_block.select(*urls.columns, is_candidate.alias("possible"))


def _confirm_blocklist_matches(
    candidates: DataFrame, blocked_urls: DataFrame
) -> DataFrame:
    """Add `listed` with an exact join, salted to avoid skew. URLs are looked up once per salt."""
    n_salts = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = candidates.withColumn("salt", hash_bucket(n_salts, "page_id"))
    join_keys = salted.select("canonical_url", "salt").distinct().hint("shuffle_hash")
    confirmed = join_keys.join(blocked_urls, "canonical_url").withColumn(
        "listed", F.lit(True)
    )
    joined = salted.join(
        confirmed.hint("shuffle_hash"), ["canonical_url", "salt"], "left"
    )
    return joined.fillna({"listed": False}).drop("salt")


def _match_site_rule(rules: Sequence[SiteRule]) -> Column:
    """Return a (rule, verdict) struct for the longest matching rule, or null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(ascii_lower(F.lit(f".{rule.host}")))
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
