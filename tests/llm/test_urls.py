"""Tests for site rules and the URL blocklist. All URLs and embedded credentials are fictitious."""

import pytest
from pyspark.sql import functions as F

from landfall.llm import urls
from landfall.llm.urls import ALLOW, BLOCK, SiteRule, canonical_url, classify_urls
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import add_dirty_data

RULES = [
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(ALLOW, "net"),
]


def create_pages_df(spark, *page_urls):
    return make_df(spark, list(enumerate(page_urls)), "page_id bigint, url string")


def create_numbered_pages_df(spark, start, stop, step=1):
    url_col = F.format_string("https://site.example/%d", "id")
    return spark.range(start, stop, step).select(
        F.col("id").alias("page_id"), url_col.alias("url")
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    cases = {
        "https://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "https://example.net?/en/": ("example.net", "", None, ALLOW),
        "https://planet/a://b.net/": ("planet", "/a://b.net/", None, ALLOW),
        "http://ÄB.org/bad\n": ("Äb.org", "/bad\n", None, BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = create_pages_df(
        spark, "https://a.example.net/en/x?q", "https://ÄB.ORG/bad\n", "", None
    )
    classified_df = classify_urls(create_pages_df(spark, *cases), blocklist_df, RULES)
    expected = [(page_id, *outcome) for page_id, outcome in enumerate(cases.values())]
    assert_rows_equal(classified_df.drop("canonical_url", "listed"), expected)


def test_canonicalizes_url_variants(spark):
    cases = {
        "HTTP://me:pw@WWW.Example.org.:80//a//B/?z=1&utm_source=x&a=2#c": "example.org/a/B?a=2&z=1",
        "https://example.org:443/?gclid=1&": "example.org",
        "https://example.org:8080/"
        + "x" * 100_000: "example.org:8080/"
        + "x" * 100_000,
        "https://a.www.org/?utm=1": "a.www.org?utm=1",
        "file:///etc": None,
    }
    assert_rows_equal(
        create_pages_df(spark, *cases).select("url", canonical_url(F.col("url"))),
        [*cases.items()],
    )


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_blocks_only_listed_urls_even_with_saturated_bloom_filter(
    spark, as_if_large, max_filter_bytes
):
    blocklist_df = create_numbered_pages_df(spark, 0, 6_000, 3)
    classified_df = classify_urls(
        create_numbered_pages_df(spark, 0, 3_000),
        blocklist_df,
        max_filter_bytes=max_filter_bytes,
    )
    expected = [(page_id, ALLOW if page_id % 3 else BLOCK) for page_id in range(3_000)]
    assert_rows_equal(classified_df.select("page_id", "verdict"), expected)


def test_bloom_filter_has_low_false_positive_rate(spark):
    blocklist_df, unlisted_df = (
        create_numbered_pages_df(spark, start, 20_000, 2).select(
            F.col("url").alias("canonical_url")
        )
        for start in (0, 1)
    )
    num_blocks = 10_000 * 16 // 512
    probed_df = urls._probe_bloom_filter(
        unlisted_df, urls._build_bloom_filter(blocklist_df, num_blocks), num_blocks
    )
    assert probed_df.where("possible").count() < 50


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    single_page_df = create_pages_df(spark, "http://a.org/")
    dirty_df = add_dirty_data(
        single_page_df, "host", "verdict", "block", "salt", "canonical_url"
    )
    verdicts_df = classify_urls(dirty_df, dirty_df).select("page_id", "verdict")
    assert_rows_equal(verdicts_df, [(0, BLOCK), (0, BLOCK), (None, BLOCK)])
    assert_rows_equal(
        classify_urls(single_page_df, create_pages_df(spark)).select("verdict"),
        [(ALLOW,)],
    )
    assert classify_urls(create_pages_df(spark), single_page_df, RULES).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        SiteRule("maybe", "org")


def test_plan_uses_hash_joins_and_no_python_udfs(spark, as_if_large, capsys):
    classify_urls(
        create_numbered_pages_df(spark, 0, 10),
        create_numbered_pages_df(spark, 0, 5),
        RULES,
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin [block" in plan and "ShuffledHashJoin [canonical_url" in plan
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "NestedLoop")
    )
