"""Tests for WARC round trips and nested archives. Corrupt files are intentional test data."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from landfall.llm.queries import archived_pages
from landfall.llm.warc import _to_arrow_uri, read_warc, write_warc
from landfall.llm.warc_records import encode_record
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_corpus_df,
    generate_text,
    add_dirty_data,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def build_resource_record(block, compress=False):
    record = encode_record({"WARC-Type": "resource"}, block, compress=False)
    # Level 0 stores the block uncompressed, so nested gzip members remain detectable.
    return gzip.compress(record, compresslevel=0) if compress else record


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_pages(spark, tmp_path, compress):
    html_bodies = [
        *EDGE_CASE_TEXTS,
        build_resource_record(b"inner").decode() * 20,
        generate_text(1, 100_000),
        "\r\n\r\n",
    ]
    urls = {
        0: None,
        1: "http://a.example/\r\nWARC-Type: x é",
        2: "http://b/" + "x" * 20_000,
    }
    rows = [
        (n, urls.get(n, f"http://c.example/{n}"), html)
        for n, html in enumerate(html_bodies)
    ]
    output_dir = str(tmp_path / "100% new")
    dirty_df = add_dirty_data(make_df(spark, rows, PAGES_SCHEMA), "refers_to", "digest")
    write_warc(dirty_df, output_dir, min_revisit_bytes=1, compress=compress)
    records = read_warc(spark, output_dir, split_bytes=700).collect()
    records.sort(key=lambda record: int(record.fields["warc-page-id"]))
    assert [record.payload for record in records] == [
        (html or "").encode() for html in html_bodies
    ]
    assert [record.fields["warc-target-uri"] for record in records[:3]] == [
        "about:blank",
        "http://a.example/%0D%0AWARC-Type:%20x%20%C3%A9",
        urls[2],
    ]
    for record in records:
        digest = base64.b32encode(hashlib.sha1(record.payload).digest()).decode()
        assert record.fields["warc-payload-digest"] == f"sha1:{digest}"
        assert record.fields["warc-type"] == "response"
    with pytest.raises(FileExistsError):
        write_warc(dirty_df, output_dir)


@pytest.mark.parametrize(
    ("compress", "split_bytes"), [(False, 23), (True, 97), (False, None)]
)
def test_does_not_parse_records_nested_in_payloads(
    spark, tmp_path, compress, split_bytes
):
    nested = b"".join(
        build_resource_record(b"inner %d" % i, compress) for i in range(6)
    )
    # Dropping the last four bytes makes the nested records chain into the top-level records.
    blocks = [
        b"first",
        nested,
        nested[:-4],
        build_resource_record(nested, compress),
        b"",
        b"WARC/1.0\r\n" * 9,
    ] * 3
    records = [build_resource_record(block, compress) for block in blocks]
    (tmp_path / "crawl").write_bytes(b"".join(records))
    (tmp_path / "empty").write_bytes(b"")
    offsets = [sum(map(len, records[:i])) for i in range(len(records))]
    records_df = read_warc(spark, str(tmp_path), split_bytes)
    assert_rows_equal(
        records_df.select("offset", "payload"), list(zip(offsets, blocks))
    )


def test_parses_folded_and_mixed_case_headers(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type:metadata\r\nNote: a\r\n\tb\r\nCONTENT-LENGTH:  2\r\n\r\n"
    (tmp_path / "crawl.warc").write_bytes(header + b"hi\r\n\r\n")
    (record,) = read_warc(spark, str(tmp_path / "crawl.warc")).collect()
    assert record.fields == {
        "warc-type": "metadata",
        "note": "a b",
        "content-length": "2",
    }
    assert (record.http_header, record.payload) == (None, b"hi")


@pytest.mark.parametrize("compress", [False, True])
def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path, compress):
    record = build_resource_record(b"x" * 50, compress)
    (tmp_path / "crawl").write_bytes(record * 3 + record[:-9] + record * 2)
    with pytest.raises(
        Exception, match=f"no WARC record begins at byte {3 * len(record)}"
    ):
        read_warc(spark, str(tmp_path), 400).collect()
    assert read_warc(spark, str(tmp_path), 400, strict=False).count() == 3


@pytest.mark.parametrize("count", [0, 600])
def test_archived_pages_query_handles_duplicates_and_empty_input(
    spark, as_if_large, tmp_path, count
):
    html = F.when(F.col("id") % 3 == 1, "<p>hot</p>").when(
        F.col("id") % 7 > 1, F.hex("id")
    )
    html = html.when(F.col("id") % 7 == 1, "")
    pages_df = spark.range(count).select(
        F.col("id") - 5, F.lit("http://a.example/"), html
    )
    pages_df.toDF("page_id", "url", "html").coalesce(1).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    create_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(archived_pages(spark, str(tmp_path)), tmp_path, "archived_pages")


def test_archived_pages_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(archived_pages(spark, str(data_dir)), data_dir, "archived_pages")


def test_converts_hadoop_paths_to_arrow_uris():
    # The bucket and host names are fictitious.
    assert _to_arrow_uri("s3a://crawl/week 1/100%") == "s3://crawl/week%201/100%25"
    assert _to_arrow_uri("hdfs://names:8020/s3a/file") == "hdfs://names:8020/s3a/file"
