"""All pages and URLs in these tests are synthetic."""

import gzip
import hashlib
import io
from itertools import chain

import pytest
from hypothesis import given
from hypothesis import strategies as st
from made_up_texts import sort_rows
from pyspark.sql.functions import spark_partition_id

from skyledger.llm.capture_index import (
    INDEX_ORDER,
    index_captures,
    loser_tree_merge,
    url_key,
)
from skyledger.llm.queries import archived_captures
from skyledger.llm.warc import read_warc, write_warc
from skyledger.llm.warc_format import decode_record, iter_gzip_members

PAGES_SCHEMA = "page_id bigint, url string, html string"


def get_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), hashlib.sha256(payload).hexdigest()


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, tmp_path):
    html_100_bytes = "é" * 50
    forged_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    # Each case is (page_id, url, html, expected url, expected refers_to).
    cases = [
        (7, "http://a.example/", html_100_bytes, "http://a.example/", 3),
        (3, "http://b.example/é", html_100_bytes, "http://b.example/é", None),
        (None, "", html_100_bytes, "about:blank", 3),
        (4, None, "x" * 99, "about:blank", None),
        (5, "a b\r\nWARC-Type: x", "x" * 99, "a%20b%0D%0AWARC-Type:%20x", None),
        (6, "u", None, "u", None),
        (8, "u", forged_header, "u", None),
        *[(9, "u", "long " * 500_000, "u", None)] * 2,
    ]
    pages = spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    output_dir = str(tmp_path / "crawl 100%")
    write_warc(pages.selectExpr("*", "1 AS digest"), output_dir)
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
    )
    expected = [
        (page_id, url, *get_length_and_digest(html), refers_to)
        + (("revisit", None) if refers_to else ("response", (html or "").encode()))
        for page_id, _, html, url, refers_to in cases
    ]
    records = read_warc(spark, output_dir).select(*columns, "payload").collect()
    assert sort_rows(records) == sort_rows(expected)
    with pytest.raises(FileExistsError):
        write_warc(pages, output_dir)


def test_reads_record_by_offset_and_detects_corruption(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "first"), (2, "v", "second")], PAGES_SCHEMA)
    write_warc(pages.coalesce(1), str(tmp_path))
    capture = read_warc(spark, str(tmp_path)).filter("page_id = 2").first()
    member = next(tmp_path.glob("*.warc.gz")).read_bytes()[capture.offset :][
        : capture.length
    ]
    record = gzip.decompress(member)
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert record.endswith(b"\r\n\r\nsecond\r\n\r\n")
    # The record is corrupted on purpose.
    with pytest.raises(ValueError, match="digest"):
        decode_record(record.replace(b"second", b"secund"))
    with pytest.raises(ValueError, match="ends within"):
        list(iter_gzip_members(io.BytesIO(member[:-3])))


def test_index_is_sorted_and_splits_hot_url_across_partitions(spark, tmp_path):
    pages = spark.range(0, 900, 1, 5).selectExpr(
        "id AS page_id",
        "concat('https://www.site', if(id % 2 = 0, 0, id % 37), '.example/') AS url",
        "string(id) AS html",
        "timestamp_ntz'2024-03-31 00:00:00' + make_dt_interval(0, 0, id * 7 % 500) AS seen",
    )
    write_warc(pages, str(tmp_path), time_column="seen")
    index = index_captures(read_warc(spark, str(tmp_path)), captures_per_task=60)
    rows = index.withColumn("task", spark_partition_id()).collect()
    keys = [[row[name] for name in INDEX_ORDER] for row in rows]
    assert keys == sorted(keys)
    assert sorted(row.page_id for row in rows) == list(range(900))
    assert next(row.timestamp for row in rows if row.page_id == 10) == "20240331011000"
    assert len({row.task for row in rows if row.url_key == "example,site0)/"}) > 4


def test_url_keys(spark):
    expected_keys = {
        "HTTPS://me@WWW.Example.org:443/A/b?z=1&a=2#top": "org,example)/a/b?a=2&z=1",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "example.org?": "org,example)/",
        None: ")/",
    }
    urls = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls.select("url", url_key("url")).collect()) == expected_keys


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(chain(*runs))


def test_empty_input_returns_empty_index(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert index_captures(read_warc(spark, str(tmp_path))).collect() == []


def test_query_returns_every_page(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    captures = archived_captures(spark, small_dir).collect()
    expected = [(page.page_id, *get_length_and_digest(page.html)) for page in pages]
    assert sort_rows(row[:3] for row in captures) == sort_rows(expected)
