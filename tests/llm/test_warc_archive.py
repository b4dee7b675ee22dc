"""Records read back from the archive byte by byte."""

from __future__ import annotations

import base64
import hashlib
import re

import pytest

from lakeacl.llm import warc_archive


def test_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "same é"), (2, "http://b/", "same é"), (3, "http://c/", "other"), (4, None, None), (5, "http://e/", ""), (None, "http://f/", "same é")]
    folder = f"{tmp_path}/archive"
    warc_archive.write_archive(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, address string"), folder)
    index = {r.page_id: r for r in warc_archive.read_index(spark, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in index.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None), None: ("revisit", 2)}
    records = [bytes(r.record) for r in warc_archive.read_records(spark, folder).collect()]
    named = {re.search(rb"WARC-Record-ID: <urn:page:(\w+)>", r)[1].decode(): r for r in records}
    records = {page: named[str(page or "none")] for page, *_ in pages}
    for page, url, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (index[page].payload_bytes, index[page].payload_digest) == (len(data), digest)
        head, _, block = records[page].partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert fields[b"WARC-Payload-Digest"].decode() == f"sha1:{digest}" and fields[b"WARC-Target-URI"].decode() == (url or "")
        assert block.endswith(b"\r\n\r\n") and int(fields[b"Content-Length"]) == len(block) - 4
        assert block[:-4].partition(b"\r\n\r\n")[2] == (data if index[page].record_type == "response" else b"")
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def test_damage_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "text")], "page_id long, url string, html string")
    warc_archive.write_archive(pages, f"{tmp_path}/a")
    stored = spark.read.parquet(f"{tmp_path}/a/payloads").withColumn("payload", warc_archive.F.encode(warc_archive.F.lit("changed"), "UTF-8"))
    stored.write.parquet(f"{tmp_path}/b/payloads")
    spark.read.parquet(f"{tmp_path}/a/records").write.parquet(f"{tmp_path}/b/records")
    with pytest.raises(Exception, match="damaged payload"):
        warc_archive.read_index(spark, f"{tmp_path}/b").collect()
    warc_archive.write_archive(pages.limit(0), f"{tmp_path}/c")
    assert warc_archive.read_index(spark, f"{tmp_path}/c").count() == 0


def test_headers_are_read_back(spark, tmp_path):
    long = "é<p>\r\n\r\nContent-Length: 3\r\n" * 20_000
    pages = [(1, "http://a/é\r\nWARC-Type: revisit", long), (2, "http://b/", "text"), (2, "http://b/", "text")]
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    rows = sorted(warc_archive.read_index(spark, f"{tmp_path}/a").collect())
    assert [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows] == [
        (1, len(long.encode()), "response", None), (2, 4, "response", None), (2, 4, "response", None)]
    records = spark.read.parquet(f"{tmp_path}/a/records")
    wrong = records.withColumn("http_header", warc_archive.F.replace("http_header", warc_archive.F.lit("Length: 4"), warc_archive.F.lit("Length: 5")))
    wrong.write.parquet(f"{tmp_path}/b/records")
    spark.read.parquet(f"{tmp_path}/a/payloads").write.parquet(f"{tmp_path}/b/payloads")
    with pytest.raises(Exception, match="differs from the headers"):
        warc_archive.read_index(spark, f"{tmp_path}/b").collect()
