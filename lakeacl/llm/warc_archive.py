"""Content-addressed WARC archive.

Payload bytes are stored once for each distinct content, under their SHA-256 digest. Record
headers are stored apart, exactly as written. A record is the join of the two; every payload
read back is checked against its address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAYLOADS, RECORDS = "payloads", "records"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as WARC digests have it."""
    digest = F.sha1(payload)
    # 15 hex digits are 60 bits, or 12 digits in base 32; 40 hex digits make 32.
    parts = [F.lpad(F.conv(F.substring(digest, first + 1, n), 16, 32), n * 4 // 5, "0") for first, n in ((0, 15), (15, 15), (30, 10))]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, that with the largest
    page_id is the response and the others are revisits of it. ``date`` is the capture time of
    records, as pages hold none. Null html is an empty payload, a null url an empty target, and
    line breaks in a url are percent-encoded, as a header field ends at them; a null page_id is smaller than any other. Rows with the same payload and page_id are all
    responses. Copies are reduced to one payload before the shuffle.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.replace(F.replace(F.coalesce(F.col("url"), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
                        F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("address", F.sha2("payload", 256))
    (rows.groupBy("address").agg(F.first("payload").alias("payload"), F.max("page_id").alias("response_id"))
     .write.parquet(f"{folder}/{PAYLOADS}"))
    stored = pages.sparkSession.read.parquet(f"{folder}/{PAYLOADS}")
    keys = stored.select("address", "response_id", F.length("payload").cast("long").alias("payload_bytes"),
                         base32_sha1(F.col("payload")).alias("payload_digest"))
    records = rows.select("page_id", "url", "address").join(keys, "address")
    revisit = ~F.col("page_id").eqNullSafe(F.col("response_id")) & (F.col("payload_bytes") >= min_revisit_bytes)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    named = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.col("record_type"), F.lit("\r\nWARC-Record-ID: "), named(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(F.col("record_type") == "revisit", F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            named(F.col("refers_to")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.length("http_header") + F.when(F.col("record_type") == "response", F.col("payload_bytes")).otherwise(0)).cast("string"),
        F.lit("\r\n\r\n"))
    (records.withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
     .withColumn("refers_to", F.when(revisit, F.col("response_id"))).withColumn("http_header", http)
     .select("page_id", "record_type", "refers_to", "address", header.alias("warc_header"), "http_header")
     .write.parquet(f"{folder}/{RECORDS}"))


def stored_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``address`` and ``payload``; a payload that doesn't match its address raises an error."""
    right = F.sha2("payload", 256) == F.col("address")
    return spark.read.parquet(f"{folder}/{PAYLOADS}").select(
        "address", F.when(right, F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")).alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as it was written, as the exact bytes ``record``.

    Only responses hold their payload, so each stored payload is joined to few records, however many pages share it.
    """
    rows = spark.read.parquet(f"{folder}/{RECORDS}")
    text = lambda c: F.encode(c, "UTF-8")
    end = text(F.lit("\r\n\r\n"))
    full = rows.where("record_type = 'response'").join(stored_payloads(spark, folder), "address").select(
        F.concat(text(F.col("warc_header")), text(F.col("http_header")), "payload", end).alias("record"))
    return full.union(rows.where("record_type = 'revisit'").select(
        F.concat(text(F.col("warc_header")), text(F.col("http_header")), end)))


def field(headers: str, name: str) -> Column:
    """Value of a header field in the text column ``headers``."""
    return F.regexp_extract(headers, rf"\r\n{name}: ([^\r]*)", 1)


def page_of(urn: Column) -> Column:
    """Page id in a record id; null for a page without one."""
    return F.regexp_extract(urn, "^<urn:page:(.*)>$", 1).try_cast("long")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``, from the rebuilt records' headers.

    The payload of a response must have the size and digest that its headers state, or an error is raised.
    """
    gap = "\r\n\r\n"
    rows = read_records(spark, folder).withColumn("headers", F.substring_index(F.col("record").cast("string"), gap, 2))
    rows = rows.withColumn("warc", F.substring_index("headers", gap, 1)).withColumn("http", F.substring_index("headers", gap, -1))
    rows = rows.select(
        page_of(field("warc", "WARC-Record-ID")).alias("page_id"), field("http", "Content-Length").cast("long").alias("payload_bytes"),
        F.substring(field("warc", "WARC-Payload-Digest"), 6, 32).alias("payload_digest"), field("warc", "WARC-Type").alias("record_type"),
        page_of(field("warc", "WARC-Refers-To")).alias("refers_to"),
        F.expr("substring(record, octet_length(headers) + 5, octet_length(record) - octet_length(headers) - 8)").alias("payload"))
    right = (F.col("record_type") == "revisit") | (
        (F.length("payload") == F.col("payload_bytes")) & (base32_sha1(F.col("payload")) == F.col("payload_digest")))
    return rows.withColumn("record_type", F.when(right, F.col("record_type")).otherwise(
        F.raise_error(F.concat(F.lit("payload differs from the headers of page "), F.col("page_id").cast("string"))).cast("string"))).drop("payload")
