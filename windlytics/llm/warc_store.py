"""Content-addressed web archive: payload bytes stored once, record headers kept exactly.

``payloads`` holds each distinct payload under its SHA-256 digest; ``headers`` holds one exact
WARC header block per captured page. Reading joins the two by digest, checks every payload
against its digest, and gives back the records as they were written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.llm.tables import read_corpus_table
from windlytics.session import new_work_path

# A payload shorter than this is cheaper to repeat than to refer to.
MIN_REVISIT_BYTES = 100


def _line(name: str, value: Column) -> Column:
    """One header line; none for a null value. Control characters are percent-encoded."""
    clean = F.regexp_replace(value.cast("string"), "[\\x00-\\x1F\\x7F]", "%20")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str, captured_at: str = "2017-02-01T00:00:00Z") -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``path``, which must be new.

    Of records with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with the smallest
    ``page_id`` is the response and the others revisit it; repeated rows of that page are all
    responses. A null ``html`` is an empty payload, a null ``url`` leaves out the target line,
    and a null ``page_id`` is the response only where no other page has its payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Partial aggregation drops copies before the exchange, so a payload held by many pages
    # reaches its task once per map task.
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.option(
        "compression", "zstd").parquet(f"{path}/payloads")

    records = rows.select("page_id", "url", "digest", F.length("payload").alias("size"))
    first = records.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = (F.col("size") >= MIN_REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))),
        _line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit("\r\n"))
    records.join(first, "digest").select("digest", header.alias("header")).write.option(
        "compression", "zstd").parquet(f"{path}/headers")


def _field(name: str, pattern: str) -> Column:
    found = F.regexp_extract("header", f"\r\n{name}: {pattern}\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records: ``page_id, url, record_type, refers_to``, the ``header`` block as
    written, the full ``payload`` (also of revisits), its length and its digest.

    A payload whose bytes no longer match their digest fails the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("payload_digest", F.sha2("payload", 256))
    payloads = payloads.select(
        "digest", "payload", F.length("payload").cast("bigint").alias("payload_bytes"),
        F.when(F.col("digest") == F.col("payload_digest"), F.col("payload_digest"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("payload_digest"))
    headers = spark.read.parquet(f"{path}/headers").select(
        "digest", "header",
        _field("WARC-Record-ID", "<urn:page:([^>]*)>").cast("bigint").alias("page_id"),
        _field("WARC-Target-URI", "([^\r]*)").alias("url"),
        _field("WARC-Type", "(\\w+)").alias("record_type"),
        _field("WARC-Refers-To", "<urn:page:([^>]*)>").cast("bigint").alias("refers_to"))
    return headers.join(payloads, "digest").select(
        "page_id", "url", "record_type", "refers_to", "header", "payload", "payload_bytes", "payload_digest")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back, and list each record with its payload's digest."""
    path = new_work_path(spark, "web-archive")
    write_archive(read_corpus_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
