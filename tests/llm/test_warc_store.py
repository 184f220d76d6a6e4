"""Archive round trip: every record comes back with its exact bytes."""

import hashlib

import pytest

from windlytics.llm.warc_store import read_archive, write_archive
from windlytics.session import new_work_path

SCHEMA = "page_id bigint, url string, html string, digest string"


def archived(spark, rows):
    path = new_work_path(spark, "test-archive")
    write_archive(spark.createDataFrame(rows, SCHEMA), path)
    return read_archive(spark, path).collect(), path


def test_round_trip(spark):
    long, other = "<p>é" * 100, "x" * 100
    rows = [(4, "http://a/4", long, "d"), (2, "http://a/2", long, None), (9, None, long, None), (5, "u", "short", None),
            (6, "u", "short", None), (7, "u\r\nWARC-Type: x", None, None), (8, "u", "", None), (1, "u", other, None),
            (None, "n", long, None), (None, "m", "y" * 200, None)]
    got, _ = archived(spark, rows)
    assert len(got) == len(rows)
    by = {(r["page_id"], r["url"]): r for r in got}
    for page, url, html, _ in rows:
        row = by[page, url.replace("\r", "%20").replace("\n", "%20") if url else url]
        body = (html or "").encode()
        assert row["payload"] == body and row["payload_bytes"] == len(body)
        assert row["payload_digest"] == hashlib.sha256(body).hexdigest()
        revisits = html == long and page != 2
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if revisits else ("response", None))
        assert row["header"].endswith("\r\n\r\n")
        assert f"\r\nContent-Length: {0 if revisits else len(body)}\r\n" in row["header"]


def test_repeated_rows_keep_their_number(spark):
    got, path = archived(spark, [(1, "u", "z" * 150, None)] * 3 + [(2, "u", "z" * 150, None)])
    assert sorted(r["record_type"] for r in got) == ["response"] * 3 + ["revisit"]
    assert spark.read.parquet(f"{path}/payloads").count() == 1


def test_no_pages(spark):
    assert archived(spark, [])[0] == []


def test_damaged_payload_fails(spark):
    _, path = archived(spark, [(1, "u", "z" * 150, None)])
    bad = new_work_path(spark, "test-archive")
    spark.read.parquet(f"{path}/headers").write.parquet(f"{bad}/headers")
    spark.read.parquet(f"{path}/payloads").selectExpr("digest", "cast('y' as binary) payload").write.parquet(f"{bad}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, bad).collect()
