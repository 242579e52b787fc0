from __future__ import annotations

import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from basketry.llm import queries, warc
from basketry.llm.warc_task import read_records
from tests.helpers import make_df, collect_row_counts
from tests.llm.corpora import (
    ODD_TEXTS,
    collect_by_id,
    collect_sample_column,
    add_dirty_data,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_records(pages, min_bytes=0):
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(pages.items())
    }
    canonical_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= min_bytes
    }
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if canonical_ids.get(payload, page_id) == page_id
            else ("revisit", canonical_ids[payload])
        )
        yield page_id, len(payload), sha1(payload), *type_and_ref


def make_resource_record(payload, length=None, digest=None):
    """Build a synthetic WARC resource record as a third-party tool might write it."""
    header = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
    header += f"WARC-Payload-Digest: sha1:{digest or sha1(payload)}\r\n"
    header += f"Content-Length: {length or len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_pages_round_trip_byte_for_byte(spark, tmp_path, no_broadcasts, min_bytes):
    htmls = [*ODD_TEXTS, "\r\n\r\nWARC/1.1\r\n", "é" * 1000, *["hot page"] * 20, "One"]
    urls = [
        None,
        "http://example.org/a b\r\nWARC-Type: é",
        *["http://example.org/"] * len(htmls),
    ]
    pages_df = make_df(spark, zip(range(len(htmls)), urls, htmls), PAGES_SCHEMA)
    path = f"{tmp_path}/an archive %20é"
    chunks_df = warc.build_page_chunks(
        add_dirty_data(pages_df, "page_id"), min_bytes, chunk_bytes=1000
    )
    warc.write_archives(chunks_df, path, file_bytes=2000)
    loaded_df = warc.read_chunks(spark, path, chunk_bytes=777)

    rows_by_id = collect_by_id(warc.summarize_archived_pages(loaded_df), "page_id")
    expected = list(reference_records(dict(enumerate(htmls)), min_bytes))
    assert sorted(row[:5] for row in rows_by_id.values()) == expected
    assert rows_by_id[1].url == "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9"
    payloads = {}
    for row in (
        loaded_df.where("record_type = 'response'").orderBy("chunk_no").collect()
    ):
        payloads[row.page_id] = payloads.get(row.page_id, b"") + row.data
        assert len(row.data) <= 777 and row.running_digest == sha1(
            payloads[row.page_id]
        )
    assert all(
        payload.decode() == (htmls[page_id] or "")
        for page_id, payload in payloads.items()
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, path)


def test_archive_follows_warc_format(spark, tmp_path):
    chunks_df = warc.build_page_chunks(
        make_df(spark, [(7, "http://example.org/", "<p>é")], PAGES_SCHEMA)
    )
    warc.write_archives(chunks_df, f"{tmp_path}/out", datetime(2024, 5, 6, tzinfo=UTC))
    [archive_path] = (tmp_path / "out").iterdir()
    http_response = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n<p>é"
    )
    assert gzip.decompress(archive_path.read_bytes()).decode() == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {chunks_df.first().record_id}\r\n"
        "WARC-Date: 2024-05-06T00:00:00Z\r\nWARC-Target-URI: http://example.org/\r\n"
        f"WARC-Payload-Digest: sha1:{sha1('<p>é'.encode())}\r\nPage-ID: 7\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(http_response.encode())}\r\n\r\n{http_response}\r\n\r\n"
    )
    assert collect_row_counts(
        warc.read_chunks(spark, str(archive_path))
    ) == collect_row_counts(chunks_df)


@pytest.mark.parametrize("lost", [1, 2])
def test_missing_chunk_fails_write_without_committing_output(spark, tmp_path, lost):
    chunks_df = warc.build_page_chunks(
        make_df(spark, [(1, None, "abc")], PAGES_SCHEMA), chunk_bytes=1
    )
    with pytest.raises(PythonException, match="is missing"):
        warc.write_archives(chunks_df.where(f"chunk_no <> {lost}"), f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/*.warc.gz"))


def test_rejects_corrupt_records():
    corrupt_archives = {
        "cut off": make_resource_record(b"abc", length=99),
        "does not match": make_resource_record(b"abc", digest=sha1(b"abd")),
        "expected a WARC record": b"<html>",
    }
    for message, archive in corrupt_archives.items():
        with pytest.raises(ValueError, match=message):
            list(read_records(io.BytesIO(archive), 2))


def test_reads_large_record_with_bounded_memory():
    archive = gzip.GzipFile(
        fileobj=io.BytesIO(gzip.compress(make_resource_record(bytes(30 << 20)), 1))
    )
    tracemalloc.start()
    n_bytes = sum(
        len(chunk["data"]) for chunk in read_records(archive, warc.CHUNK_BYTES)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 30 << 20 and peak_bytes < 2 << 20


def test_handles_empty_input(spark, tmp_path):
    warc.write_archives(
        warc.build_page_chunks(make_df(spark, [], PAGES_SCHEMA)), f"{tmp_path}/out"
    )
    assert (
        warc.summarize_archived_pages(
            warc.read_chunks(spark, f"{tmp_path}/out")
        ).collect()
        == []
    )


def test_warc_round_trip_on_sample_pages(spark, tables):
    expected = list(
        reference_records(collect_sample_column(tables, "pages", "page_id", "html"))
    )
    assert (
        sorted(row[:5] for row in queries.warc_round_trip(spark, tables).collect())
        == expected
    )
