"""Tests for writing WARC archives and reading them back with split boundaries at every byte offset."""

import gzip
import io
import random

import pytest

from scoreloom.llm import jobs, jobs_sql
from scoreloom.llm.warc import read_warc, write_warc
from scoreloom.llm.warc_records import (
    GZIP_MAGIC,
    Archive,
    CorruptArchiveError,
    encode_record,
)
from tests.llm.support import create_df, generate_text, with_clashing_columns
from tests.support import assert_same_rows, run_sql

PAGES_SCHEMA = "page_id long, url string, html string"


def read_blocks_by_split(data: bytes, split_bytes: int) -> list[bytes]:
    archive = Archive(io.BytesIO(data), len(data))
    ranges = [
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    ]
    return [
        record.block for start, end in ranges for record in archive.records(start, end)
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 97, 5000, 10**6])
def test_records_are_read_exactly_once_when_payloads_resemble_records(split_bytes):
    randbytes = random.Random(0).randbytes
    nested = encode_record({"WARC-Type": "resource"}, randbytes(3000)) * 2
    blocks = [
        b"",
        randbytes(999) + GZIP_MAGIC + randbytes(999),
        randbytes(9000) + nested + randbytes(70_000),
        nested[:-9],
        b"last",
    ]
    data = b"".join(encode_record({"WARC-Type": "resource"}, block) for block in blocks)
    assert (
        data.count(GZIP_MAGIC) > len(blocks)
        and read_blocks_by_split(data, split_bytes) == blocks
    )


def test_nested_archive_is_not_parsed_as_records():
    inner = encode_record({"WARC-Type": "resource"}, b"inner") * 3
    outer = gzip.compress(
        b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(inner), inner),
        compresslevel=0,
    )
    assert inner in outer and read_blocks_by_split(outer * 2, 10) == [inner, inner]


@pytest.mark.parametrize("split_bytes", [7, 100, 10**6])
def test_corrupt_archive_raises(split_bytes):
    # The archives are corrupted on purpose for the test.
    member = encode_record({"WARC-Type": "resource"}, b"content")
    for corrupted in (
        b"junk" + member,
        member + member[:-20] + member,
        member + member[:-1],
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_split(corrupted, split_bytes)


def test_archive_pages_matches_sql(spark, sample_dir):
    assert_same_rows(
        jobs.archive_pages(spark, sample_dir),
        run_sql(jobs_sql.ARCHIVED_RECORDS, sample_dir),
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = generate_text(1, 100_000)
    output_dir = f"{tmp_path}/with blank"
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nWARC-Type: x", "é\r\n\r\n"),
        (4, "http://b", long_text),
    ]
    pages += [
        (5, "http://c", long_text),
        (5, "http://c", long_text),
        (None, "http://d", long_text),
    ]
    write_warc(
        with_clashing_columns(create_df(spark, pages, PAGES_SCHEMA)),
        output_dir,
        min_revisit_bytes=1,
    )
    records = read_warc(spark, output_dir, split_bytes=50_000).collect()
    payloads = {
        row.record_id: bytes(row.payload)
        for row in records
        if row.record_type == "response"
    }
    actual = [
        (
            row.fields.get("page-id"),
            row.record_type,
            payloads[row.fields.get("warc-refers-to", row.record_id)].decode(),
        )
        for row in records
    ]
    record_types = [
        "response",
        "response",
        "response",
        "revisit",
        "response",
        "response",
        "revisit",
    ]
    expected = [
        (page_id and str(page_id), record_type, html or "")
        for (page_id, _, html), record_type in zip(pages, record_types)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(pages)
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, pages, PAGES_SCHEMA), output_dir)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_warc(create_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/new").collect()
        == []
    )
    assert read_warc(spark, f"{tmp_path}/new").collect() == []
