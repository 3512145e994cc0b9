"""Tests for WARC reading, writing and recovery. All pages and file corruption are synthetic."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quaybook.llm import web_archives
from quaybook.llm.formats import warc
from quaybook.llm.support.tasks import map_batches
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    fail_first_attempt,
    sort_null_safe,
    generate_text,
)

FIELDS = {"WARC-Type": "resource", "WARC-Date": "2020-01-01T00:00:00Z"}
BLOCKS = [generate_text(seed, 40).encode() for seed in range(5)]
RECORDS = [
    warc.serialize_record(FIELDS | {"WARC-Record-ID": f"<urn:x:{n}>"}, block)
    for n, block in enumerate(BLOCKS)
]
MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]


def recover_and_validate_blocks(
    content: bytes, limit: int = 2**24
) -> tuple[list[bytes], list[warc.CorruptRange]]:
    """Return recovered blocks and corrupt ranges, asserting that the entries cover every byte exactly once."""
    entries = list(warc.recover_records(pa.BufferReader(content), limit))
    spans = list(
        dict.fromkeys((entry.offset, entry.offset + entry.length) for entry in entries)
    )
    assert [0, *(end for _, end in spans)] == [
        *(start for start, _ in spans),
        len(content),
    ]
    corrupt_ranges = [
        entry for entry in entries if isinstance(entry, warc.CorruptRange)
    ]
    return [
        entry.block for entry in entries if isinstance(entry, warc.Record)
    ], corrupt_ranges


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.select(
        "*", *[F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


@pytest.mark.parametrize(
    "parts",
    [RECORDS, MEMBERS, [gzip.compress(b"".join(RECORDS))], MEMBERS[:2] + RECORDS[2:]],
)
def test_valid_file_has_no_corrupt_ranges(parts):
    assert recover_and_validate_blocks(b"".join(parts)) == (BLOCKS, [])


@pytest.mark.parametrize("parts", [RECORDS, MEMBERS], ids=["plain", "gzip"])
def test_corrupt_byte_or_truncation_loses_at_most_one_record(parts, monkeypatch):
    monkeypatch.setattr(warc, "_WINDOW_BYTES", 64)
    intact_blocks = BLOCKS[:2] + BLOCKS[3:]
    prefix = b"".join(parts[:2])
    target = parts[2]
    suffix = b"".join(parts[3:])
    for offset in range(len(target)):
        flipped = (
            target[:offset] + bytes([target[offset] ^ 0x55]) + target[offset + 1 :]
        )
        for corrupted in (flipped, target[: offset + 1], target[offset:]):
            blocks, corrupt_ranges = recover_and_validate_blocks(
                prefix + corrupted + suffix
            )
            assert (blocks, [entry[:2] for entry in corrupt_ranges]) in [
                (BLOCKS, []),
                (intact_blocks, [(len(prefix), len(corrupted))]),
            ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (
            b"junk WARC/1.1 \x1f\x8b\x08 WARC/1.0\r\nno field\r\n",
            "no record starts here",
        ),
        (
            RECORDS[0].replace(b"Content-Length: ", b"Content-Length: 9999"),
            "block is cut short",
        ),
        (
            RECORDS[0].replace(BLOCKS[0], BLOCKS[0][1:]),
            "block has another length than stated",
        ),
        (
            RECORDS[0].replace(BLOCKS[0], BLOCKS[0].upper()),
            "block does not match its digest",
        ),
        (
            gzip.compress(RECORDS[0].replace(BLOCKS[0], BLOCKS[0].upper())),
            "block does not match its digest",
        ),
        (RECORDS[0].replace(b"WARC-Date", b"WARC-Fate"), "required field is missing"),
        (MEMBERS[0][:-5] + b"\xff" + MEMBERS[0][-4:], "gzip member is corrupt"),
        (gzip.compress(bytes(10**6)), "record is too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_failure_reason(damaged, reason):
    assert recover_and_validate_blocks(damaged + MEMBERS[1], limit=10_000) == (
        [BLOCKS[1]],
        [warc.CorruptRange(0, len(damaged), reason)],
    )


def test_recovery_handles_random_bytes_and_truncated_last_record():
    noise = random.Random(0).randbytes(3 * 2**20)
    blocks, corrupt_ranges = recover_and_validate_blocks(
        noise + MEMBERS[0] + MEMBERS[1][:50]
    )
    assert blocks == BLOCKS[:1]
    assert [(entry.length, entry.reason) for entry in corrupt_ranges[1:]] == [
        (50, "gzip member is cut short")
    ]
    assert recover_and_validate_blocks(b"") == ([], [])


def test_parses_record_from_third_party_writer():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2020\r\nNote: two\r\n\tlines\r\n"
    content = (
        header
        + b"WARC-Block-Digest: sha1:"
        + digest
        + b"\r\ncontent-length:5\r\n\r\nhello\r\n\r\n"
    )
    (record,) = warc.recover_records(pa.BufferReader(content), 1000)
    assert (record.payload, record.fields["note"]) == (b"hello", "two lines")


def test_edge_case_pages_round_trip_despite_task_failures(spark, tmp_path, monkeypatch):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    nested_record = RECORDS[0].decode()
    long_text = generate_text(1, 400_000)
    expected = [
        (9, at_threshold, "revisit", 3),
        (3, at_threshold, "response", None),
        (3, at_threshold, "revisit", 3),
        (None, at_threshold, "revisit", 3),
        (4, below_threshold, "response", None),
        (5, below_threshold, "response", None),
        (6, None, "response", None),
        (7, "", "response", None),
        (8, nested_record, "response", None),
        (None, long_text, "response", None),
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: request",
        "http://example.org/ü",
        *["u" * 5000] * 6,
    ]
    pages_df = make_pages_df(
        spark, [(row[0], url, row[1]) for row, url in zip(expected, urls)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            web_archives,
            "map_batches",
            lambda *args: fail_first_attempt(map_batches(*args)),
        )
        manifest_df = web_archives.write_archives(
            pages_df, str(tmp_path / "web pages"), file_bytes=600
        )
    paths_df = web_archives.list_archives(spark, str(tmp_path))
    assert sort_null_safe(paths_df) == sort_null_safe(manifest_df.select("path"))

    entries_df = web_archives.read_archives(paths_df)
    records = entries_df.collect()
    assert len({record.fields["warc-record-id"] for record in records}) == len(expected)
    expected_payloads = [
        (html or "").encode() if record_type == "response" else b""
        for _, html, record_type, _ in expected
    ]
    assert sorted(record.payload for record in records) == sorted(expected_payloads)

    index_df, corrupt_ranges_df = web_archives.index_pages(entries_df)
    encoded_pages = [
        (page_id, (html or "").encode(), record_type, target_id)
        for page_id, html, record_type, target_id in expected
    ]
    assert sort_null_safe(index_df) == sort_null_safe(
        (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *rest)
        for page_id, payload, *rest in encoded_pages
    )
    assert corrupt_ranges_df.isEmpty()


def test_revisit_of_corrupt_response_is_indexed_without_payload(spark, tmp_path):
    rows = [(1, "u", "a" * 200), (2, "u", "a" * 200), (3, "u", "b")]
    manifest_df = web_archives.write_archives(make_pages_df(spark, rows), str(tmp_path))
    target = (
        web_archives.read_archives(manifest_df).filter("fields['page-id'] = 1").first()
    )
    with open(tmp_path / target.path.rpartition("/")[2], "r+b") as file:
        file.seek(target.offset + 40)
        file.write(b"scratch")
    index_df, corrupt_ranges_df = web_archives.index_pages(
        web_archives.read_archives(manifest_df)
    )
    assert sort_null_safe(index_df.drop("payload_digest")) == [
        (2, None, "revisit", None),
        (3, 1, "response", None),
    ]
    assert sort_null_safe(corrupt_ranges_df.drop("damage")) == [
        (target.path, target.offset, target.length)
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    manifest_df = web_archives.write_archives(make_pages_df(spark, []), str(tmp_path))
    assert all(
        df.isEmpty()
        for df in (
            manifest_df,
            *web_archives.index_pages(web_archives.read_archives(manifest_df)),
        )
    )
