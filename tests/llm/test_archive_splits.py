"""Tests for archive splitting. All archives are synthetic, and any corruption is injected deliberately."""

import gzip
import random

import pytest

from quaybook.llm.archive_splits import split_into_byte_ranges
from quaybook.llm.formats import warc
from quaybook.llm.web_archives import read_archives

LIMIT = 2**20


def record(record_id: int, payload: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return warc.serialize_record(headers, payload)


def stored(content: bytes) -> bytes:
    """Return an uncompressed gzip member, so the content appears verbatim as an incompressible payload would."""
    return gzip.compress(content, compresslevel=0, mtime=0)


def make_archive(encode, num_flips: int) -> bytes:
    """Build an optionally corrupted archive in which every fifth payload is a nested archive."""
    rng = random.Random(num_flips)
    nested_archive = b"".join(
        encode(record(1000 + i, b"within a payload")) for i in range(8)
    )
    payloads = [
        nested_archive if i % 5 == 0 else rng.randbytes(rng.randrange(600))
        for i in range(60)
    ]
    content = bytearray(
        b"".join(encode(record(i, payload)) for i, payload in enumerate(payloads))
    )
    for offset in rng.sample(range(len(content)), num_flips):
        content[offset] ^= 0xFF
    return bytes(content[: len(content) - num_flips])


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    archives = {
        f"{encode.__name__}-{flips}": make_archive(encode, flips)
        for encode in (bytes, stored)
        for flips in (0, 25)
    }
    for name, content in (
        archives | {"empty": b"", "junk": b"?" * 5000, "small": record(1, b"")}
    ).items():
        (folder / name).write_bytes(content)
    return spark.createDataFrame(
        [(path.as_uri(),) for path in folder.iterdir()] * 2 + [(None,)], "path string"
    )


@pytest.mark.parametrize("split_bytes", [331, 4096])
def test_split_read_matches_whole_file_read(files, split_bytes):
    expected = read_archives(files).orderBy("path", "offset").collect()
    assert sum(row.path.endswith("-0") for row in expected) == 2 * 60
    assert (
        read_archives(files, split_bytes=split_bytes)
        .orderBy("path", "offset")
        .collect()
        == expected
    )


def test_byte_ranges_stay_below_twice_the_split_size(files):
    byte_ranges = split_into_byte_ranges(files, 4096, LIMIT).collect()
    assert max(row.stop - row.start for row in byte_ranges) < 2 * 4096


def test_empty_file_list_returns_no_records(files):
    assert read_archives(files.limit(0)).isEmpty()
