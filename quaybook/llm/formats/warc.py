"""Serialize WARC records (ISO 28500) and recover valid records from potentially corrupt files."""

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_LINE_END = b"\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS

_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_FIELD_END_PATTERN = re.compile(rb"\r\n[^ \t]")
_FIELD_PATTERN = re.compile(rb"([\w-]+):(.*)", re.DOTALL)

_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_WINDOW_BYTES = 2**20
_INFLATE_BYTES = 2**14


class Record(NamedTuple):
    """A valid record with lowercase field names. If gzipped, `offset` and `length` refer to its gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class CorruptRange(NamedTuple):
    """A byte range outside any valid record, with the first validation error found in it."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given header fields, adding the content length and block digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def recover_records(
    file: pa.NativeFile, max_record_bytes: int, start: int = 0, stop: float = math.inf
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped file. Together they cover every byte.

    After a validation failure, scanning resumes at the next byte and looks for a gzip member or version line that
    passes all checks. The declared length of a corrupt record is ignored so that later records are not skipped.

    Args:
        start, stop: byte offsets. Reading begins at `start` and ends before the first valid gzip member or
            record at or after `stop`.
    """
    return _scan_records(
        _BufferedFile(file), _RECORD_START_PATTERN, max_record_bytes, start, stop
    )


class _BufferedFile:
    """Buffered random-access reader for files of any size."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._start, self._bytes = 0, b""

    def read(self, at: int, count: int) -> bytes:
        self._cover(at, count)
        return self._bytes[at - self._start : at - self._start + count]

    def find(self, pattern: re.Pattern, at: int) -> int:
        """Return the next match offset, or the file size if none. Matches must be no longer than a version line."""
        while at < self.size:
            self._cover(at, 2 * _VERSION_BYTES)
            if match := pattern.search(self._bytes, at - self._start):
                return self._start + match.start()
            end = self._start + len(self._bytes)
            at = end if end == self.size else end - _VERSION_BYTES
        return self.size

    def _cover(self, at: int, count: int) -> None:
        if at < self._start or min(at + count, self.size) > self._start + len(
            self._bytes
        ):
            self._start, self._bytes = at, self._file.read_at(
                min(max(count, _WINDOW_BYTES), self.size - at), at
            )


def _scan_records(
    reader: _BufferedFile,
    start_pattern: re.Pattern,
    limit: int,
    start: int = 0,
    stop: float = math.inf,
) -> Iterator[Record | CorruptRange]:
    pos, corrupt_range = start, None
    while pos < reader.size:
        try:
            prefix = reader.read(pos, _VERSION_BYTES)
            if not start_pattern.match(prefix):
                raise _CorruptRecordError("no record starts here")
            entries = (
                _read_gzip_member(reader, pos, limit)
                if prefix.startswith(_GZIP_MAGIC)
                else [_record(reader, pos, limit)]
            )
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(pos, 0, str(error))
            pos = reader.find(start_pattern, pos + 1)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=pos - corrupt_range.offset)
        if pos >= stop:
            return
        yield from entries
        pos, corrupt_range = pos + entries[0].length, None
    if corrupt_range:
        yield corrupt_range._replace(length=reader.size - corrupt_range.offset)


def _read_gzip_member(
    reader: _BufferedFile, start: int, limit: int
) -> list[Record | CorruptRange]:
    decompressor, content, pos = zlib.decompressobj(_GZIP_FORMAT), bytearray(), start
    while not decompressor.eof:
        if not (compressed := reader.read(pos, _INFLATE_BYTES)):
            raise _CorruptRecordError("gzip member is cut short")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            raise _CorruptRecordError("gzip member is corrupt") from None
        if len(content) > limit:
            raise _CorruptRecordError("record is too large")
        pos += len(compressed) - len(decompressor.unused_data)
    if not content:
        raise _CorruptRecordError("gzip member is empty")
    entries = _scan_records(
        _BufferedFile(pa.BufferReader(content)), _VERSION_LINE_PATTERN, limit
    )
    return [entry._replace(offset=start, length=pos - start) for entry in entries]


def _record(reader: _BufferedFile, start: int, limit: int) -> Record:
    fields, pos = {}, start + _VERSION_BYTES
    while reader.read(pos, len(_LINE_END)) != _LINE_END:
        end = reader.find(_FIELD_END_PATTERN, pos)
        if end == reader.size:
            raise _CorruptRecordError("header is cut short")
        if end - start > limit or not (
            field := _FIELD_PATTERN.fullmatch(reader.read(pos, end - pos))
        ):
            raise _CorruptRecordError("header is malformed")
        if (name := field[1].decode().lower()) in fields and name in _REQUIRED_FIELDS:
            raise _CorruptRecordError("header runs into the next record")
        fields[name] = b" ".join(field[2].split()).decode(errors="replace")
        pos = end + len(_LINE_END)
    if not all(map(fields.get, _REQUIRED_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("required field is missing")

    pos = pos + len(_LINE_END)
    size = int(fields["content-length"])
    if pos + size + len(_BLANK_LINE) > reader.size:
        raise _CorruptRecordError("block is cut short")
    if size > limit:
        raise _CorruptRecordError("record is too large")
    if reader.read(pos + size, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("block has another length than stated")
    block = reader.read(pos, size)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("block does not match its digest")
    return Record(start, pos + size + len(_BLANK_LINE) - start, fields, block)


def _matches_digest(content: bytes, expected_digest: str) -> bool:
    """Check content against a hex, base32 or base64 digest. Missing digests and unknown algorithms always pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    encodings = (
        encode(digest).decode()
        for encode in (base64.b16encode, base64.b32encode, base64.b64encode)
    )
    return any(
        encoded.lower().rstrip("=") == value.rstrip("=") for encoded in encodings
    )
