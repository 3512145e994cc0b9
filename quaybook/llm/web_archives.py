"""Write web pages to WARC files and recover intact records from potentially corrupt files."""

import gzip
import logging
import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.llm.archive_splits import split_into_byte_ranges
from quaybook.llm.formats import warc
from quaybook.llm.support.files import (
    MANIFEST_FILE,
    create_output_folder,
    new_file,
    open_file,
)
from quaybook.llm.support.groups import with_group_minimum
from quaybook.llm.support.tasks import (
    SLICE_BYTES,
    map_batches,
    iter_text_slices,
    to_utf8_bytes,
)
from quaybook.sources.scratch import materialize
from quaybook.sources.storage import join

RESPONSE, REVISIT = "response", "revisit"
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY_SCHEMA = "path string, offset long, length long, fields map<string,string>, payload binary, damage string"
_BYTES_PER_ENTRY = 500

log = logging.getLogger(__name__)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**30,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html`, each as a separate gzip member.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls last) is stored
    as a response, and the rest, including exact duplicates of that row, as revisit records. A null html becomes
    an empty payload, a null or empty url becomes `about:blank`, and invalid URI characters are
    percent-encoded. Task retries are idempotent: they write the same files under the same names.

    Args:
        folder: a new or empty folder accessible to all executors.
        file_bytes: the target file size. A file rolls over after the record that reaches this size.
        captured_at: the capture timestamp for all records, in UTC.

    Returns:
        The manifest, written to the folder once all files are complete: `path`, `n_records`, `n_bytes`.
    """
    output_uri = create_output_folder(pages.sparkSession, folder)
    warc_date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    df = pages.select(
        F.col("page_id").cast("long"), "url", to_utf8_bytes("html").alias("payload")
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    df = with_group_minimum(df, "digest", "page_id", "first_id", spread_by="page_id")
    salted_window = Window.partitionBy("digest", "group_salt").orderBy(
        F.asc_nulls_last("page_id"), "url"
    )
    df = df.withColumn("copy", F.row_number().over(salted_window))
    is_first = F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("copy") == 1)
    is_revisit = ~is_first & (F.length("payload") >= min_revisit_bytes)
    df = df.select(
        "page_id",
        "url",
        "digest",
        "first_id",
        "copy",
        is_revisit.alias("revisits"),
        "payload",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        members = (
            gzip.compress(_record(*page, warc_date), compresslevel=6, mtime=0)
            for columns in iter_text_slices(batches)
            for page in zip(*(column.to_pylist() for column in columns))
        )
        for file_index, first_member in enumerate(members):
            path = join(
                output_uri,
                f"part-{TaskContext.get().partitionId():06d}-{file_index:05d}.warc.gz",
            )
            n_records = n_bytes = 0
            with new_file(path) as stream:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                    if n_bytes >= file_bytes:
                        break
            yield [[path], [n_records], [n_bytes]]

    map_batches(
        df, write_partition, "path string, n_records long, n_bytes long"
    ).write.parquet(join(folder, MANIFEST_FILE))
    return pages.sparkSession.read.parquet(join(folder, MANIFEST_FILE))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc` and `.warc.gz` file in a folder."""
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(F.col("_metadata.file_path").alias("path"))


def read_archives(
    files: DataFrame, *, max_record_bytes: int = 2**29, split_bytes: int = 2**31
) -> DataFrame:
    """Stream each distinct `path` URI through a small buffer, recovering the records after any corrupt range.

    A valid record passes its gzip checksum, has a version line and the required fields, and matches its declared
    length and block digest. Anything else is reported as a corrupt range, as is a record or gzip member larger than
    `max_record_bytes`. Null paths are ignored; a file that cannot be opened raises an error.

    Args:
        split_bytes: larger files are split across tasks, at the cost of reading them twice. Does not affect the result.

    Returns:
        One row per record or corrupt range, with `path`, `offset` and `length`. Records have `fields`, with lowercase
        keys, and a `payload`. Corrupt ranges instead report the failed check in `damage`, and are logged.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
        rows, buffered_bytes = [], 0
        for path, start, stop in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with open_file(path) as file:
                for entry in warc.recover_records(file, max_record_bytes, start, stop):
                    if isinstance(entry, warc.CorruptRange):
                        log.warning(
                            "%s: skipped %d bytes at %d: %s",
                            path,
                            entry.length,
                            entry.offset,
                            entry.reason,
                        )
                        rows.append(
                            (path, entry.offset, entry.length, None, None, entry.reason)
                        )
                    else:
                        rows.append(
                            (
                                path,
                                entry.offset,
                                entry.length,
                                entry.fields,
                                entry.payload,
                                None,
                            )
                        )
                        buffered_bytes += len(entry.block)
                    if buffered_bytes + _BYTES_PER_ENTRY * len(rows) >= SLICE_BYTES:
                        yield map(list, zip(*rows))
                        rows, buffered_bytes = [], 0
        if rows:
            yield map(list, zip(*rows))

    return map_batches(
        split_into_byte_ranges(files, split_bytes, max_record_bytes),
        read_partition,
        _ENTRY_SCHEMA,
    )


def index_pages(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `read_archives` into a page index and corrupt ranges, scanning the files once.

    Returns:
        Pages: `page_id`, `payload_bytes`, `payload_digest` (SHA-256), `record_type` and `refers_to`. A revisit
        takes its size, digest and `refers_to` from the referenced response; they are null if that is missing.
        Corrupt ranges: `path`, `offset`, `length` and `damage`.
    """
    fields = F.col("fields")
    record_type = fields["warc-type"]
    page_id = fields["page-id"].try_cast("long")
    response = F.struct(
        page_id.alias("page_id"),
        F.length("payload").cast("long").alias("size"),
        F.sha2("payload", 256).alias("digest"),
    )
    entry_metadata = materialize(
        entries.select(
            page_id.alias("page_id"),
            record_type.alias("record_type"),
            F.when(record_type == REVISIT, fields["warc-refers-to"])
            .otherwise(fields["warc-record-id"])
            .alias("id"),
            F.when(record_type == RESPONSE, response).alias("own"),
            F.xxhash64("path", "offset").alias("place"),
            F.when(
                F.col("damage").isNotNull(),
                F.struct("path", "offset", "length", "damage"),
            ).alias("gap"),
        )
    )
    records = entry_metadata.filter(F.col("record_type").isin(RESPONSE, REVISIT))
    pages = with_group_minimum(
        records, "id", "own", "response", spread_by="place"
    ).select(
        "page_id",
        F.col("response.size").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == REVISIT, F.col("response.page_id")).alias(
            "refers_to"
        ),
    )
    return pages, entry_metadata.filter(F.col("gap").isNotNull()).select("gap.*")


def _record(
    page_id: int | None,
    url: str | None,
    digest: str,
    first_id: int | None,
    copy_number: int,
    is_revisit: bool,
    payload: bytes,
    warc_date: str,
) -> bytes:
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, digest, copy_number),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(first_id, digest, 1),
        }
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc.serialize_record(
        fields, headers.encode() + (b"" if is_revisit else payload)
    )


def _record_id(page_id: int | None, digest: str, copy_number: int) -> str:
    """Derive a deterministic id from the content, so a revisit can reference a response written by another task."""
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}/{copy_number}').urn}>"
    )
