"""Split large WARC files into byte ranges that can be read in parallel with the same result as a sequential read.

A task that starts mid-file resyncs to the next record as it would after corruption, but that record may belong to an
archive nested in a payload. Each split is therefore probed first, and a boundary is placed only at an offset that
the previous range is known to reach.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.llm.formats import warc
from quaybook.llm.support.files import open_file
from quaybook.llm.support.tasks import map_batches, map_groups
from quaybook.session import get_shuffle_partitions
from quaybook.sources.scratch import materialize, materialize_with_metric

_BYTE_RANGE_SCHEMA = "path string, start long, stop long"

# Maximum number of sync points recorded per probe. If none matches, the rest of the file is not split.
_MAX_SYNC_POINTS = 64


def split_into_byte_ranges(
    files_df: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Return (`path`, `start`, `stop`) ranges that cover each distinct file once, spread evenly across partitions."""
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    num_partitions = get_shuffle_partitions(files_df.sparkSession)
    paths_df = (
        files_df.select("path").dropna().repartition(num_partitions, "path").distinct()
    )
    ranges_df, max_size = materialize_with_metric(
        map_batches(paths_df, _whole_file_ranges, _BYTE_RANGE_SCHEMA), F.max("stop")
    )
    if max_size > split_bytes:
        is_large = F.col("stop") > split_bytes
        start_offsets = F.explode(
            F.sequence("start", F.col("stop") - 1, F.lit(split_bytes))
        )
        splits_df = ranges_df.filter(is_large).select(
            "path", start_offsets.alias("start")
        )
        probes_df = map_batches(
            splits_df.repartitionByRange(num_partitions, "path", "start"),
            lambda batches: _probe_splits(batches, split_bytes, max_record_bytes),
            "path string, start long, footholds array<long>, handover long, size long",
        )
        resolved_df = map_groups(
            probes_df,
            ["path"],
            lambda probes: _resolve_split_boundaries(probes, split_bytes),
            _BYTE_RANGE_SCHEMA,
        )
        ranges_df = materialize(ranges_df.filter(~is_large).union(resolved_df))
    return ranges_df.repartitionByRange(num_partitions, "path", "start")


def _whole_file_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            yield [[path], [0], [file.size()]]


def _probe_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int, max_record_bytes: int
) -> Iterator[list]:
    """Yield each split's sync points (where reading started or resumed after corruption) and its end offset."""
    for path, start in (row.values() for batch in batches for row in batch.to_pylist()):
        sync_points, end_offset = [start], start
        with open_file(path) as file:
            for entry in warc.recover_records(
                file, max_record_bytes, start, start + split_bytes
            ):
                end_offset = entry.offset + entry.length
                if (
                    isinstance(entry, warc.CorruptRange)
                    and len(sync_points) < _MAX_SYNC_POINTS
                ):
                    sync_points.append(end_offset)
            yield [[path], [start], [sync_points], [end_offset], [file.size()]]


def _resolve_split_boundaries(probes: pa.Table, split_bytes: int) -> list[list]:
    """Chain one file's probes into byte ranges. Two reads that reach the same offset are identical from there on."""
    probes_by_split = {
        probe["start"] // split_bytes: probe for probe in probes.to_pylist()
    }
    boundaries = [0]
    path = probes_by_split[0]["path"]
    file_size = probes_by_split[0]["size"]
    while boundaries[-1] < file_size:
        probe = probes_by_split[boundaries[-1] // split_bytes]
        boundaries.append(
            probe["handover"] if boundaries[-1] in probe["footholds"] else file_size
        )
    return [[path] * (len(boundaries) - 1), boundaries[:-1], boundaries[1:]]
