"""Direct file I/O from Spark tasks, on a shared folder or any filesystem that Arrow supports."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from quaybook.settings import SettingsError
from quaybook.sources.storage import Storage

MANIFEST_FILE = "manifest.parquet"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for task output and return its URI. Raise `FileExistsError` if it is not empty."""
    storage = Storage(spark)
    if storage.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(folder)
    return storage.uri(folder)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes a partial file."""
    file_system, path = FileSystem.from_uri(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read `path`, or `default_name` in $TOKENIZER_DIR. The bytes ship with tasks, so executors need no local copy."""
    if path:
        return Path(path).read_bytes()
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(
            f"name a vocabulary file, or set TOKENIZER_DIR to the folder that holds {default_name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name).read_bytes()
