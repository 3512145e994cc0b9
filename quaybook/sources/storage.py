"""Helpers for directories and small control files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Append path components to a base path or URL."""
    return "/".join([str(base_path).rstrip("/"), *parts])


class Storage:
    """File system operations that Spark's readers and writers do not provide. There is no delete operation."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop_conf = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, with scheme and host, so that it resolves identically on every node."""
        fs, hadoop_path = self._resolve(path)
        return (
            self._path_type(fs.makeQualified(hadoop_path).toString())
            .toUri()
            .toASCIIString()
        )

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def fingerprint(self, path: str) -> str | None:
        """Return a metadata fingerprint that changes on overwrite or append, or None if the path does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        summary = fs.getContentSummary(hadoop_path)
        modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified_at}"

    def make_folder(self, directory: str) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(directory)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to `target`, which must not already exist."""
        fs, hadoop_path = self._resolve(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path_type(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"no file at {path}")
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def _resolve(self, path: str):
        hadoop_path = self._path_type(str(path))
        return hadoop_path.getFileSystem(self._hadoop_conf), hadoop_path
