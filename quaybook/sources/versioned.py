"""A Parquet table that is fully overwritten on each write and retains previous versions as backups."""

from pyspark.sql import DataFrame, SparkSession

from quaybook.settings import MAX_BACKUPS
from quaybook.sources.storage import Storage, join

_SLOT = "slot-"
_MARKER = "_VERSION-"


class VersionedTable:
    """Rotates versions through a fixed number of subdirectories, overwriting the oldest.

    A version is committed by its marker file, which is written last. An interrupted write therefore
    leaves the previous version current, and a new version can be derived from it.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, backups: int = MAX_BACKUPS
    ) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = folder
        self._slots = [join(folder, f"{_SLOT}{index}") for index in range(backups + 1)]

    def versions(self) -> dict[int, str]:
        """Return the paths of committed versions, keyed by version number."""
        return {
            int(name.removeprefix(_MARKER)): join(self._folder, slot)
            for slot in self._storage.names(self._folder)
            if slot.startswith(_SLOT)
            for name in self._storage.names(join(self._folder, slot))
            if name.startswith(_MARKER)
        }

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        versions = self.versions()
        path = versions.get(max(versions, default=None) if version is None else version)
        if path is None:
            raise FileNotFoundError(f"no such version of the table in {self._folder}")
        return self._spark.read.parquet(path)

    def write(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write `rows` as the given version (the next by default) and read them back from storage."""
        versions = self.versions()
        version = version or max(versions, default=0) + 1
        version_by_path = {path: number for number, path in versions.items()}
        slot = versions.get(version) or min(
            self._slots, key=lambda path: version_by_path.get(path, 0)
        )
        rows.write.parquet(slot, mode="overwrite")
        self._storage.write_text(join(slot, f"{_MARKER}{version}"), "")
        return self._spark.read.schema(rows.schema).parquet(slot)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read a job's published table, either the latest version of a `VersionedTable` or plain Parquet."""
    names = Storage(spark).names(folder)
    if not names:
        raise FileNotFoundError(f"no published table at {folder}")
    is_versioned = any(name.startswith(_SLOT) for name in names)
    return (
        VersionedTable(spark, folder).read()
        if is_versioned
        else spark.read.parquet(str(folder))
    )
