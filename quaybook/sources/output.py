"""Job outputs: tables written to a directory and temporary views registered in the session."""

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaybook.session import run_concurrently
from quaybook.settings import SettingsError
from quaybook.sources.scratch import new_scratch_path
from quaybook.sources.storage import Storage, join


class Output:
    """Writes each table to a subdirectory of the same name, so a rerun overwrites only those tables.

    Args:
        output_dir: output directory. If None, a new scratch directory named after `job_name` is used.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> None:
        self.spark = spark
        self.folder = (
            str(output_dir) if output_dir else new_scratch_path(spark, job_name)
        )

    def path(self, name: str) -> str:
        """Return the output path for a table or file."""
        return join(self.folder, name)

    def require_apart_from(self, data_dir: str) -> None:
        """Raise if the output directory is `data_dir`, so outputs cannot overwrite inputs of the same name."""
        storage = Storage(self.spark)
        if storage.uri(self.folder) == storage.uri(data_dir):
            raise SettingsError("the output folder must not be the data folder")

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write or overwrite a Parquet table and return it as read back from storage."""
        rows.write.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by) or None
        )
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.path(name))
            .to(rows.schema.toNullable())
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return them as read back from storage."""
        write_actions = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(
            zip(tables, run_concurrently(self.spark, *write_actions), strict=True)
        )

    def write_text(self, name: str, text: str) -> None:
        """Write or overwrite a small text file."""
        Storage(self.spark).write_text(self.path(name), text)

    def write_json(self, name: str, content: Mapping) -> None:
        """Write or overwrite a small JSON file."""
        self.write_text(
            name, json.dumps(content, indent=2, ensure_ascii=False, default=str) + "\n"
        )


def register_temp_views(**views: DataFrame) -> None:
    """Register each DataFrame as a temporary view named after its keyword argument."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
