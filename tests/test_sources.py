"""Test input table reads, table versioning and the checkpoint directory."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quaybook.settings import SettingsError
from quaybook.sources.scratch import CHECKPOINT_DIR, materialize, get_scratch_dir
from quaybook.sources.tables import MAX_LAYOUT_ROWS, MissingInputError, Tables
from quaybook.sources.versioned import VersionedTable
from tests.support import datasets
from tests.support.compare import assert_rows


def test_missing_location_column_is_read_as_null(spark, tmp_path):
    datasets.write(tmp_path, case_register=[{"case_no": "A1"}])
    path = tmp_path / "case_register.parquet"
    pq.write_table(pq.read_table(path).drop_columns("depot_quay"), path)
    assert_rows(
        Tables(spark, str(tmp_path)).register.select("case_no", "depot_quay"),
        [("A1", None)],
    )


def test_missing_and_unknown_table_errors_include_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="stock_rows"):
        Tables(spark, str(tmp_path)).require("stock_rows")
    with pytest.raises(SettingsError, match="stock_sheets"):
        Tables(spark, str(tmp_path), paths={"stock_sheets": "elsewhere"})


def test_oversized_location_table_is_rejected_not_truncated(spark, tmp_path):
    locations = [{"loc": f"place {i}"} for i in range(MAX_LAYOUT_ROWS + 1)]
    tables = Tables(spark, datasets.write(tmp_path, dim_location=locations))
    with pytest.raises(SettingsError, match="more than"):
        tables.register.count()


def test_retains_only_latest_backups(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), backups=2)
    for row_count in range(1, 6):
        table.write(spark.range(row_count, numPartitions=1))
    assert {version: table.read(version).count() for version in table.versions()} == {
        3: 3,
        4: 4,
        5: 5,
    }


def test_failed_write_preserves_current_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), backups=1)
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert table.read().count() == 3
    assert table.write(table.read().union(table.read())).count() == 6


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    def list_checkpoints() -> set[Path]:
        return set(Path(spark.conf.get(CHECKPOINT_DIR)).glob("*/rdd-*"))

    existing_checkpoints = list_checkpoints()
    df = materialize(spark.range(5))
    assert list_checkpoints() - existing_checkpoints
    assert df.count() == 5


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.conf, "get", lambda key, default: None)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(SettingsError, match=CHECKPOINT_DIR):
        get_scratch_dir(session)
