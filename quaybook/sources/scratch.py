"""Intermediate data, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

Nothing is pinned to an executor, so losing one costs only the tasks that it was running.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quaybook.settings import SettingsError
from quaybook.sources.storage import join

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise SettingsError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return _get_process_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return join(get_scratch_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage. Use for results that are read more than once."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(df.sparkSession))
    return df.checkpoint()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and compute an aggregate metric in the same pass. A null metric is returned as 0."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.coalesce(metric, F.lit(0)).alias("measure"))
    )
    return materialized_df, observation.get["measure"]


@cache
def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="quaybook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
