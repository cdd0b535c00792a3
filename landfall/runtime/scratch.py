"""Scratch directories on shared storage that survive executor loss.

Each scratch directory is created with a unique random name under the session's
`spark.checkpoint.dir`, and is deleted only by the run that created it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from landfall.runtime import storage
from landfall.runtime.concurrency import run_concurrently

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    folder = f"{get_scratch_root(spark)}/landfall-{label}-{uuid.uuid4().hex}"
    file_system, path = storage.resolve_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create an empty directory that is deleted when the `with` block exits."""
    folder = create_scratch_dir(spark, label)
    try:
        yield folder
    finally:
        file_system, path = storage.resolve_path(spark, folder)
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[None]:
    """Set a temporary default directory for `materialize`, deleted when the `with` block exits."""
    with temporary_folder(spark, label) as folder:
        token = _working_folder.set(folder)
        try:
            yield
        finally:
            _working_folder.reset(token)


def materialize(
    rows: DataFrame, folder: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table, under `folder` if given, and read it back.

    This truncates the lineage. The result survives executor loss and has size statistics for
    broadcast join planning. It is bound to `spark`, which defaults to the session of `rows`.
    """
    spark = spark or rows.sparkSession
    path = f"{folder or _working_folder.get() or create_scratch_dir(spark, 'table')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counted(
    rows: DataFrame, folder: str | None = None, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching `condition` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(observation, count_if(lit(condition)).alias("rows"))
    return materialize(observed_df, folder), observation.get["rows"]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
