"""Run this package's Python code on executors, whether or not it is installed there."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.runtime import storage
from landfall.runtime.scratch import create_scratch_dir

Batches = Iterator[pa.RecordBatch]

# A task holds several copies of a batch outside the JVM heap. With Spark's 64 MB default, long
# strings can use hundreds of MB per core.
BATCH_BYTES = 4 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors. If it was loaded from an archive, they already have it."""
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        path = f"{create_scratch_dir(spark, 'code')}/landfall-tasks.zip"
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`.

    Sets the session's Arrow batch size to `BATCH_BYTES` unless it is already configured.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    ship_package(spark)
    return df.mapInArrow(func, schema)
