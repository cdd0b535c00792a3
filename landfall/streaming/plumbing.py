"""Helpers to read a landing directory and apply micro-batches to Parquet tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from landfall.runtime import storage
from landfall.sources.tables import Table

# Spark ignores files more than `maxFileAge` older than the newest. This value disables the cutoff.
_UNLIMITED_FILE_AGE = f"{2**62}ms"


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Stream the Parquet files under `path`, reading at most `max_files` per micro-batch.

    A file deleted before it is read fails the stream, unless `skip_missing` is set.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    reader = reader.option("ignoreMissingFiles", skip_missing)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its ID to `batch_fn` at least once."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{checkpoint}/progress"
    )
    return writer.outputMode(mode).foreachBatch(batch_fn)


def merge_once(
    table: Table, merge_fn: Callable[[], DataFrame], checkpoint: str, batch_id: int
) -> None:
    """Idempotently overwrite `table`, or its affected partitions, with the result of `merge_fn`.

    `merge_fn` reads the target table, so running it twice for one batch would double-count that
    batch, and running it after a partial write would lose rows. Its result is therefore staged in
    the checkpoint directory first, and a replayed batch writes that staged result again.
    """
    spark = table.spark
    staging_path = f"{checkpoint}/merged/{table.spec.name}"
    marker_path = f"{staging_path}/_BATCH_{batch_id}"
    if not storage.exists(spark, marker_path):
        merge_fn().select(*table.spec.schema.names).write.mode("overwrite").parquet(
            staging_path
        )
        storage.touch(spark, marker_path)
    write_fn = table.replace_partitions if table.spec.partition_by else table.overwrite
    write_fn(spark.read.schema(table.spec.schema).parquet(staging_path))
