"""Incremental warehouse loads triggered by new files in the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from landfall.plans.lake import PARTITION_SCHEMA, Lake
from landfall.plans.loading import load_partitions
from landfall.plans.warehouse import Warehouse
from landfall.streaming.plumbing import for_each_batch, read_landing


def sync_from_lake(
    lake: Lake, warehouse: Warehouse, checkpoint: str, max_files: int | None = None
) -> DataStreamWriter:
    """Fully reload and reconcile each daily partition that has new files.

    A batch only identifies the partitions to load; their rows are read from the lake. A day's data
    can therefore arrive late or across batches, and replays are idempotent. When codes share a
    country name, the first to arrive is kept, unless the warehouse keys countries by code.
    """

    def reload_partitions(batch_df: DataFrame, _: int) -> None:
        affected_partitions = batch_df.distinct().collect()
        load_partitions(
            lake, warehouse, [tuple(partition) for partition in affected_partitions]
        )

    # A file may be replaced before its batch runs; the replacement triggers the same day's reload.
    arrivals_path = lake.arrivals.create_if_missing().path
    stream_df = read_landing(
        lake.spark, arrivals_path, PARTITION_SCHEMA, max_files, skip_missing=True
    )
    return for_each_batch(stream_df, checkpoint, reload_partitions)
