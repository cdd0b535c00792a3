"""Lake maintenance: compact small files and move misplaced records to the correct partition.

Both jobs overwrite the partitions they read from, so they stage rows with `Lake.prepare_rewrite`
and can be safely interrupted at any point. Rerunning an interrupted job completes it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    month,
    pmod,
    when,
    xxhash64,
    year,
)

from landfall.operators.joins import broadcast_if_small, join_null_safe
from landfall.operators.shaping import create_literal_df, union_all
from landfall.plans.cleaning import is_loadable
from landfall.plans.lake import DAY_PARTITION_COLUMNS, Lake
from landfall.plans.recovery import announce, load_announced
from landfall.plans.warehouse import Warehouse
from landfall.quality.checks import sum_or_zero
from landfall.runtime.sizes import get_task_count

SMALL_FILE_BYTES = 64 * 1024 * 1024


def compact(lake: Lake, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
    """Compact partitions until none has more than one file smaller than `small_file_bytes`.

    Merged rows compress better, so one pass may leave small files. Each pass reduces the file count.
    """
    lake.finish_rewrite()
    while repartition_fn := prepare_compaction(lake, small_file_bytes):
        lake.finish_rewrite(repartition_fn)


def prepare_compaction(
    lake: Lake, small_file_bytes: int
) -> Callable[[DataFrame], DataFrame] | None:
    """Stage the partitions to compact and return a repartition function, or None if there are none."""
    partitions = lake.arrivals.files().groupBy(*DAY_PARTITION_COLUMNS)
    file_stats = partitions.agg(
        count("*").alias("files"),
        count_if(col("bytes") < small_file_bytes).alias("small_files"),
        F.sum("bytes").alias("bytes"),
    )
    target_file_bytes = 2 * small_file_bytes
    target_file_count = least(floor(col("bytes") / target_file_bytes), col("files") - 1)
    plan = file_stats.filter(col("small_files") > 1).withColumn(
        "wanted", greatest(target_file_count, lit(1))
    )
    to_compact = plan.collect()
    if not to_compact:
        return None
    lake.prepare_rewrite(
        lake.arrivals.read([row[: len(DAY_PARTITION_COLUMNS)] for row in to_compact])
    )
    targets = create_literal_df(lake.spark, to_compact, plan.schema).select(
        *DAY_PARTITION_COLUMNS, "wanted"
    )
    task_count = max(
        get_task_count(lake.spark), sum(row.wanted - 1 for row in to_compact)
    )

    def repartition_for_write(df: DataFrame) -> DataFrame:
        file_bucket = pmod(xxhash64("source_file", "source_row"), col("wanted"))
        joined = join_null_safe(df, broadcast_if_small(targets), DAY_PARTITION_COLUMNS)
        return joined.repartition(task_count, *DAY_PARTITION_COLUMNS, file_bucket)

    return repartition_for_write


def relocate_misplaced_arrivals(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Move arrivals delivered under the wrong month to the partition for their arrival date.

    Days that gain rows are reloaded, and partitions that only lose rows have their rejects
    replaced. Returns each partition changed by this run, with `moved_out` and `moved_in` counts.
    """
    lake.finish_rewrite()
    target_partition = {
        "year": coalesce(year("arrival_date"), "year"),
        "month": coalesce(month("arrival_date"), "month"),
    }
    counts = (
        lake.arrivals.read().groupBy(*DAY_PARTITION_COLUMNS, "arrival_date").count()
    )
    misplaced_count = when(
        col("arrival_date").isNotNull() & ~is_loadable(), col("count")
    )
    outgoing = counts.withColumn("moved_out", misplaced_count)
    incoming = (
        counts.withColumn("moved_in", misplaced_count)
        .withColumns(target_partition)
        .drop("count")
    )
    sums = [
        sum_or_zero(col(name)).alias(name)
        for name in ("moved_out", "moved_in", "count")
    ]
    plan = union_all([outgoing, incoming]).groupBy(*DAY_PARTITION_COLUMNS).agg(*sums)
    moves = plan.filter("moved_out + moved_in > 0").collect()
    if moves:
        new_partition_counts = {
            row[:3]: row["count"] - row.moved_out + row.moved_in for row in moves
        }
        announce(warehouse, new_partition_counts)
        emptied_partitions = [
            partition
            for partition, row_count in new_partition_counts.items()
            if not row_count
        ]
        lake.prepare_rewrite(
            lake.arrivals.read(new_partition_counts).withColumns(target_partition),
            emptied_partitions,
        )
        lake.finish_rewrite()
    load_announced(lake, warehouse)
    return create_literal_df(lake.spark, moves, plan.schema).drop("count")
