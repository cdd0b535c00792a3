"""Streaming jobs that maintain tables derived from raw arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamWriter

from landfall.analytics.common import count_arrivals
from landfall.functions.dates import year_month
from landfall.operators.joins import join_lookup, join_null_safe
from landfall.operators.ranking import top_k_per_key
from landfall.plans.cleaning import clean, is_loadable
from landfall.plans.facts import with_rejection_reason
from landfall.plans.lake import DAY_PARTITION_COLUMNS, Lake
from landfall.runtime.concurrency import run_concurrently
from landfall.runtime.scratch import materialize, temporary_folder
from landfall.schemas import BIGINT, CLEAN_ARRIVALS, DATE, INT, TEXT, schema_of
from landfall.sources.tables import Table, TableSpec
from landfall.streaming.plumbing import for_each_batch, merge_once

DAILY_PORT_COUNTS = TableSpec(
    "daily_port_counts",
    schema_of(arrival_date=DATE, port_code=TEXT, arrivals=BIGINT, air_arrivals=BIGINT),
    partition_by=("arrival_month",),
    generated={"arrival_month": lambda: year_month(col("arrival_date"))},
)
LEADING_COUNTRIES = TableSpec(
    "leading_countries",
    schema_of(year=INT, month=INT, country=TEXT, position=INT, arrivals=BIGINT),
)
STATUS_COUNTS = TableSpec(
    "status_counts", schema_of(year=INT, month=INT, status=TEXT, row_count=BIGINT)
)
QUARANTINE = TableSpec(
    "quarantine",
    schema_of(CLEAN_ARRIVALS, status=TEXT, batch=INT),
    partition_by=("batch",),
)
STATUS_OK = "ok"

_READ_TASKS_PER_FILE = 16


def write_to_lake(raw_df: DataFrame, lake: Lake, checkpoint: str) -> DataStreamWriter:
    """Clean arrivals and append them to the lake, exactly once thanks to the sink's commit log.

    Each output file holds one day's rows from a fixed number of read tasks. This avoids small
    files while still splitting a skewed day, which a stream cannot do after the shuffle.
    """
    task_group = floor(spark_partition_id() / _READ_TASKS_PER_FILE)
    repartitioned_df = clean(raw_df, task_group.alias("readers")).repartition(
        *DAY_PARTITION_COLUMNS, "readers"
    )
    writer = (
        repartitioned_df.drop("readers")
        .writeStream.format("parquet")
        .partitionBy(*DAY_PARTITION_COLUMNS)
    )
    return writer.options(path=lake.arrivals.path, checkpointLocation=checkpoint)


def write_daily_port_counts(
    raw_df: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Maintain a `DAILY_PORT_COUNTS` table, counting late records under their arrival date.

    Totals are kept in streaming state. Each batch rewrites only the months with updated totals.
    """
    dated_df = clean(raw_df).filter(col("arrival_date").isNotNull())
    key_columns = ["arrival_date", "port_code"]
    totals_df = dated_df.groupBy(*key_columns).agg(
        count("*").alias("arrivals"),
        count_if(col("mode") == "Air").alias("air_arrivals"),
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(table.spark, "updates") as temp_dir:
            updates_df = materialize(batch_df, temp_dir, table.spark)

            def merge_updates() -> DataFrame:
                months = (
                    updates_df.select(year_month(col("arrival_date")))
                    .distinct()
                    .collect()
                )
                unchanged_df = join_null_safe(
                    table.read(months), updates_df, key_columns, "left_anti"
                )
                return unchanged_df.unionByName(updates_df)

            merge_once(table, merge_updates, checkpoint, batch_id)

    table.create_if_missing()
    return for_each_batch(totals_df, checkpoint, upsert, "update")


def write_leading_countries(
    raw_df: DataFrame,
    countries_df: DataFrame,
    ports_df: DataFrame,
    table: Table,
    checkpoint: str,
    limit: int = 10,
) -> DataStreamWriter:
    """Maintain a `LEADING_COUNTRIES` table. Codes that share a country name are counted together.

    Streaming state holds one total per month and country. Totals are re-ranked after each batch.
    """
    matched_df = join_lookup(
        clean(raw_df).filter(is_loadable()), countries_df, "country_code"
    )
    matched_df = join_lookup(
        matched_df, ports_df.select("port_code"), "port_code", "left_semi"
    )

    def write_rankings(batch_df: DataFrame, _: int) -> None:
        table.overwrite(
            top_k_per_key(batch_df, ["year", "month"], "arrivals", ["country"], limit)
        )

    table.create_if_missing()
    totals_df = count_arrivals(matched_df, "year", "month", "country")
    return for_each_batch(totals_df, checkpoint, write_rankings, "complete")


def monitor_quality(
    raw_df: DataFrame,
    countries_df: DataFrame,
    ports_df: DataFrame,
    counts_table: Table,
    quarantine_table: Table,
    checkpoint: str,
) -> DataStreamWriter:
    """Maintain `STATUS_COUNTS` per monthly delivery, and write rejected rows to `QUARANTINE`.

    Each batch overwrites its own quarantine partition, so replays are idempotent.
    """
    status = coalesce("reason", lit(STATUS_OK))
    status_df = with_rejection_reason(clean(raw_df), countries_df, ports_df).withColumn(
        "status", status
    )
    key_columns = ["year", "month", "status"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_counts() -> DataFrame:
            combined_df = batch_df.select(
                *key_columns, lit(1).alias("row_count")
            ).unionByName(counts_table.read())
            return combined_df.groupBy(*key_columns).agg(
                F.sum("row_count").alias("row_count")
            )

        rejected_df = batch_df.filter(col("status") != STATUS_OK).withColumn(
            "batch", lit(batch_id)
        )
        writes = [
            lambda: quarantine_table.overwrite(rejected_df, within=(batch_id,)),
            lambda: merge_once(counts_table, merge_counts, checkpoint, batch_id),
        ]
        run_concurrently(counts_table.spark, writes)

    counts_table.create_if_missing()
    quarantine_table.create_if_missing()
    return for_each_batch(status_df, checkpoint, process_batch)
