"""A streaming job that maintains the latest temperature for each domestic city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nanvl, row_number
from pyspark.sql.streaming import DataStreamWriter

from landfall.plans.cleaning import filter_domestic_readings
from landfall.schemas import BIGINT, DATE, DOUBLE, TEXT, schema_of
from landfall.sources.tables import Table, TableSpec
from landfall.streaming.plumbing import for_each_batch, merge_once

CURRENT_TEMPERATURES = TableSpec(
    "current_temperatures",
    schema_of(city=TEXT, dt=DATE, average_temperature=DOUBLE, readings=BIGINT),
)


def write_current_temperatures(
    readings_df: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Maintain each city's latest date, with that date's reading count and minimum temperature.

    Readings may arrive out of order. The table itself serves as the state, with one row per city;
    a streaming aggregation would have to keep state for every city and date ever seen.
    """
    domestic_df = filter_domestic_readings(readings_df).select(
        "city",
        "dt",
        nanvl("average_temperature", lit(None)).alias("average_temperature"),
        lit(1).alias("readings"),
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        merge_once(
            table,
            lambda: _get_latest_per_city(batch_df.unionByName(table.read())),
            checkpoint,
            batch_id,
        )

    table.create_if_missing()
    return for_each_batch(domestic_df, checkpoint, upsert)


def _get_latest_per_city(readings_df: DataFrame) -> DataFrame:
    daily_df = readings_df.groupBy("city", "dt").agg(
        F.min("average_temperature").alias("average_temperature"),
        F.sum("readings").alias("readings"),
    )
    recency_rank = row_number().over(Window.partitionBy("city").orderBy(desc("dt")))
    return (
        daily_df.withColumn("recency", recency_rank)
        .filter(col("recency") == 1)
        .drop("recency")
    )
