"""The data lake: cleaned arrivals partitioned by day, and two temperature snapshots."""

import logging
from collections.abc import Callable, Collection, Iterable
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    isnull,
    lit,
    spark_partition_id,
)

from landfall import schemas
from landfall.operators.shaping import create_literal_df, union_all
from landfall.plans import cleaning
from landfall.runtime import storage
from landfall.runtime.concurrency import run_concurrently
from landfall.runtime.scratch import materialize, temporary_folder
from landfall.schemas import INT, schema_of
from landfall.sources.inputs import Inputs
from landfall.sources.tables import Partition, Table, TableSpec, row_position

log = logging.getLogger(__name__)

DAY_PARTITION_COLUMNS = ("year", "month", "arrival_day")
PARTITION_SCHEMA = schema_of(**dict.fromkeys(DAY_PARTITION_COLUMNS, INT))

ARRIVALS = TableSpec("immigration_data", schemas.CLEAN_ARRIVALS, DAY_PARTITION_COLUMNS)
CITY_SNAPSHOT = TableSpec(
    "us_city_temperature_data", schema_of(schemas.CITY_TEMPERATURES, rank=INT)
)
COUNTRY_SNAPSHOT = TableSpec(
    "country_temperature_data", schema_of(schemas.COUNTRY_TEMPERATURES, rank=INT)
)

# Tables that a rewrite stages before modifying the lake, and marker files that track its progress.
_REWRITTEN_ROWS = TableSpec("rewrite/rows", schemas.CLEAN_ARRIVALS)
_EMPTIED_PARTITIONS = TableSpec("rewrite/emptied", PARTITION_SCHEMA)
_SAVED = f"{_REWRITTEN_ROWS.name}/_SAVED"
_PUBLISHED = f"{_EMPTIED_PARTITIONS.name}/_PUBLISHED"


def dates_to_partitions(days: Iterable[date]) -> list[Partition]:
    """Convert dates to (year, month, day) lake partitions."""
    return [(day.year, day.month, day.day) for day in days]


def partitions_to_dates(partitions: Iterable[Partition]) -> list[date]:
    """Convert `partitions` to dates, skipping any that are not a valid date."""
    dates = []
    for partition in partitions:
        with suppress(TypeError, ValueError):
            dates.append(date(*partition))
    return dates


def partitions_to_df(spark: SparkSession, partitions: Iterable[Partition]) -> DataFrame:
    """Build a DataFrame of partition values, coalesced so it is written as a single file."""
    return create_literal_df(spark, list(partitions), PARTITION_SCHEMA).coalesce(1)


class Lake:
    """The three lake datasets under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.arrivals = Table(spark, root, ARRIVALS)
        self.city_temperatures = Table(spark, root, CITY_SNAPSHOT)
        self.country_temperatures = Table(spark, root, COUNTRY_SNAPSHOT)

    def extract(self, inputs: Inputs) -> None:
        """Write all three datasets. Nothing is written if an input lacks a required column."""
        raw_df = inputs.read_checked("raw_arrivals", cleaning.REQUIRED_COLUMNS)
        writes = [partial(self.write_arrivals, raw_df), *self._snapshot_writes(inputs)]
        run_concurrently(self.spark, writes)

    def extract_temperatures(self, inputs: Inputs) -> None:
        """Write only the two snapshots, for a lake whose arrivals are ingested separately."""
        run_concurrently(self.spark, self._snapshot_writes(inputs))

    def write_arrivals(self, raw_df: DataFrame, append: bool = False) -> int:
        """Clean and write raw arrivals, and return the number of rows with no date.

        Partitions present in `raw_df` are overwritten, so reruns are idempotent. This suits
        complete days or months; set `append` to add rows to existing partitions.
        """
        self.finish_rewrite()
        observation = Observation()
        rebalanced = cleaning.clean(raw_df).hint("rebalance", *DAY_PARTITION_COLUMNS)
        observed = rebalanced.observe(
            observation, count_if(isnull("arrival_day")).alias("undated")
        )
        write = self.arrivals.append if append else self.arrivals.replace_partitions
        write(observed, clustered=True)
        undated_count = observation.get["undated"]
        if undated_count:
            log.warning(
                "%d arrivals written to %s have no date",
                undated_count,
                self.arrivals.path,
            )
        return undated_count

    def prepare_rewrite(
        self, df: DataFrame, emptied_partitions: Collection[Partition] = ()
    ) -> None:
        """Stage `df`, read from the lake, as the new contents of the partitions it covers.

        Partition overwrite is not atomic, so an interruption could lose the only copy of a row.
        Once the rows are staged, publishing them with `finish_rewrite` is safe to retry.
        """
        self.arrivals.require_writable()
        self.require_settled()
        Table(self.spark, self.root, _REWRITTEN_ROWS).overwrite(df)
        emptied_df = partitions_to_df(self.spark, emptied_partitions)
        Table(self.spark, self.root, _EMPTIED_PARTITIONS).overwrite(emptied_df)
        storage.touch(self.spark, f"{self.root}/{_SAVED}")

    def finish_rewrite(
        self, repartition_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Publish the staged rewrite, if there is one. Every lake writer calls this first.

        `repartition_fn`, if given, distributes the rows (with `row_position`) across write tasks.
        """
        if not self._is_being_rewritten():
            return
        staged = Table(self.spark, self.root, _REWRITTEN_ROWS)
        df = (
            repartition_fn(staged.read(extra=row_position()))
            if repartition_fn
            else staged.read()
        )
        self.arrivals.replace_partitions(df, clustered=repartition_fn is not None)
        emptied_partitions = (
            Table(self.spark, self.root, _EMPTIED_PARTITIONS).read().collect()
        )
        self.arrivals.truncate_partitions(emptied_partitions)
        storage.touch(self.spark, f"{self.root}/{_PUBLISHED}")
        staged.truncate()

    def require_settled(self) -> None:
        """Raise if a rewrite is running or was interrupted, as partitions may be partially written."""
        if self._is_being_rewritten():
            raise ValueError(
                f"compacting or refiling {self.arrivals.path} has to finish first"
            )

    def write_city_temperatures(self, readings: DataFrame) -> None:
        """Overwrite the snapshot of the latest readings for each US city."""
        self._replace(
            self.city_temperatures, cleaning.latest_city_readings(readings), "city"
        )

    def write_country_temperatures(self, readings: DataFrame) -> None:
        """Overwrite the snapshot of the latest readings for each country."""
        latest = cleaning.latest_country_readings(readings)
        self._replace(self.country_temperatures, latest, "country")

    def read_day(self, day: date) -> DataFrame:
        """Read one day's arrivals without listing or scanning any other partition."""
        return self.arrivals.read(dates_to_partitions([day]))

    def summary(self) -> DataFrame:
        """Return the row count, distinct key count and date range of each dataset."""
        return union_all(
            [
                self._summarize(self.arrivals, DAY_PARTITION_COLUMNS, "arrival_date"),
                self._summarize(self.country_temperatures, ("country",), "dt"),
                self._summarize(self.city_temperatures, ("city",), "dt"),
            ]
        )

    def _is_being_rewritten(self) -> bool:
        marker_exists = partial(storage.exists, self.spark)
        return marker_exists(f"{self.root}/{_SAVED}") and not marker_exists(
            f"{self.root}/{_PUBLISHED}"
        )

    def _snapshot_writes(self, inputs: Inputs) -> list[Callable[[], None]]:
        return [
            partial(
                self.write_city_temperatures, inputs.read_checked("city_temperatures")
            ),
            partial(
                self.write_country_temperatures,
                inputs.read_checked("country_temperatures"),
            ),
        ]

    def _replace(self, snapshot: Table, df: DataFrame, sort_col: str) -> None:
        with temporary_folder(self.spark, "snapshot") as scratch_dir:
            # Materialize because a sort scans its input twice. The second sort key splits skewed values.
            materialized = materialize(df, scratch_dir).withColumn(
                "_origin", spark_partition_id()
            )
            snapshot.overwrite(materialized.orderBy(sort_col, "_origin"))

    @staticmethod
    def _summarize(table: Table, key: tuple[str, ...], date_col: str) -> DataFrame:
        df = table.read()
        per_key = df.groupBy(*key).agg(
            count("*").alias("rows"),
            F.min(date_col).alias("first"),
            F.max(date_col).alias("last"),
        )
        return per_key.select(
            lit(table.spec.name).alias("dataset"),
            coalesce(F.sum("rows"), lit(0)).alias("row_count"),
            count("*").alias("key_count"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
