"""Batch jobs exposed as queries over an input directory.

Each query runs its job against a fresh scratch lake or warehouse and returns the stored result.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_distinct, lit, when

from landfall.defaults import FIRST_MONTH, REPORT_MONTH, RUN_DATE, YEAR
from landfall.functions import dates
from landfall.operators.joins import join_lookup
from landfall.operators.shaping import union_all
from landfall.periods import Period
from landfall.plans import ingestion
from landfall.plans.build import build
from landfall.plans.cleaning import REQUIRED_COLUMNS, clean
from landfall.plans.dimension_loading import DimensionLoader
from landfall.plans.dimensions import compute_first_seen
from landfall.plans.lake import DAY_PARTITION_COLUMNS, Lake
from landfall.plans.sandbox import (
    open_direct_load,
    create_scratch_lake,
    create_scratch_warehouse,
)
from landfall.plans.warehouse import Warehouse, get_table_sizes
from landfall.quality.checks import CheckFailed, sum_or_zero
from landfall.runtime.scratch import materialize, create_scratch_dir
from landfall.sources.inputs import Inputs

log = logging.getLogger(__name__)


def _build_arrivals_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_scratch_lake(spark)
    lake.write_arrivals(
        Inputs(spark, data_dir).read_checked("raw_arrivals", REQUIRED_COLUMNS)
    )
    return lake


def _prepare_lake_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, Warehouse]:
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    lake.extract(inputs)
    warehouse = create_scratch_warehouse(inputs)
    warehouse.bootstrap(inputs, lake)
    return lake, warehouse


def _build_dimension_loader(
    inputs: Inputs, staged_inputs: list[str], *keys: list[str]
) -> DimensionLoader:
    first_seen_df = materialize(
        compute_first_seen(clean(inputs.read("raw_arrivals")), *keys)
    )
    return DimensionLoader(
        create_scratch_warehouse(inputs, *staged_inputs), first_seen_df
    )


def _with_port_code(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    primary_key, port_id_col, *attribute_cols = rows.columns
    joined = join_lookup(
        rows, warehouse.ports.read().select("port_id", "port_code"), port_id_col
    )
    return joined.select(primary_key, port_id_col, "port_code", *attribute_cols)


def extract_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three lake datasets and return a summary of each."""
    lake = create_scratch_lake(spark)
    lake.extract(Inputs(spark, data_dir))
    return lake.summary()


def clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw arrivals, write them to the lake and read them back."""
    return _build_arrivals_lake(spark, data_dir).arrivals.read()


def sas_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw SAS arrival and departure dates with their midnight timestamps (no time zone)."""
    return (
        Inputs(spark, data_dir)
        .read("raw_arrivals")
        .select(
            "admnum",
            "arrdate",
            dates.sas_timestamp(col("arrdate")).alias("arrival_ts"),
            "depdate",
            dates.sas_timestamp(col("depdate")).alias("departure_ts"),
        )
    )


def scan_day_partition(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Write all arrivals to the lake, then read a single day's partition."""
    return _build_arrivals_lake(spark, data_dir).read_day(day)


def ingest_sas_files(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Ingest a year's monthly SAS7BDAT files and return statistics for each lake partition."""
    lake = create_scratch_lake(spark)
    ingestion.ingest_files(Inputs(spark, data_dir).read("arrival_files"), year, lake)
    partitions = lake.arrivals.read().groupBy(*DAY_PARTITION_COLUMNS)
    return partitions.agg(
        count("*").alias("arrivals"),
        count_distinct("port_code").alias("ports"),
        count("departure_date").alias("departed"),
    )


def latest_city_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the snapshot of the latest readings for each US city."""
    lake = create_scratch_lake(spark)
    lake.write_city_temperatures(
        Inputs(spark, data_dir).read_checked("city_temperatures")
    )
    return lake.city_temperatures.read()


def latest_country_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the snapshot of the latest readings for each country."""
    lake = create_scratch_lake(spark)
    lake.write_country_temperatures(
        Inputs(spark, data_dir).read_checked("country_temperatures")
    )
    return lake.country_temperatures.read()


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the same warehouse twice and return the size of each model and staging table."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    lake.extract_temperatures(inputs)
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    for _ in range(2):
        warehouse.bootstrap(inputs, lake)
    return get_table_sizes(
        [*warehouse.model, warehouse.staged_day, *warehouse.staging.values()]
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, year: int = YEAR, month: int = REPORT_MONTH
) -> DataFrame:
    """Run the pipeline from raw inputs to reports and return row and arrival counts per table."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    period = Period.of_month(year, month)
    reports = build(
        Inputs(spark, data_dir), create_scratch_lake(spark), warehouse, period
    )
    is_arrival_table = col("table_name").isin(
        warehouse.facts.spec.name, warehouse.rejects.spec.name
    )
    table_sizes = get_table_sizes([*warehouse.model, warehouse.rejects]).select(
        "table_name",
        "row_count",
        when(is_arrival_table, col("row_count")).alias("arrivals"),
    )
    report_sizes = [
        report.read().select(
            lit(report.spec.name).alias("table_name"),
            count("*").alias("row_count"),
            sum_or_zero(col("count")).alias("arrivals"),
        )
        for report in reports
    ]
    return union_all([table_sizes, *report_sizes])


def load_dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the country dimension for all days."""
    staged_inputs = ["countries", "country_temperatures"]
    loader = _build_dimension_loader(
        Inputs(spark, data_dir), staged_inputs, ["country_code"]
    )
    loader.countries()
    return loader.warehouse.countries.read()


def load_dim_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the port dimension for all days."""
    staged_inputs = ["ports", "city_temperatures"]
    loader = _build_dimension_loader(
        Inputs(spark, data_dir), staged_inputs, ["port_code"]
    )
    loader.ports()
    return loader.warehouse.ports.read()


def load_dim_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airport dimension for all days and return it with port codes."""
    loader = _build_dimension_loader(
        Inputs(spark, data_dir), ["ports", "airports"], ["port_code"]
    )
    loader.ports()
    loader.airports()
    return _with_port_code(loader.warehouse.airports.read(), loader.warehouse)


def load_dim_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the demographics dimension for all days and return it with port codes."""
    loader = _build_dimension_loader(
        Inputs(spark, data_dir), ["ports", "demographics"], ["port_code"]
    )
    loader.ports()
    loader.demographics()
    return _with_port_code(loader.warehouse.demographics.read(), loader.warehouse)


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the time dimension for all days."""
    loader = _build_dimension_loader(
        Inputs(spark, data_dir), [], ["arrival_date"], ["departure_date"]
    )
    loader.days()
    return loader.warehouse.time.read()


def load_fact_immigration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table for all days and return it with country and port codes."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, "countries", "ports")
    with open_direct_load(inputs, warehouse) as load:
        load.dimensions.load_fact_parents()
        load.store_facts()
    facts = warehouse.facts.read()
    joined = join_lookup(facts, warehouse.countries.read(), "country_id")
    joined = join_lookup(joined, warehouse.ports.read(), "port_id")
    return joined.select(
        *facts.columns[:3], "country_code", "port_code", *facts.columns[3:]
    )


def rejected_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all days and return the quarantined arrivals with their rejection reasons."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, "countries", "ports")
    with open_direct_load(inputs, warehouse) as load:
        load.dimensions.load_fact_parents()
        load.store_rejects()
    return warehouse.rejects.read()
