"""Temporary lakes and warehouses, for runs whose tables need not outlive the Spark application."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from landfall.plans.cleaning import REQUIRED_COLUMNS, clean
from landfall.plans.lake import Lake
from landfall.plans.loading import Load
from landfall.plans.warehouse import Warehouse
from landfall.runtime.scratch import materialize, create_scratch_dir
from landfall.sources.inputs import Inputs
from landfall.sources.tables import row_position


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a scratch directory."""
    return Lake(spark, create_scratch_dir(spark, "lake"))


def create_scratch_warehouse(
    inputs: Inputs, *staged_inputs: str, country_key: str = "country"
) -> Warehouse:
    """Create an empty warehouse and stage only the static inputs named in `staged_inputs`."""
    warehouse = Warehouse(
        inputs.spark, create_scratch_dir(inputs.spark, "warehouse"), country_key
    )
    warehouse.stage(inputs, staged_inputs)
    return warehouse


def open_direct_load(
    inputs: Inputs, warehouse: Warehouse
) -> AbstractContextManager[Load]:
    """Open a load of all raw arrivals without writing a lake first.

    Fact ids are derived from row positions in Parquet files, so other formats are staged as Parquet.
    """
    raw_df = inputs.read_checked("raw_arrivals", REQUIRED_COLUMNS)
    if not inputs.is_parquet("raw_arrivals"):
        raw_df = materialize(raw_df.select(*REQUIRED_COLUMNS))
    return Load.of(warehouse, clean(raw_df, *row_position()), clustered=False)
