"""Warehouse tables, initialization and SQL access."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from landfall.operators.shaping import create_literal_df, union_all
from landfall.plans import cleaning, model
from landfall.plans.lake import Lake
from landfall.runtime.concurrency import run_concurrently
from landfall.sources.inputs import Inputs
from landfall.sources.tables import Table

LOOKUPS = ("countries", "ports", "airports", "demographics")
COUNTRY_SPECS_BY_KEY = {
    "country": model.DIM_COUNTRIES,
    "country_code": replace(model.DIM_COUNTRIES, unique=(("country_code",),)),
}

_SNAPSHOT_BUILDERS = {
    "city_temperatures": cleaning.latest_city_readings,
    "country_temperatures": cleaning.latest_country_readings,
}


class Warehouse:
    """The model, staging and quarantine tables under `root`. Assumes one writer job at a time.

    `country_key` is the country dimension's natural key. With "country" (the name), a second code
    for an existing name is skipped and its arrivals are rejected. With "country_code" all codes
    load. `airport_key` is the airport lookup column that port codes are joined on.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        country_key: str = "country",
        airport_key: str = "ident",
    ):
        if country_key not in COUNTRY_SPECS_BY_KEY:
            raise ValueError(
                f"the country key must be one of {', '.join(COUNTRY_SPECS_BY_KEY)}"
            )
        self.spark = spark
        self.root = root.rstrip("/")
        self.country_key = country_key
        self.airport_key = airport_key
        make_table = partial(Table, spark, root)
        self.countries = make_table(COUNTRY_SPECS_BY_KEY[country_key])
        self.ports = make_table(model.DIM_PORTS)
        self.airports = make_table(model.DIM_AIRPORTS)
        self.demographics = make_table(model.DIM_DEMOGRAPHICS)
        self.time = make_table(model.DIM_TIME)
        self.facts = make_table(model.FACT_IMMIGRATION)
        dimensions = [
            self.countries,
            self.ports,
            self.airports,
            self.demographics,
            self.time,
        ]
        self.model = [*dimensions, self.facts]
        self.rejects = make_table(model.REJECTED_ARRIVALS)
        self.staged_day = make_table(model.STAGING_IMMIGRATION)
        self.staging = {
            name: make_table(spec) for name, spec in model.STATIC_STAGING.items()
        }
        self.tables = [
            *self.model,
            self.rejects,
            self.staged_day,
            *self.staging.values(),
        ]
        self.id_ranges = make_table(model.FACT_ID_RANGES)
        self.loaded = make_table(model.LOADED_PARTITIONS)
        self.announced = make_table(model.PENDING_PARTITIONS)

    def bootstrap(self, inputs: Inputs, lake: Lake) -> None:
        """Reset the warehouse: truncate its tables and stage the lookups and lake snapshots.

        All six inputs are opened first, so a missing input leaves the warehouse unchanged.
        """
        static_inputs = {name: inputs.read_checked(name) for name in LOOKUPS}
        static_inputs["city_temperatures"] = lake.city_temperatures.read()
        static_inputs["country_temperatures"] = lake.country_temperatures.read()
        writes = [
            partial(self.staging[name].overwrite, df)
            for name, df in static_inputs.items()
        ]
        control_tables = filter(
            Table.data_files, (self.id_ranges, self.loaded, self.announced)
        )
        tables_to_truncate = (
            *self.model,
            self.rejects,
            self.staged_day,
            *control_tables,
        )
        run_concurrently(
            self.spark, writes + [table.truncate for table in tables_to_truncate]
        )

    def stage(
        self, inputs: Inputs, names: Iterable[str] = tuple(model.STATIC_STAGING)
    ) -> None:
        """Overwrite the staging tables for the named static inputs, preserving loaded data.

        Missing tables are created empty, so this can also initialize a warehouse without a lake.
        """

        def stage_input(name: str) -> None:
            df = inputs.read_checked(name)
            self.staging[name].overwrite(
                _SNAPSHOT_BUILDERS[name](df) if name in _SNAPSHOT_BUILDERS else df
            )

        for table in self.tables:
            table.create_if_missing()
        run_concurrently(self.spark, [partial(stage_input, name) for name in names])

    def record_loaded(self, partitions: Iterable[Mapping[str, object]]) -> None:
        """Record the state of lake partitions whose facts and rejects have been written."""
        schema = self.loaded.spec.schema
        # Each append writes one file, so the file count serves as a load sequence number.
        load_metadata = {
            "load_no": len(self.loaded.create_if_missing().read().inputFiles())
        }
        rows = [
            [{**state, **load_metadata}[name] for name in schema.names]
            for state in partitions
        ]
        if rows:
            self.loaded.append(create_literal_df(self.spark, rows, schema).coalesce(1))

    def register_views(self, tables: Iterable[Table] | None = None) -> None:
        """Register `tables` (default: all) as temp views. Call again after a load to refresh."""
        for table in self.tables if tables is None else tables:
            table.read().createOrReplaceTempView(table.spec.name)

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run SQL against the current table contents. Use `:name` to bind a parameter."""
        tokens = set(re.findall(r"\w+", query.lower()))
        self.register_views(table for table in self.tables if table.spec.name in tokens)
        return self.spark.sql(query, parameters)


def get_table_sizes(tables: Iterable[Table]) -> DataFrame:
    """Return the `table_name`, `column_count` and stored `row_count` of each table."""
    return union_all(
        table.read().select(
            lit(table.spec.name).alias("table_name"),
            lit(len(table.spec.schema)).alias("column_count"),
            count("*").alias("row_count"),
        )
        for table in tables
    )
