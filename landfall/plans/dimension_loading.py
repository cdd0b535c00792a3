"""Incremental loading of the dimension members referenced by a batch of arrivals."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from landfall.operators.joins import join_single_partition
from landfall.operators.merging import find_new_rows, assign_keys_to_new_rows
from landfall.operators.shaping import create_literal_df
from landfall.plans import dimensions
from landfall.plans.warehouse import Warehouse
from landfall.runtime import storage
from landfall.runtime.concurrency import run_concurrently
from landfall.runtime.scratch import materialize_counted
from landfall.schemas import DATE, schema_of
from landfall.sources.tables import Table, fingerprint_scans


class DimensionLoader:
    """Inserts the dimension members in `references` that are missing from the warehouse.

    Each dimension's method is idempotent and returns the inserted members with their `first_seen`
    date. Surrogate keys are assigned in order of that date and then the natural key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        references: DataFrame,
        scratch_dir: str | None = None,
    ):
        self.warehouse = warehouse
        self._seen = references
        self._scratch = scratch_dir

    def load_all(self) -> dict[str, DataFrame]:
        """Load all five dimensions, with ports before the two dimensions that reference them."""
        spark = self.warehouse.spark

        def load_ports_and_details() -> list[DataFrame]:
            return [
                self.ports(),
                *run_concurrently(spark, [self.airports, self.demographics]),
            ]

        (ports, airports, demographics), countries, days = run_concurrently(
            spark, [load_ports_and_details, self.countries, self.days]
        )
        return {
            "countries": countries,
            "ports": ports,
            "airports": airports,
            "demographics": demographics,
            "days": days,
        }

    def load_fact_parents(self) -> None:
        """Load only the three dimensions that the fact table references."""
        run_concurrently(self.warehouse.spark, [self.countries, self.ports, self.days])

    def countries(self) -> DataFrame:
        """Load new countries.

        If new codes share a key, keep the earliest seen, breaking ties lexicographically.
        """
        table = self.warehouse.countries
        # Don't reinsert a code that was renamed in the lookup, as that would duplicate its facts.
        new_codes = find_new_rows(
            self._seen, table.read(), ["country_code"], in_one_task=True
        )
        members = dimensions.get_referenced_countries(
            new_codes, self._staged("countries")
        )

        def enrich(new_rows: DataFrame) -> DataFrame:
            temperatures = self._staged("country_temperatures")
            return dimensions.with_temperature(
                new_rows, "country", temperatures, "country"
            )

        order_by = ["country", "country_code"]
        return self._insert(
            table, members, [self.warehouse.country_key], order_by, enrich
        )

    def ports(self) -> DataFrame:
        """Load new ports, joining temperatures on city name regardless of state."""
        port_lookup = dimensions.to_port_dimension(self._staged("ports"))
        members = dimensions.get_referenced_ports(self._seen, port_lookup)

        def enrich(new_rows: DataFrame) -> DataFrame:
            temperatures = self._staged("city_temperatures")
            return dimensions.with_temperature(
                new_rows, "port_city", temperatures, "city"
            )

        return self._insert(
            self.warehouse.ports, members, ["port_code"], ["port_code"], enrich
        )

    def airports(self) -> DataFrame:
        """Insert a matching airport, if any, for each loaded port that does not have one."""
        join_key = self.warehouse.airport_key
        match_fn = partial(dimensions.port_airports, key=join_key)
        return self._port_details(
            self.warehouse.airports, "airports", match_fn, ["port_id"], join_key
        )

    def demographics(self) -> DataFrame:
        """Insert one row per loaded port and race in its city. Null counts as one race value."""
        table = self.warehouse.demographics
        match_fn = dimensions.port_demographics
        return self._port_details(
            table, "demographics", match_fn, ["port_id", "race"], "city"
        )

    def days(self) -> DataFrame:
        """Load new dates. The day number is the primary key, so no surrogate key is needed."""
        table = self.warehouse.time
        dates = dimensions.get_referenced_dates(self._seen)
        keys = [table.spec.primary_key]
        new_dates = find_new_rows(
            dates, table.read(), keys, ["first_seen"], in_one_task=True
        )
        new_rows, row_count = materialize_counted(new_dates, self._scratch)
        if row_count:
            table.append(new_rows)
        return new_rows

    def _staged(self, name: str) -> DataFrame:
        return self.warehouse.staging[name].read()

    def _port_details(
        self,
        table: Table,
        lookup_name: str,
        match_fn: Callable[[DataFrame, DataFrame], DataFrame],
        keys: Sequence[str],
        join_key: str,
    ) -> DataFrame:
        """Join loaded ports to a lookup and insert new matches, skipping if neither has changed.

        The lookups are far larger than a day's arrivals, and most days add no new ports. Surrogate
        keys follow port ID order, and therefore each port's first-seen date.
        """
        spark = table.spark
        ports = self.warehouse.ports.read()
        lookup = self._staged(lookup_name)
        marker_path = (
            f"{table.path}/_MATCHED_{join_key}_{fingerprint_scans(ports, lookup)}"
        )
        if storage.exists(spark, marker_path):
            return create_literal_df(
                spark, [], schema_of(table.spec.schema, first_seen=DATE)
            )
        new_rows = self._insert(table, match_fn(ports, lookup), keys, keys, first=())
        storage.touch(spark, marker_path)
        first_seen = dimensions.get_referenced_ports(self._seen, ports).select(
            "port_id", "first_seen"
        )
        return join_single_partition(new_rows, first_seen, "port_id", "left")

    def _insert(
        self,
        table: Table,
        candidates: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        enrich: Callable[[DataFrame], DataFrame] | None = None,
        first: Sequence[str] = ("first_seen",),
    ) -> DataFrame:
        """Insert new members with surrogate keys.

        `enrich` can add columns before the write and is only called if there are new members.
        """
        numbered = assign_keys_to_new_rows(table, candidates, keys, first, order_by)
        new_rows, row_count = materialize_counted(numbered, self._scratch)
        if row_count:
            table.append(enrich(new_rows) if enrich else new_rows)
        return new_rows
