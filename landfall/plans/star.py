"""Star schema interface for reports, read from the warehouse or derived directly from inputs."""

from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landfall.functions.dates import date_to_sas_day
from landfall.operators.joins import join_lookup
from landfall.operators.ranking import lowest_per_key
from landfall.periods import Period
from landfall.plans import cleaning, dimensions
from landfall.plans.facts import to_facts
from landfall.plans.model import get_fact_partitions
from landfall.plans.warehouse import Warehouse
from landfall.runtime.scratch import materialize
from landfall.sources.inputs import Inputs


class StarSchema(Protocol):
    """Fact and dimension DataFrames, with `country_id` and `port_id` as join keys.

    `loaded_ports` holds the id of each port referenced by arrivals. The other port DataFrames may
    also contain ports with no arrivals, which never match in a join from the facts.
    """

    facts: DataFrame  # fact table columns; the id may be omitted
    countries: DataFrame  # country_id, country_code, country
    country_temperatures: DataFrame  # country_id, average_temperature
    ports: DataFrame  # port_id, port_code, port_city, port_state
    loaded_ports: DataFrame  # port_id
    port_temperatures: DataFrame  # port_id, average_temperature
    airports: DataFrame  # port_id and the attributes of at most one airport
    demographics: DataFrame  # port_id and statistics by race


class StoredStarSchema:
    """Star schema read from a loaded warehouse. `period` limits which fact partitions are read."""

    def __init__(self, warehouse: Warehouse, period: Period | None = None):
        countries = warehouse.countries.read()
        ports = warehouse.ports.read()
        self.facts = warehouse.facts.read(
            get_fact_partitions(period.days()) if period else None
        )
        self.countries = countries.drop("average_temperature")
        self.country_temperatures = countries.select(
            "country_id", "average_temperature"
        )
        self.ports = ports.drop("average_temperature")
        self.loaded_ports = ports.select("port_id")
        self.port_temperatures = ports.select("port_id", "average_temperature")
        self.airports = warehouse.airports.read()
        self.demographics = warehouse.demographics.read()


class DerivedStarSchema:
    """Star schema equivalent to a full load of `inputs`, for reporting without a warehouse.

    Applies the same transformations as a load, but uses codes in place of surrogate keys. An input
    is read only if a report uses it. `period` filters facts to its date range and dimensions to
    those loaded by its end date, since later arrivals cannot change the referenced dimension rows.

    Finding the loaded countries or ports requires a scan of the arrivals. Set `reused` to compute
    and materialize both in one scan when a report needs both or runs multiple actions.
    """

    def __init__(
        self, inputs: Inputs, period: Period | None = None, reused: bool = False
    ):
        self._inputs = inputs
        self._period = period
        self._reused = reused
        raw_arrivals = inputs.read_checked("raw_arrivals", cleaning.REQUIRED_COLUMNS)
        if period:
            raw_arrivals = raw_arrivals.filter(
                col("arrdate") < date_to_sas_day(period.last) + 1
            )
        self._arrivals = cleaning.clean(raw_arrivals)

    @cached_property
    def _stored_sightings(self) -> DataFrame:
        return materialize(
            dimensions.compute_first_seen(
                self._arrivals, ["country_code"], ["port_code"]
            )
        )

    def _seen(self, code_column: str) -> DataFrame:
        if self._reused:
            return self._stored_sightings.select(code_column, "first_seen")
        return dimensions.compute_first_seen(self._arrivals, [code_column])

    @cached_property
    def facts(self) -> DataFrame:
        arrivals = self._arrivals
        if self._period:
            arrivals = arrivals.filter(self._period.holds_day_number(col("arrdate")))
        return to_facts(arrivals, self.countries, self.ports)

    @cached_property
    def countries(self) -> DataFrame:
        country_lookup = self._inputs.read_checked("countries")
        candidates = join_lookup(
            self._seen("country_code"), country_lookup, "country_code"
        )
        first_codes = lowest_per_key(candidates, ["country"], ["first_seen"]).select(
            "country_code"
        )
        # A semi join preserves the lookup's size estimate, so the result can still be broadcast.
        loaded_countries = country_lookup.join(first_codes, "country_code", "left_semi")
        return loaded_countries.withColumn("country_id", col("country_code"))

    @cached_property
    def country_temperatures(self) -> DataFrame:
        latest = cleaning.latest_country_readings(
            self._inputs.read_checked("country_temperatures")
        )
        enriched = dimensions.with_temperature(
            self.countries, "country", latest, "country"
        )
        return enriched.select("country_id", "average_temperature")

    @cached_property
    def ports(self) -> DataFrame:
        port_dimension = dimensions.to_port_dimension(
            self._inputs.read_checked("ports")
        )
        return port_dimension.withColumn("port_id", col("port_code"))

    @cached_property
    def loaded_ports(self) -> DataFrame:
        return dimensions.get_referenced_ports(
            self._seen("port_code"), self.ports
        ).select("port_id")

    @cached_property
    def port_temperatures(self) -> DataFrame:
        latest = cleaning.latest_city_readings(
            self._inputs.read_checked("city_temperatures")
        )
        enriched = dimensions.with_temperature(self.ports, "port_city", latest, "city")
        return enriched.select("port_id", "average_temperature")

    @cached_property
    def airports(self) -> DataFrame:
        return dimensions.port_airports(
            self.ports, self._inputs.read_checked("airports")
        )

    @cached_property
    def demographics(self) -> DataFrame:
        return dimensions.port_demographics(
            self.ports, self._inputs.read_checked("demographics")
        )
