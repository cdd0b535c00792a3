"""Denormalized export of the star schema for tools that do not support joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landfall.analytics.common import arrival_date
from landfall.analytics.ports import get_city_demographics
from landfall.functions.dates import sas_date
from landfall.operators.joins import join_lookup
from landfall.plans.star import StarSchema
from landfall.runtime.scratch import materialize_all


def arrivals_wide(star: StarSchema) -> DataFrame:
    """Return one row per fact with its country, port, airport, city population and dates.

    Port attributes are pre-joined into one row per port, so the facts join only two small lookup
    tables and the per-race demographics rows cannot cause join fan-out.
    """
    country_temps = star.country_temperatures.toDF("country_id", "country_temperature")
    port_temps = star.port_temperatures.toDF("port_id", "port_temperature")
    airports = star.airports.select("port_id", "airport_type", "airport_name")
    ports = star.ports.join(port_temps, "port_id").join(airports, "port_id", "left")
    countries, ports = materialize_all(
        star.countries.join(country_temps, "country_id"),
        ports.join(get_city_demographics(star), "port_id", "left"),
    )
    facts = join_lookup(
        join_lookup(star.facts, countries, "country_id"), ports, "port_id"
    )
    return facts.select(
        arrival_date().alias("arrival_date"),
        sas_date(col("depdate")).alias("departure_date"),
        "country",
        "country_temperature",
        "port_code",
        "port_city",
        "port_state",
        "port_temperature",
        "airport_type",
        "airport_name",
        col("population").alias("city_population"),
        "age",
        "gender",
        "travel_mode",
        "visa_category",
        "visa_type",
    )
