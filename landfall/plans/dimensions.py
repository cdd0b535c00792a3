"""Build candidate rows for the five dimension tables.

Each function starts from the keys referenced by arrivals and enriches them from the lookup tables.
Candidates carry their `first_seen` date, so a multi-day load keeps the same rows on deduplication,
and assigns the same surrogate keys, as loading those days one at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    inline,
    lit,
    nanvl,
    struct,
    upper,
)

from landfall.functions.dates import calendar_attributes
from landfall.functions.numbers import round_to_decimal
from landfall.operators.joins import (
    broadcast_if_small,
    join_case_insensitive,
    join_lookup,
    join_single_partition,
)
from landfall.operators.ranking import lowest_per_key
from landfall.operators.shaping import union_all
from landfall.plans.cleaning import is_loadable
from landfall.plans.model import DIM_AIRPORTS, DIM_DEMOGRAPHICS
from landfall.schemas import TEMPERATURE
from landfall.sources.tables import TableSpec


def compute_first_seen(
    arrivals: DataFrame, *keys: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """Compute the earliest loadable arrival date for each value of each key, in a single pass.

    Each output row holds one value of one key, with nulls in the columns of the other keys.
    """
    loadable = arrivals.filter(is_loadable()).withColumn(
        "first_seen", col("arrival_date")
    )
    return rollup_first_seen(loadable, *keys, also=also)


def rollup_first_seen(
    first_seen_df: DataFrame, *keys: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate like `compute_first_seen`, from rows that already have a `first_seen` column."""
    columns = list(dict.fromkeys(name for key in keys for name in key))
    grouped = (
        first_seen_df.groupingSets(keys, *columns)
        if len(keys) > 1
        else first_seen_df.groupBy(*columns)
    )
    return grouped.agg(F.min("first_seen").alias("first_seen"), *also)


def get_referenced_countries(
    first_seen_df: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the rows of `countries` whose code appears in `first_seen_df`."""
    return join_single_partition(
        first_seen_df.select("country_code", "first_seen"), countries, "country_code"
    )


def to_port_dimension(ports: DataFrame) -> DataFrame:
    """Rename the port lookup columns to match the dimension schema."""
    return ports.withColumnsRenamed({"city": "port_city", "state": "port_state"})


def get_referenced_ports(first_seen_df: DataFrame, ports: DataFrame) -> DataFrame:
    """Return the rows of `ports` whose code appears in `first_seen_df`."""
    return join_single_partition(
        first_seen_df.select("port_code", "first_seen"), ports, "port_code"
    )


def with_temperature(
    members: DataFrame, name_col: str, latest_readings: DataFrame, place_col: str
) -> DataFrame:
    """Add each member's lowest latest reading, matching `name_col` to `place_col` ignoring case.

    Uses a union and one aggregation instead of a join, so tied readings cannot duplicate members.
    """
    reading = nanvl("average_temperature", lit(None)).alias("reading")
    keyed_dfs = [
        latest_readings.dropna(subset=place_col).select(
            upper(place_col).alias("place"), reading
        ),
        members.select(upper(name_col).alias("place"), struct("*").alias("member")),
    ]
    places = union_all(keyed_dfs).groupBy("place")
    places = places.agg(
        collect_list("member").alias("members"), F.min("reading").alias("lowest")
    )
    temperature = round_to_decimal(col("lowest"), TEMPERATURE).alias(
        "average_temperature"
    )
    return places.select(inline("members"), temperature)


def _attribute_columns(spec: TableSpec) -> list[str]:
    return [name for name in spec.schema.names if name != spec.primary_key]


def port_airports(
    ports: DataFrame, airports: DataFrame, key: str = "ident"
) -> DataFrame:
    """Join the airport column `key` to port codes, keeping the lowest-sorting airport per port."""
    candidates = airports.withColumn("port_code", col(key))
    candidates = candidates.withColumnsRenamed(
        {"type": "airport_type", "name": "airport_name"}
    )
    matched = join_lookup(candidates, ports.select("port_id", "port_code"), "port_code")
    return lowest_per_key(
        matched.select(*_attribute_columns(DIM_AIRPORTS)), ["port_id"]
    )


def port_demographics(ports: DataFrame, demographics: DataFrame) -> DataFrame:
    """Join on city and state ignoring case, keeping the lowest-sorting row per port and race."""
    port_locations = broadcast_if_small(
        ports.select("port_id", "port_city", "port_state")
    )
    matched = join_case_insensitive(
        demographics, port_locations, {"city": "port_city", "state_code": "port_state"}
    )
    return lowest_per_key(
        matched.select(*_attribute_columns(DIM_DEMOGRAPHICS)), ["port_id", "race"]
    )


def get_referenced_dates(first_seen_df: DataFrame) -> DataFrame:
    """Return calendar attributes for each arrival and departure date in `first_seen_df`."""
    exploded_date = explode(array_compact(array("arrival_date", "departure_date")))
    days = first_seen_df.select(exploded_date.alias("_date"), "first_seen")
    return days.withColumns(calendar_attributes(col("_date"))).drop("_date")
