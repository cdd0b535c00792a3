"""Data quality reports and suggested fixes for lookup tables.

When a lookup has no match, the load drops the row or leaves the value null. These reports show
lookup maintainers where that happens and how many arrivals are affected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnan,
    lit,
    row_number,
    substr,
    try_divide,
    upper,
    when,
)

from landfall.functions.codes import normalize_code
from landfall.operators.graphs import connected_components, follow_pointers
from landfall.operators.joins import join_case_insensitive, join_lookup
from landfall.operators.shaping import union_all
from landfall.operators.spelling import fuzzy_match
from landfall.plans.cleaning import filter_domestic_readings
from landfall.plans.dimensions import compute_first_seen
from landfall.plans.star import StarSchema
from landfall.quality.checks import sum_or_zero
from landfall.runtime.scratch import materialize, materialize_all
from landfall.schemas import STATION_KEY

# Marks a closed port in the port lookup; followed by the successor's port code.
MERGED_PREFIX = "Merged into "


def find_unknown_codes(
    arrivals: DataFrame, countries: DataFrame, ports: DataFrame
) -> DataFrame:
    """Count arrivals for each country or port code missing from the lookups, including null.

    `suggestion` is the lookup code that differs only in case, surrounding spaces or leading zeros.
    """
    known_codes = union_all(
        lookup.select(lit(kind).alias("kind"), col(f"{kind}_code").alias("code"))
        for kind, lookup in {"country": countries, "port": ports}.items()
    )
    renamed = arrivals.withColumnsRenamed(
        {"country_code": "country", "port_code": "port"}
    )
    unpivoted = renamed.unpivot("arrival_date", ["country", "port"], "kind", "code")
    usage = unpivoted.groupBy("kind", "code").agg(
        count("*").alias("arrivals"),
        F.min("arrival_date").alias("first_date"),
        F.max("arrival_date").alias("last_date"),
    )
    normalized = normalize_code(col("code")).alias("loose")
    suggestions = known_codes.groupBy("kind", normalized).agg(
        F.min("code").alias("suggestion")
    )
    unknown = usage.join(known_codes, ["kind", "code"], "left_anti").select(
        "*", normalized
    )
    return unknown.join(suggestions, ["kind", "loose"], "left").select(
        *usage.columns, "suggestion"
    )


def find_country_name_conflicts(arrivals: DataFrame, countries: DataFrame) -> DataFrame:
    """Return codes that share a country name, with loadable arrival counts and a `loaded` flag."""
    duplicate_names = countries.groupBy("country").count().filter(col("count") > 1)
    conflicts = countries.join(duplicate_names, "country", "left_semi")
    usage = compute_first_seen(
        arrivals, ["country_code"], also=[count("*").alias("arrivals")]
    )
    window = Window.partitionBy("country").orderBy(
        asc_nulls_last("first_seen"), "country_code"
    )
    is_loaded = (row_number().over(window) == 1) & col("first_seen").isNotNull()
    return conflicts.join(usage, "country_code", "left").select(
        "country_code",
        "country",
        coalesce("arrivals", lit(0)).alias("arrivals"),
        col("first_seen").alias("first_date"),
        is_loaded.alias("loaded"),
    )


def enrichment_coverage(star: StarSchema) -> DataFrame:
    """Count the dimension members and facts covered by each of the four enrichments."""
    keys = ["country_id", "port_id"]
    fact_counts, countries, ports = materialize_all(
        star.facts.groupingSets([[key] for key in keys], *keys).count(),
        star.country_temperatures,
        star.loaded_ports,
    )

    def get_coverage(
        name: str, dimension: DataFrame, enriched: DataFrame, key: str
    ) -> DataFrame:
        matched = enriched.select(key, lit(True).alias("matched")).distinct()
        joined = (
            dimension.select(key)
            .join(matched, key, "left")
            .join(fact_counts, key, "left")
        )
        matched_facts = sum_or_zero(when(col("matched"), col("count")))
        return joined.select(
            lit(name).alias("enrichment"),
            count("*").alias("members"),
            count("matched").alias("matched_members"),
            matched_facts.alias("matched_facts"),
            try_divide(matched_facts, F.sum("count")).alias("fact_share"),
        )

    has_temp = col("average_temperature").isNotNull()
    return union_all(
        [
            get_coverage(
                "country_temperature",
                countries,
                countries.filter(has_temp),
                "country_id",
            ),
            get_coverage(
                "port_temperature",
                ports,
                star.port_temperatures.filter(has_temp),
                "port_id",
            ),
            get_coverage("airport", ports, star.airports, "port_id"),
            get_coverage("demographics", ports, star.demographics, "port_id"),
        ]
    )


def find_ambiguous_port_temperatures(
    ports: DataFrame, latest_readings: DataFrame
) -> DataFrame:
    """Return ports whose latest city readings conflict. The model stores the `lowest`.

    Temperatures are joined on city name only, so a port may match a distant city of the same name.
    """
    readings = latest_readings.filter(~isnan("average_temperature"))
    station_ranges = readings.groupBy(*STATION_KEY).agg(
        F.min("average_temperature").alias("lowest"),
        F.max("average_temperature").alias("highest"),
    )
    city_ranges = station_ranges.groupBy(upper("city").alias("name")).agg(
        count("*").alias("stations"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    ambiguous_cities = city_ranges.filter(col("lowest") < col("highest"))
    port_cities = ports.select("port_code", col("city").alias("port_city"))
    return join_case_insensitive(port_cities, ambiguous_cities, {"port_city": "name"})


def suggest_city_matches(
    ports: DataFrame, readings: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy match port cities that have no temperature to domestic cities that have one."""
    targets = (
        filter_domestic_readings(readings)
        .select("city")
        .distinct()
        .select(upper("city"))
    )
    port_cities = ports.select("port_code", "city", upper("city").alias("probe"))
    best_matches = fuzzy_match(port_cities.select("probe"), targets, max_distance)
    return port_cities.join(best_matches.filter(col("distance") > 0), "probe").select(
        "port_code",
        col("city").alias("port_city"),
        col("name").alias("suggestion"),
        "distance",
    )


def resolve_merged_ports(ports: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Resolve each port to its final successor, with arrival counts per port and per successor."""
    after_prefix = substr("city", lit(len(MERGED_PREFIX) + 1))
    successor = when(col("city").startswith(MERGED_PREFIX), after_prefix)
    resolved_ports = follow_pointers(ports.select("port_code", successor))
    arrival_counts = arrivals.groupBy(col("port_code").alias("node")).count()
    port_counts = resolved_ports.join(arrival_counts, "node", "left").fillna(
        0, ["count"]
    )
    combined_count = F.sum("count").over(Window.partitionBy("root"))
    return port_counts.select(
        col("node").alias("port_code"),
        col("root").alias("final_code"),
        col("hops").cast("int").alias("hops"),
        col("count").alias("arrivals"),
        when(col("root").isNotNull(), combined_count).alias("combined_arrivals"),
    )


def link_airport_records(airports: DataFrame) -> DataFrame:
    """Group idents transitively linked by GPS codes, keyed by the lowest ident in each group."""
    valid_airports = airports.filter(col("ident") != "")
    edges = valid_airports.filter(col("gps_code") != "").select("ident", "gps_code")
    components = connected_components(edges).withColumnRenamed("node", "ident")
    idents = valid_airports.select("ident").distinct()
    nodes = materialize(join_lookup(idents, components, "ident", "left"))
    linked_nodes = nodes.filter(col("component").isNotNull())
    groups = linked_nodes.groupBy("component").agg(
        F.min("ident").alias("airport_key"), count("*").alias("group_size")
    )
    # Materialize the groups so they can be broadcast or, failing that, AQE can split a skewed one.
    grouped = join_lookup(linked_nodes, materialize(groups), "component").drop(
        "component"
    )
    singletons = nodes.filter(col("component").isNull()).select(
        "ident", "ident", lit(1)
    )
    return grouped.union(singletons)
