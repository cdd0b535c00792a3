"""Reports on traffic at ports of entry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    try_divide,
    unix_date,
    weekofyear,
)

from landfall.analytics.common import (
    arrival_date,
    arrival_month,
    count_arrivals,
    share_within,
    sum_arrivals,
)
from landfall.functions.dates import week_start
from landfall.operators.joins import join_lookup
from landfall.operators.ranking import top_k_per_key
from landfall.plans.star import StarSchema


def top_countries_per_port(star: StarSchema, limit: int = 5) -> DataFrame:
    """Return each port's top countries of citizenship and their share of its total arrivals."""
    id_counts = count_arrivals(star.facts, "port_id", "country_id")
    counts = sum_arrivals(
        join_lookup(id_counts, star.countries, "country_id"), "port_id", "country"
    )
    shares = counts.withColumn("share", share_within("port_id"))
    top_countries = top_k_per_key(shares, ["port_id"], "arrivals", ["country"], limit)
    return join_lookup(top_countries, star.ports, "port_id").select(
        "port_code", "country", "position", "arrivals", "share"
    )


def weekly_port_trend(star: StarSchema) -> DataFrame:
    """Compute weekly arrivals and week-over-week growth per port. Weeks start on Monday."""
    counts = count_arrivals(
        star.facts, "port_id", week_start(arrival_date()).alias("week_start")
    )
    port_window = Window.partitionBy("port_id").orderBy(unix_date("week_start"))
    previous = coalesce(
        F.sum("arrivals").over(port_window.rangeBetween(-7, -7)), lit(0)
    )
    trend = counts.withColumn("previous_arrivals", previous)
    change = col("arrivals") - col("previous_arrivals")
    return join_lookup(trend, star.ports, "port_id").select(
        "port_code",
        "week_start",
        weekofyear("week_start").alias("week"),
        "arrivals",
        "previous_arrivals",
        try_divide(change, col("previous_arrivals")).alias("growth"),
    )


def get_city_demographics(star: StarSchema) -> DataFrame:
    """Return each port's city `population` and `foreign_born`, deduplicated across race rows."""
    return star.demographics.groupBy("port_id").agg(
        F.max("total_population").alias("population"),
        F.max("foreign_born").alias("foreign_born"),
    )


def arrivals_per_resident(star: StarSchema) -> DataFrame:
    """Compute arrivals per 1,000 residents for each entry city, across all its ports."""
    # A port's demographics apply to its city even if all of that port's arrivals were rejected.
    ports = star.loaded_ports.join(star.ports, "port_id")
    ports = ports.join(count_arrivals(star.facts, "port_id"), "port_id", "left")
    ports = ports.join(get_city_demographics(star), "port_id", "left")
    cities = ports.groupBy("port_city", "port_state").agg(
        F.sum("arrivals").alias("arrivals"),
        F.max("population").alias("population"),
        F.max("foreign_born").alias("foreign_born"),
    )
    valid_cities = cities.filter((col("arrivals") > 0) & (col("population") > 0))
    return valid_cities.withColumn(
        "per_thousand", 1000 * col("arrivals") / col("population")
    )


def airport_type_traffic(star: StarSchema) -> DataFrame:
    """Count monthly air arrivals and ports by airport type (null for ports with no airport)."""
    air_arrivals = star.facts.filter(col("travel_mode") == "Air")
    port_counts = count_arrivals(air_arrivals, *arrival_month(), "port_id")
    joined = port_counts.join(
        star.airports.select("port_id", "airport_type"), "port_id", "left"
    )
    return joined.groupBy("year", "month", "airport_type").agg(
        F.sum("arrivals").alias("arrivals"), count("*").alias("ports")
    )
