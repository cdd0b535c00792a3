"""The three standard reports. Each covers the period of the given star schema, usually a month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from landfall.functions.dates import day_of_week, sas_date
from landfall.operators.joins import join_lookup
from landfall.operators.ranking import top_k
from landfall.plans.star import StarSchema


def _top_k_by_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, group_cols: list[str], k: int
) -> DataFrame:
    joined = join_lookup(facts.groupBy(key).count(), dimension, key)
    return top_k(
        joined.groupBy(*group_cols).agg(F.sum("count").alias("count")),
        "count",
        group_cols,
        k,
    )


def top_countries(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return the top countries of citizenship by arrivals, in descending order."""
    return _top_k_by_dimension(
        star.facts, star.countries, "country_id", ["country"], limit
    )


def top_ports(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return the top ports of entry by arrivals, grouped by city and state, in descending order."""
    return _top_k_by_dimension(
        star.facts, star.ports, "port_id", ["port_city", "port_state"], limit
    )


def arrivals_by_weekday(star: StarSchema) -> DataFrame:
    """Count arrivals by day of the week, from 0 (Sunday) to 6 (Saturday)."""
    weekday = day_of_week(sas_date(col("arrdate"))).alias("day_of_week")
    return star.facts.groupBy(weekday).count().orderBy("day_of_week")


MONTHLY_REPORTS = {
    "top_countries": top_countries,
    "top_ports": top_ports,
    "arrivals_by_weekday": arrivals_by_weekday,
}
