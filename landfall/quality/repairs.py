"""Report how many rejected arrivals each combination of repairs would recover."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from landfall.analytics.common import count_arrivals, sum_arrivals
from landfall.functions.codes import normalize_code
from landfall.operators.joins import join_lookup
from landfall.plans.cleaning import is_loadable

UNRECOVERABLE = "none"


def count_recoverable_rejects(
    arrivals: DataFrame,
    countries: DataFrame,
    loaded_countries: DataFrame,
    ports: DataFrame,
) -> DataFrame:
    """Count rejected arrivals by the combination of `repairs` needed to load them as facts.

    The quarantine table records only the first rejection reason, so it overstates what a single
    repair recovers. This lists every repair a row needs: 'refile' for a row in the wrong date
    partition, 'load_shared_name' for a country name already loaded under another code, and
    'tidy_port_code' for a code that matches the lookup after normalizing case, spaces and zeros.
    """
    counts = count_arrivals(
        arrivals,
        "country_code",
        "port_code",
        col("arrival_date").isNotNull().alias("dated"),
        is_loadable().alias("loadable"),
    )
    normalized_columns = {"tidy_code": normalize_code(col("port_code"))}
    counts = counts.withColumns(normalized_columns)
    for flag, codes in {
        "listed_country": countries.select("country_code"),
        "loaded_country": loaded_countries.select("country_code"),
        "listed_port": ports.select("port_code"),
        "similar_port": ports.withColumns(normalized_columns)
        .select("tidy_code")
        .distinct(),
    }.items():
        counts = join_lookup(
            counts, codes.withColumn(flag, lit(True)), codes.columns, "left"
        )

    required_repairs = concat_ws(
        ",",
        when(~col("loadable"), "refile"),
        when(~col("loaded_country"), "load_shared_name"),
        when(~col("listed_port"), "tidy_port_code"),
    )
    is_recoverable = col("dated") & col("listed_country") & col("similar_port")
    repairs = (
        when(is_recoverable, required_repairs).otherwise(UNRECOVERABLE).alias("repairs")
    )
    return sum_arrivals(counts.fillna(False).filter(required_repairs != ""), repairs)
