"""Split cleaned arrivals into facts and rejects. Arrivals are never shuffled as long as the
dimensions are small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from landfall.functions.dates import sas_day_number
from landfall.operators.joins import join_lookup
from landfall.operators.shaping import union_all
from landfall.plans.cleaning import is_loadable


def to_facts(
    arrivals: DataFrame, countries: DataFrame, ports: DataFrame, *extra_cols: str
) -> DataFrame:
    """Convert loadable arrivals that match both dimensions to fact rows, without fact ids."""
    df = arrivals.filter(is_loadable())
    df = join_lookup(df, countries.select("country_code", "country_id"), "country_code")
    df = join_lookup(df, ports.select("port_code", "port_id"), "port_code")
    return df.select(
        "country_id",
        "port_id",
        "age",
        col("mode").alias("travel_mode"),
        "visa_category",
        col("visatype").alias("visa_type"),
        "gender",
        "birth_year",
        sas_day_number(col("arrival_date")).alias("arrdate"),
        sas_day_number(col("departure_date")).alias("depdate"),
        *extra_cols,
    )


def id_ranges(
    files: DataFrame, reserved_ranges: DataFrame, reallocate: bool = False
) -> DataFrame:
    """Compute each source file's `id_offset`, which is added to a row's position to get its fact id.

    `files` has the `first_seen` date and `last_row` of each `source_file`. A file reuses its range
    in `reserved_ranges` if it still fits, unless `reallocate` is set. Other files get new ranges
    (`is_new`), allocated in date order after the highest reserved id. This avoids sorting arrivals
    and keeps ids stable across retries and reloads. The running sum covers only one row per file.
    """
    keyed_dfs = [
        files.select("source_file", "first_seen", (col("last_row") + 1).alias("size")),
        reserved_ranges.select(
            "source_file", struct("id_offset", "size").alias("held")
        ),
    ]
    per_file = union_all(keyed_dfs).groupBy("source_file")
    per_file = per_file.agg(
        F.min("first_seen").alias("day"),
        F.max("size").alias("size"),
        F.max("held").alias("held"),
    )
    in_batch = col("size").isNotNull()
    fits_reserved = coalesce(col("held.size") >= col("size"), lit(False))
    per_file = per_file.coalesce(1).withColumn(
        "is_new", in_batch & (~fits_reserved | reallocate)
    )

    running_window = Window.orderBy("day", "source_file")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_free_id = F.max(col("held.id_offset") + col("held.size")).over(full_window)
    allocated_count = F.sum(when(col("is_new"), col("size"))).over(
        running_window
    ) - col("size")
    offset = when(col("is_new"), coalesce(next_free_id, lit(1)) + allocated_count)
    ranges = per_file.withColumn("id_offset", offset.otherwise(col("held.id_offset")))
    return ranges.filter(in_batch).select("source_file", "id_offset", "size", "is_new")


def with_fact_ids(facts: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add `immigration_id` to `facts`, which must include `source_file` and `source_row`."""
    joined = join_lookup(facts, offsets, "source_file")
    return joined.withColumn("immigration_id", col("id_offset") + col("source_row"))


def date_rejection_reason() -> Column:
    """Return why an arrival is not loadable, or null if it is. Supports chaining more `when` cases."""
    is_date_missing = col("arrival_date").isNull()
    return when(is_date_missing, "no_date").when(~is_loadable(), "wrong_partition")


def with_rejection_reason(
    arrivals: DataFrame,
    countries: DataFrame,
    ports: DataFrame,
    loaded_countries: DataFrame | None = None,
) -> DataFrame:
    """Add a `reason` column with the first validation rule an arrival fails, or null if valid.

    `countries` and `ports` hold the known codes, without duplicates. If `loaded_countries` is given,
    the code must also be in it; a known code that is missing had its name taken by another code.
    """
    codes = countries.select(
        "country_code", lit(loaded_countries is None).alias("_usable")
    )
    if loaded_countries is not None:
        codes = codes.union(
            loaded_countries.select("country_code", lit(True))
        ).coalesce(1)
        codes = codes.groupBy("country_code").agg(bool_or("_usable").alias("_usable"))
    joined = join_lookup(arrivals, codes, "country_code", "left")
    known_ports = ports.select("port_code", lit(True).alias("_known_port"))
    joined = join_lookup(joined, known_ports, "port_code", "left")
    reason = (
        date_rejection_reason()
        .when(col("_usable").isNull(), "unknown_country")
        .when(~col("_usable"), "country_name_taken")
        .when(col("_known_port").isNull(), "unknown_port")
    )
    return joined.select(*arrivals.columns, reason.alias("reason"))
