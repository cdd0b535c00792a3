"""Data quality checks for arrivals. Each check aggregates counts in a single pass."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, percentile, weekday, when, year

from landfall.functions.dates import sas_date
from landfall.periods import Period
from landfall.plans.cleaning import (
    clean,
    filing_date,
    is_loadable,
    last_allowed_date,
    partition_date,
)
from landfall.plans.facts import with_rejection_reason
from landfall.plans.lake import DAY_PARTITION_COLUMNS
from landfall.quality.checks import check_rules, max_length, signed_bits

# Columns that must be non-null for a row to load.
REQUIRED_COLUMNS = ("year", "month", "arrival_day", "arrdate", "arrival_date")

# Numeric ranges and string lengths of a relational staging table for cleaned arrivals.
STAGING_BOUNDS = {
    "year": signed_bits(16),
    "month": signed_bits(16),
    "arrival_day": signed_bits(16),
    "age": signed_bits(16),
    "country_code": max_length(3),
    "port_code": max_length(3),
    "mode": max_length(256),
    "visa_category": max_length(256),
    "visatype": max_length(128),
    "gender": max_length(10),
    "birth_year": signed_bits(16),
    "arrdate": signed_bits(32),
    "depdate": signed_bits(32),
}


def _fill_missing_days(counts: DataFrame, period: Period) -> DataFrame:
    date_spine = period.to_frame(counts.sparkSession, "run_date")
    return date_spine.join(counts, "run_date", "left").fillna(0)


def check_not_empty(arrivals: DataFrame, period: Period) -> DataFrame:
    """Count the rows in each daily lake partition. Days with no rows fail."""
    partitions = arrivals.groupBy(*DAY_PARTITION_COLUMNS).agg(
        count("*").alias("observed")
    )
    counts = partitions.select(partition_date().alias("run_date"), "observed")
    return _fill_missing_days(counts, period).withColumn("passed", col("observed") > 0)


def check_partition_dates(arrivals: DataFrame) -> DataFrame:
    """Count rows per lake partition with a null (`undated`) or mismatched (`misfiled`) date."""
    is_undated = col("arrival_date").isNull()
    counts = arrivals.groupBy(*DAY_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        count_if(is_undated).alias("undated"),
        count_if(~is_undated & ~is_loadable()).alias("misfiled"),
    )
    return counts.withColumn("passed", col("undated") + col("misfiled") == 0)


def check_daily_volume(
    arrivals: DataFrame, period: Period, min_share: float = 0.5, weeks: int = 4
) -> DataFrame:
    """Detect incomplete days by failing arrival counts below `min_share` of the baseline.

    The baseline, `usual`, is the median for the same weekday over the preceding `weeks` within
    `period`. Days with no baseline pass.
    """
    period_arrivals = arrivals.filter(period.holds_day_number(col("arrdate")))
    counts = period_arrivals.groupBy(col("arrival_date").alias("run_date")).agg(
        count("*").alias("arrivals")
    )
    lookback = (
        Window.partitionBy(weekday("run_date"))
        .orderBy("run_date")
        .rowsBetween(-weeks, -1)
    )
    daily_counts = _fill_missing_days(counts, period).withColumn(
        "usual", percentile("arrivals", 0.5).over(lookback)
    )
    meets_threshold = col("arrivals") >= col("usual") * min_share
    return daily_counts.withColumn("passed", col("usual").isNull() | meets_threshold)


def check_record_consistency(raw_arrivals: DataFrame) -> DataFrame:
    """Count raw records whose fields are individually valid but mutually inconsistent."""
    records = clean(raw_arrivals, "dtadfile", "dtaddto", "matflag")
    arrival_date = col("arrival_date")
    departure_date = col("departure_date")
    expected_age = year(arrival_date) - col("birth_year").cast("bigint")
    rules = {
        "leaves_after_arriving": departure_date >= arrival_date,
        "filed_after_arriving": filing_date() >= arrival_date,
        "admitted_beyond_arrival": last_allowed_date() >= arrival_date,
        "age_fits_birth_year": (expected_age - col("age")).isin(0, 1),
        "matched_exit_is_dated": when(col("matflag") != "", departure_date.isNotNull()),
    }
    return check_rules(records, rules)


def compare_with_facts(staged_counts: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare `staged` and fact row counts per `run_date`; `observed` is the difference."""
    fact_counts = facts.groupBy("arrdate").agg(count("*").alias("facts"))
    fact_counts = fact_counts.select(
        sas_date(col("arrdate")).alias("run_date"), "facts"
    )
    difference = col("staged") - col("facts")
    joined_counts = staged_counts.join(fact_counts, "run_date", "full").fillna(0)
    return joined_counts.withColumns(
        {"observed": difference, "passed": difference == 0}
    )


def check_reconciliation(
    arrivals: DataFrame, countries: DataFrame, ports: DataFrame, facts: DataFrame
) -> DataFrame:
    """Reconcile daily fact counts with the loadable arrivals that match both dimensions."""
    validated = with_rejection_reason(arrivals.filter(is_loadable()), countries, ports)
    staged_counts = validated.groupBy(col("arrival_date").alias("run_date")).agg(
        count_if(col("reason").isNull()).alias("staged")
    )
    return compare_with_facts(staged_counts, facts)
