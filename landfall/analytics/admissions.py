"""Reports on raw admission records, which have columns that the star schema omits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    format_string,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from landfall.analytics.common import arrival_month, count_arrivals
from landfall.functions.codes import strip_leading_zeros
from landfall.operators import quantiles
from landfall.operators.joins import join_lookup
from landfall.plans.cleaning import clean, filing_date, last_allowed_date

OTHER_STATE = "other"
ALL_MONTHS = "all"
FILING_DELAY_THRESHOLDS_DAYS = (1, 7, 30)
STAY_PERCENTILES = (50, 90, 99)


def destination_states(
    raw: DataFrame, states: DataFrame, ports: DataFrame
) -> DataFrame:
    """Count arrivals by state of first address, and how many entered through that state.

    Addresses that do not exactly match a valid state code are grouped as 'other'.
    """
    routes = count_arrivals(raw, "i94addr", col("i94port").alias("port_code"))
    state_lookup = states.withColumn("i94addr", col("state_code"))
    routes = join_lookup(routes, state_lookup, "i94addr", "left")
    routes = join_lookup(
        routes, ports.select("port_code", "state"), "port_code", "left"
    )
    in_state_count = when(col("state") == col("state_code"), col("arrivals")).otherwise(
        0
    )
    return (
        routes.withColumn("local", in_state_count)
        .fillna(OTHER_STATE, ["state_code", "state_name"])
        .groupBy("state_code", "state_name")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("local").alias("entered_in_state"),
        )
    )


def overstay_rates(raw: DataFrame) -> DataFrame:
    """Compute the overstay rate by visa type for admissions that have a last allowed date."""
    by_visa_type = clean(raw, last_allowed_date().alias("last_day")).groupBy("visatype")
    is_late = col("departure_date") > col("last_day")
    n_with_deadline = count("last_day")
    n_departed = count(is_late)
    n_late = count_if(is_late)
    rates = by_visa_type.agg(
        n_with_deadline.alias("admissions"),
        n_late.alias("left_late"),
        (n_with_deadline - n_departed).alias("no_departure"),
        try_divide(n_late, n_departed).alias("late_rate"),
    )
    return rates.filter(col("admissions") > 0)


def filing_delays(raw: DataFrame) -> DataFrame:
    """Count the records filed within 1, 7 and 30 days of arrival, by arrival month."""
    arrivals = clean(raw, filing_date().alias("filed")).filter(
        col("arrival_date").isNotNull()
    )
    delays = arrivals.withColumn("delay", datediff("filed", "arrival_date"))
    return delays.groupBy(*arrival_month()).agg(
        count("*").alias("arrivals"),
        count("delay").alias("timed"),
        *(
            count_if(col("delay") <= days).alias(f"within_{days}")
            for days in FILING_DELAY_THRESHOLDS_DAYS
        ),
        F.max("delay").alias("max_delay"),
    )


def return_visits(raw: DataFrame) -> DataFrame:
    """Return admission numbers with multiple arrival dates and the shortest gap between visits.

    Map-side aggregation reduces each number to its distinct dates and ports before the only
    shuffle. The sets are bounded by the number of dates and port codes, even for skewed keys.
    """
    admissions = clean(raw, "admnum").dropna(subset=["admnum", "arrival_date"])
    visits = admissions.groupBy("admnum").agg(
        sort_array(collect_set("arrival_date")).alias("days"),
        size(collect_set("port_code")).cast("bigint").alias("ports"),
    )
    gaps = transform("days", lambda day, index: datediff(day, get("days", index - 1)))
    return visits.filter(size("days") > 1).select(
        "admnum",
        size("days").cast("bigint").alias("visits"),
        array_min("days").alias("first_date"),
        array_max("days").alias("last_date"),
        array_min(gaps).alias("shortest_gap"),
        "ports",
    )


def approx_distinct_admissions(raw: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct admission numbers per port, by month and across 'all' months.

    A single pass builds a HyperLogLog sketch with 2^`precision` buckets per port and month. Port
    totals are the union of the monthly sketches. The default gives a standard error of about 0.8%.
    """
    admissions = clean(raw, "admnum").dropna(
        subset=["admnum", "port_code", "arrival_date"]
    )
    monthly_sketches = admissions.groupBy("port_code", *arrival_month()).agg(
        count("*").alias("arrivals"),
        hll_sketch_agg("admnum", precision).alias("sketch"),
    )
    periods = array(format_string("%04d-%02d", "year", "month"), lit(ALL_MONTHS))
    sketches = monthly_sketches.withColumn("period", explode(periods))
    return sketches.groupBy("port_code", "period").agg(
        F.sum("arrivals").alias("arrivals"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("admissions"),
    )


def stay_quantiles(arrivals: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 stay lengths by port and visa category.

    Stay lengths are whole days, so an exact histogram is as compact as a sketch.
    """
    keys = ["port_code", "visa_category"]
    stays = arrivals.withColumn("days", datediff("departure_date", "arrival_date"))
    histogram = quantiles.histogram(stays.filter(col("days") >= 0), keys, "days")
    cumulative = quantiles.with_cumulative_counts(histogram, keys, "days")
    return cumulative.groupBy(*keys).agg(
        F.sum("frequency").alias("stays"),
        *(
            quantiles.percentile("days", pct).alias(f"p{pct}")
            for pct in STAY_PERCENTILES
        ),
    )


def frequent_flights(raw: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return flights with at least 1/`one_in` of the arrivals with an airline and flight number."""
    flight_number = strip_leading_zeros(col("fltno")).alias("flight_number")
    flights = count_arrivals(
        raw.dropna(subset=["airline", "fltno"]), "airline", flight_number
    )
    total_arrivals = flights.select(F.sum("arrivals")).scalar()
    return flights.filter(col("arrivals") * one_in >= total_arrivals)
