"""Reports on traveller demographics, travel modes and stay lengths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    quarter,
    when,
)

from landfall.analytics.common import (
    arrival_date,
    arrival_month,
    count_arrivals,
    share_within,
)
from landfall.functions.dates import date_to_sas_day, sas_date
from landfall.functions.numbers import floor_to_multiple
from landfall.operators import quantiles
from landfall.operators.joins import join_lookup
from landfall.operators.shaping import union_all
from landfall.periods import Period
from landfall.plans.star import StarSchema
from landfall.runtime.scratch import materialize_all

SUBTOTAL_LABEL = "All"
MAX_PLAUSIBLE_AGE = 119


def visa_mode_breakdown(star: StarSchema) -> DataFrame:
    """Count monthly arrivals by visa category and travel mode, with subtotals labelled 'All'."""
    month_cols = ["year", "month"]
    dims = ["visa_category", "travel_mode"]
    counts = count_arrivals(star.facts, *arrival_month(), *dims)
    counts = counts.withColumn(
        "in_month", F.sum("arrivals").over(Window.partitionBy(*month_cols))
    )
    grouping_sets = [
        month_cols + dims,
        month_cols + dims[:1],
        month_cols + dims[1:],
        month_cols,
    ]
    totals = counts.groupingSets(grouping_sets, *month_cols, *dims).agg(
        F.sum("arrivals").alias("arrivals"),
        (F.sum("arrivals") / F.max("in_month")).alias("share"),
    )
    return totals.fillna(SUBTOTAL_LABEL, dims)


def age_gender_profile(star: StarSchema) -> DataFrame:
    """Count arrivals by visa category, gender and ten-year age band (null for implausible ages)."""
    age = col("age")
    age_band = when(age.between(0, MAX_PLAUSIBLE_AGE), floor_to_multiple(age, 10)).cast(
        "int"
    )
    counts = count_arrivals(
        star.facts, "visa_category", "gender", age_band.alias("age_band")
    )
    return counts.withColumn("share", share_within("visa_category"))


def stay_length_by_country(star: StarSchema) -> DataFrame:
    """Compute mean, exact median and max length of completed stays by country and visa category."""
    keys = ["country", "visa_category"]
    stay_days = col("depdate") - col("arrdate")
    stays = star.facts.withColumn("days", when(stay_days >= 0, stay_days))
    histogram = quantiles.histogram(stays, ["country_id", "visa_category"], "days")
    cumulative = quantiles.with_cumulative_counts(
        join_lookup(histogram, star.countries, "country_id"), keys, "days"
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("frequency").alias("arrivals"),
        coalesce(F.max("in_group"), lit(0)).alias("completed"),
        (F.sum(col("days") * col("frequency")) / F.max("in_group")).alias("mean_days"),
        quantiles.median("days").alias("median_days"),
        F.max("days").alias("max_days"),
    )


def visitors_present_daily(star: StarSchema, year: int) -> DataFrame:
    """Count arrivals, departures and visitors present at end of day for each day of `year`.

    Each stay becomes an arrival and a departure event instead of one row per day, and `present` is
    their running total. Events from earlier years carry over into the count for 1 January.
    """
    period = Period.of_year(year)
    stays = star.facts.filter(
        col("depdate").isNull() | (col("depdate") >= col("arrdate"))
    )
    events = stays.select(
        posexplode(array("arrdate", "depdate")).alias("leaves", "day")
    )
    events_to_year_end = events.filter(col("day") <= date_to_sas_day(period.last))
    counts = events_to_year_end.groupBy("day", "leaves").count()

    is_departure = col("leaves") == 1
    count = col("count")
    in_year = period.holds_day_number(col("day"))
    changes = counts.select(
        greatest(sas_date(col("day")), lit(period.first)).alias("calendar_date"),
        when(in_year & ~is_departure, count).alias("arrived"),
        when(in_year & is_departure, count).alias("departed"),
        when(is_departure, -count).otherwise(count).alias("change"),
    )
    calendar = period.to_frame(star.facts.sparkSession, "calendar_date")
    sums = [F.sum(name).alias(name) for name in ("arrived", "departed", "change")]
    daily_totals = (
        union_all([calendar, changes]).fillna(0).groupBy("calendar_date").agg(*sums)
    )
    running_window = Window.partitionBy(F.year("calendar_date")).orderBy(
        "calendar_date"
    )
    return daily_totals.withColumn(
        "present", F.sum("change").over(running_window)
    ).drop("change")


def temperature_gap(star: StarSchema, band_width: int = 5) -> DataFrame:
    """Count arrivals by quarter, visa category and temperature gap band (port minus country)."""
    country_temps, port_temps = materialize_all(
        star.country_temperatures.toDF("country_id", "at_home"),
        star.port_temperatures.toDF("port_id", "at_port"),
    )
    facts = join_lookup(
        join_lookup(star.facts, country_temps, "country_id"), port_temps, "port_id"
    )
    return count_arrivals(
        facts,
        F.year(arrival_date()).alias("year"),
        quarter(arrival_date()).alias("quarter"),
        "visa_category",
        floor_to_multiple(col("at_port") - col("at_home"), band_width)
        .cast("bigint")
        .alias("gap_band"),
    )
