"""Predefined report queries that run directly on an input directory without a warehouse load."""

from pyspark.sql import DataFrame, SparkSession

from landfall.analytics import admissions, export, ports, reports, travellers
from landfall.defaults import REPORT_MONTH, YEAR
from landfall.periods import Period
from landfall.plans.cleaning import clean
from landfall.plans.star import DerivedStarSchema
from landfall.runtime.scratch import create_scratch_dir
from landfall.sources.inputs import Inputs
from landfall.sources.tables import save_as


def _build_star_schema(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DerivedStarSchema:
    return DerivedStarSchema(Inputs(spark, data_dir), period)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("raw_arrivals")


def top_countries(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    month: int = REPORT_MONTH,
    limit: int = 10,
) -> DataFrame:
    """Return the countries of citizenship with the most arrivals in a month."""
    return reports.top_countries(
        _build_star_schema(spark, data_dir, Period.of_month(year, month)), limit
    )


def top_ports(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    month: int = REPORT_MONTH,
    limit: int = 10,
) -> DataFrame:
    """Return the busiest ports of entry in a month, grouped by city and state."""
    return reports.top_ports(
        _build_star_schema(spark, data_dir, Period.of_month(year, month)), limit
    )


def arrivals_by_weekday(
    spark: SparkSession, data_dir: str, year: int = YEAR, month: int = REPORT_MONTH
) -> DataFrame:
    """Count a month's arrivals by day of the week."""
    return reports.arrivals_by_weekday(
        _build_star_schema(spark, data_dir, Period.of_month(year, month))
    )


def arrivals_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts and their dimensions as one denormalized table and read it back."""
    denormalized = export.arrivals_wide(
        DerivedStarSchema(Inputs(spark, data_dir), reused=True)
    )
    return save_as(
        denormalized, create_scratch_dir(spark, "export"), "arrivals_wide"
    ).read()


def top_countries_per_port(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top countries of citizenship for each port."""
    return ports.top_countries_per_port(_build_star_schema(spark, data_dir), limit)


def weekly_port_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly arrivals and week-over-week growth per port."""
    return ports.weekly_port_trend(_build_star_schema(spark, data_dir))


def arrivals_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrivals per 1,000 residents for each entry city."""
    return ports.arrivals_per_resident(
        DerivedStarSchema(Inputs(spark, data_dir), reused=True)
    )


def airport_type_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly air arrivals by airport type."""
    return ports.airport_type_traffic(_build_star_schema(spark, data_dir))


def visa_mode_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly arrivals by visa category and travel mode."""
    return travellers.visa_mode_breakdown(_build_star_schema(spark, data_dir))


def age_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by visa category, gender and age band."""
    return travellers.age_gender_profile(_build_star_schema(spark, data_dir))


def stay_length_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stay length statistics by country and visa category."""
    return travellers.stay_length_by_country(_build_star_schema(spark, data_dir))


def visitors_present_daily(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Count arrivals, departures and visitors present for each day of a year."""
    return travellers.visitors_present_daily(_build_star_schema(spark, data_dir), year)


def temperature_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by temperature difference between port of entry and home country."""
    return travellers.temperature_gap(
        DerivedStarSchema(Inputs(spark, data_dir), reused=True)
    )


def destination_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by state of first address."""
    inputs = Inputs(spark, data_dir)
    return admissions.destination_states(
        inputs.read("raw_arrivals"), inputs.read("address_states"), inputs.read("ports")
    )


def overstay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of departures after the last allowed date, by visa type."""
    return admissions.overstay_rates(_raw(spark, data_dir))


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize filing delays, which show how long a loaded day remains incomplete."""
    return admissions.filing_delays(_raw(spark, data_dir))


def return_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission numbers with multiple arrival dates."""
    return admissions.return_visits(_raw(spark, data_dir))


def approx_distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct admission numbers per port."""
    return admissions.approx_distinct_admissions(_raw(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 stay lengths by port and visa category."""
    return admissions.stay_quantiles(clean(_raw(spark, data_dir)))


def frequent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights that account for at least 0.1% of arrivals with a known flight."""
    return admissions.frequent_flights(_raw(spark, data_dir))
