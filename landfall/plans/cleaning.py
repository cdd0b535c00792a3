"""Transformations that clean raw inputs for the lake, shared by batch and streaming jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from landfall.functions.codes import code_text, decode_travel_mode, decode_visa
from landfall.functions.dates import date_or_null, parse_compact_date, sas_date, sas_day
from landfall.functions.numbers import INT_MAX, INT_MIN, truncate_to_int
from landfall.operators.ranking import latest_per_key

# Raw columns required by `clean`.
REQUIRED_COLUMNS = (
    "i94yr",
    "i94mon",
    "i94cit",
    "i94port",
    "arrdate",
    "i94mode",
    "depdate",
    "i94bir",
    "i94visa",
    "biryear",
    "gender",
    "visatype",
)
ARRIVAL_COUNTRY = "United States"


def clean(raw_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert raw arrivals to fifteen typed columns followed by `extra_cols`, keeping every row.

    `year` and `month` come from the monthly delivery, while `arrival_day` comes from the arrival
    date, so a record filed in a later month ends up in the wrong partition.
    """
    return raw_df.select(
        truncate_to_int(col("i94yr")).alias("year"),
        truncate_to_int(col("i94mon")).alias("month"),
        sas_day(col("arrdate")).alias("arrival_day"),
        truncate_to_int(col("i94bir")).alias("age"),
        code_text(col("i94cit")).alias("country_code"),
        col("i94port").alias("port_code"),
        decode_travel_mode(col("i94mode")).alias("mode"),
        decode_visa(col("i94visa")).alias("visa_category"),
        "visatype",
        "gender",
        truncate_to_int(col("biryear")).alias("birth_year"),
        "arrdate",
        sas_date(col("arrdate")).alias("arrival_date"),
        "depdate",
        sas_date(col("depdate")).alias("departure_date"),
        *extra_cols,
    )


def is_in_delivery_month(year: int | None, month: int | None) -> Column:
    """Return a pushdown-friendly filter for raw arrivals whose cleaned year and month match."""
    return _truncates_to(col("i94yr"), year) & _truncates_to(col("i94mon"), month)


def _truncates_to(column: Column, value: int | None) -> Column:
    if value is None:
        return (
            column.isNull()
            | (column <= INT_MIN - 1)
            | (column >= INT_MAX + 1)
            | column.isNaN()
        )
    return (
        (column > value - 1) & (column < value + 1) & (truncate_to_int(column) == value)
    )


def clean_arrivals_for_day(raw_df: DataFrame, day: date) -> DataFrame:
    """Return the cleaned arrivals for the lake partition of `day`."""
    month_df = clean(raw_df.filter(is_in_delivery_month(day.year, day.month)))
    return month_df.filter(col("arrival_day") == day.day)


def is_loadable() -> Column:
    """Return whether a cleaned arrival has a date that matches its partition. Never null."""
    same_year = F.year("arrival_date") == col("year")
    same_month = F.month("arrival_date") == col("month")
    return coalesce(same_year & same_month, lit(False))


def partition_date() -> Column:
    """Return a cleaned arrival's partition date, or null if it is invalid, such as 30 February."""
    return date_or_null(col("year"), col("month"), col("arrival_day"))


def filing_date() -> Column:
    """Parse a raw arrival's filing date, returning null if it is invalid."""
    return parse_compact_date(col("dtadfile"), "YYYYMMDD")


def last_allowed_date() -> Column:
    """Parse a raw arrival's admitted-until date, returning null for an open-ended stay."""
    return parse_compact_date(col("dtaddto"), "MMDDYYYY")


def drop_null_temperatures(readings: DataFrame) -> DataFrame:
    """Drop rows with a null temperature. NaN values are kept."""
    return readings.filter(col("average_temperature").isNotNull())


def filter_domestic_readings(readings: DataFrame) -> DataFrame:
    """Return the non-null readings from stations in the arrival country."""
    return drop_null_temperatures(readings).filter(col("country") == ARRIVAL_COUNTRY)


def _get_latest_readings(readings: DataFrame, location_col: str) -> DataFrame:
    return latest_per_key(readings, [location_col], "dt").withColumn("rank", lit(1))


def latest_city_readings(readings: DataFrame) -> DataFrame:
    """Return the latest non-null readings for each domestic city name, including ties."""
    return _get_latest_readings(filter_domestic_readings(readings), "city")


def latest_country_readings(readings: DataFrame) -> DataFrame:
    """Return the latest non-null readings for each country, including ties."""
    return _get_latest_readings(drop_null_temperatures(readings), "country")
