"""Extrapolation of temperature series, which end before the years covered by the arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, regr_intercept, regr_slope

from landfall.schemas import STATION_KEY


def project_temperatures(readings: DataFrame, year: int) -> DataFrame:
    """Return the least-squares `slope` and projection for `year` per station and calendar month.

    Non-finite readings are ignored, and groups with fewer than three distinct years are dropped.
    """
    finite = readings.filter(F.abs("average_temperature") < float("inf"))
    points = finite.withColumns(
        {"month": month("dt"), "x": (F.year("dt") - year).cast("bigint")}
    )
    x = col("x")
    # The sum of (x - min_x) * (max_x - x) is positive if and only if a third year lies between
    # the extremes. This avoids the extra shuffle of a distinct count.
    min_x = F.min(x).cast("decimal(8,0)")
    max_x = F.max(x).cast("decimal(8,0)")
    interior_sum = (
        (min_x + max_x) * F.sum(x) - F.sum(x * x) - min_x * max_x * count("*")
    )
    trends = points.groupBy(*STATION_KEY, "month").agg(
        count("*").alias("readings"),
        regr_slope("average_temperature", x).alias("slope"),
        regr_intercept("average_temperature", x).alias("projected"),
        (interior_sum > 0).alias("three_years"),
    )
    return trends.filter("three_years").drop("three_years")
