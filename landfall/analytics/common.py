"""Column expressions and aggregations shared by the reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, year

from landfall.functions.dates import sas_date


def arrival_date() -> Column:
    """Return the arrival date of a fact row."""
    return sas_date(col("arrdate"))


def arrival_month() -> list[Column]:
    """Return the `year` and `month` columns of the arrival date."""
    return [year(arrival_date()).alias("year"), month(arrival_date()).alias("month")]


def count_arrivals(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by `keys` and return the row count as `arrivals`."""
    return df.groupBy(*keys).agg(count("*").alias("arrivals"))


def sum_arrivals(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum pre-aggregated `arrivals` counts by `keys`."""
    return counts.groupBy(*keys).agg(F.sum("arrivals").alias("arrivals"))


def share_within(*keys: str) -> Column:
    """Return each row's share of total `arrivals` over a window partitioned by `keys`."""
    return col("arrivals") / F.sum("arrivals").over(Window.partitionBy(*keys))
