"""Date ranges used to load, validate and report on arrivals."""

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from landfall.functions.dates import date_to_sas_day


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def of_month(cls, year: int, month: int) -> "Period":
        """Return the period covering a calendar month."""
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def of_year(cls, year: int) -> "Period":
        """Return the period covering a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        """Return all dates in the period in ascending order."""
        return [self.first + timedelta(offset) for offset in range(len(self))]

    def to_frame(self, spark: SparkSession, date_col: str) -> DataFrame:
        """Return a DataFrame with one row per day in the column `date_col`."""
        offsets = spark.range(0, len(self), numPartitions=1)
        return offsets.select(
            date_add(lit(self.first), col("id").cast("int")).alias(date_col)
        )

    def holds_day_number(self, sas_day: Column) -> Column:
        """Return a Parquet pushdown filter for whole or fractional SAS days in the period."""
        return (sas_day >= date_to_sas_day(self.first)) & (
            sas_day < date_to_sas_day(self.last) + 1
        )
