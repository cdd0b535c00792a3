"""Exact quantiles for low-cardinality columns, such as a number of days.

Rows are pre-aggregated by value, so each window only processes its group's distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `frequency` of each value of `value_col` per key."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))


def with_cumulative_counts(
    frequencies: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative (`at_or_below`) and total (`in_group`) non-null counts to a `histogram`."""
    window = Window.partitionBy(*keys)
    count = F.sum(when(col(value_col).isNotNull(), col("frequency")))
    return frequencies.withColumns(
        {
            "at_or_below": count.over(window.orderBy(value_col)),
            "in_group": count.over(window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate the output of `with_cumulative_counts` to the nearest-rank percentile."""
    meets_threshold = col("at_or_below") * 100 >= col("in_group") * percent
    return F.min(when(meets_threshold, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate the output of `with_cumulative_counts` to the median.

    For an even count, this is the mean of the two middle values.
    """
    upper_median = F.min(when(col("at_or_below") * 2 > col("in_group"), col(value_col)))
    return (percentile(value_col, 50) + upper_median) / 2
