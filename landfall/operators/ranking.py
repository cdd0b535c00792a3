"""Skew-resistant row selection and ranking that avoids sending all rows of a key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dense_rank,
    desc,
    isnull,
    row_number,
    struct,
)

from landfall.operators.joins import broadcast_if_small, join_null_safe
from landfall.runtime.scratch import materialize


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the rows with the latest `time_col` per key, including ties. Null keys compare equal.

    The maximum per key is materialized first. If that result is small enough to broadcast, the
    input is filtered without a shuffle.
    """
    max_times = materialize(df.groupBy(*keys).agg(F.max(time_col).alias(time_col)))
    return join_null_safe(
        df, broadcast_if_small(max_times), [*keys, time_col], "left_semi"
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds half that of an average shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    rows_per_partition = key_counts.select(F.sum("_rows") / num_partitions).scalar()
    return materialize(
        key_counts.filter(2 * col("_rows") > rows_per_partition).select(*keys)
    )


def rank_newest_first(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add a dense `rank` within each key, ordered by `time_col` descending.

    Non-skewed keys use a window directly. For hot keys, only the distinct times are ranked (their
    number is bounded by the date range) and the ranks are joined back to the rows.
    """
    rank = dense_rank().over(Window.partitionBy(*keys).orderBy(desc(time_col)))
    hot_keys = broadcast_if_small(find_hot_keys(df, keys))
    if hot_keys.isEmpty():
        return df.withColumn("rank", rank)
    non_skewed = join_null_safe(df, hot_keys, keys, "left_anti").withColumn(
        "rank", rank
    )
    skewed = join_null_safe(df, hot_keys, keys, "left_semi")
    ranks = materialize(
        skewed.select(*keys, time_col).distinct().withColumn("rank", rank)
    )
    return non_skewed.unionByName(
        join_null_safe(skewed, broadcast_if_small(ranks), [*keys, time_col])
    )


def lowest_per_key(
    df: DataFrame, keys: Sequence[str], priority_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the lowest row by `priority_cols`, then by the other columns.

    Nulls sort last and null keys compare equal. Partial aggregation means that each task shuffles
    only one row per key.
    """
    sort_cols = [
        *priority_cols,
        *(name for name in df.columns if name not in (*keys, *priority_cols)),
    ]
    fields = []
    for name in sort_cols:
        fields += [isnull(name).alias(f"_no_{name}"), name]
    lowest = df.groupBy(*keys).agg(F.min(struct(*fields)).alias("_lowest"))
    return lowest.select(*keys, "_lowest.*").select(*df.columns)


def _descending_order(measure: str, tiebreakers: Sequence[str]) -> list[Column]:
    return [desc(measure), *(asc_nulls_last(name) for name in tiebreakers)]


def top_k(df: DataFrame, measure: str, tiebreakers: Sequence[str], k: int) -> DataFrame:
    """Return the top `k` rows, sorted by `measure` descending and then `tiebreakers` ascending."""
    return df.orderBy(*_descending_order(measure, tiebreakers)).limit(k)


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], measure: str, tiebreakers: Sequence[str], k: int
) -> DataFrame:
    """Return the `top_k` rows per key, with a 1-based `position` column."""
    window = Window.partitionBy(*keys).orderBy(*_descending_order(measure, tiebreakers))
    return df.withColumn("position", row_number().over(window)).filter(
        col("position") <= k
    )
