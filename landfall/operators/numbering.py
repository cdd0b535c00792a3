"""Gap-free row numbering for tables of any size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from landfall.runtime.scratch import materialize

# `monotonically_increasing_id` puts the row index in the low bits and the partition ID above them.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], id_col: str, scratch_dir: str | None = None
) -> tuple[DataFrame, int]:
    """Number rows consecutively from 1 by `order_by`, nulls last; return them and the row count.

    A range-partitioned sort numbers each partition from zero. The result is materialized so that
    retries cannot change it, then each partition is offset by the row count of those before it.
    If `order_by` is unique, the numbering is independent of input order and partitioning.
    """
    sorted_df = df.orderBy(*map(asc_nulls_last, order_by))
    indexed = materialize(
        sorted_df.withColumn(id_col, monotonically_increasing_id()), scratch_dir
    )
    partition_id = shiftright(id_col, _ROW_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    sizes = [
        row_counts.get(index, 0) for index in range(max(row_counts, default=0) + 1)
    ]
    offsets = expr(
        f"array({', '.join(f'{start}L' for start in accumulate(sizes, initial=1))})"
    )
    return indexed.withColumn(
        id_col, offsets[partition_id] + col(id_col) % 2**_ROW_BITS
    ), sum(sizes)
