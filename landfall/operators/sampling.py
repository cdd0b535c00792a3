"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
)

from landfall.functions.hashes import row_hash
from landfall.operators.joins import broadcast_if_small, join_null_safe
from landfall.runtime.scratch import materialize
from landfall.runtime.sizes import get_task_count

# Maximum number of duplicates of one row that a task expands at a time.
_DUPLICATES_PER_RANGE = 100_000


def with_random_draws(df: DataFrame, seed: int, draw_col: str) -> DataFrame:
    """Add a pseudorandom long `draw_col`, hashed from each row's values and duplicate index.

    Duplicates get independent draws, and the draws do not depend on row order, file layout or
    partitioning. Duplicates are counted rather than collected, and heavily duplicated rows are
    split into ranges across tasks to avoid skew.
    """
    row_counts = materialize(df.groupBy(*df.columns).agg(count("*").alias("_copies")))
    is_skewed = col("_copies") > _DUPLICATES_PER_RANGE
    range_starts = explode(sequence(lit(1), "_copies", lit(_DUPLICATES_PER_RANGE)))
    skewed = row_counts.filter(is_skewed).withColumn("_first", range_starts)
    skewed = skewed.repartition(get_task_count(df.sparkSession), "_first", *df.columns)
    ranges = (
        row_counts.filter(~is_skewed).withColumn("_first", lit(1)).unionByName(skewed)
    )
    range_end = least("_copies", col("_first") + _DUPLICATES_PER_RANGE - 1)
    exploded = ranges.withColumn("_copy", explode(sequence("_first", range_end)))
    return exploded.select(
        *df.columns, row_hash([*df.columns, "_copy"], seed).alias(draw_col)
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    draw_col: str,
    one_in: int,
    margin: float = 8.0,
) -> DataFrame:
    """Sample the ceil(n / `one_in`) rows with the lowest `draw_col` from each stratum of n rows.

    `draw_col` holds random longs and is replaced by each row's sampling `weight`.

    Avoids shuffling or sorting entire strata (Meng, "Scalable simple random sampling and stratified
    sampling", 2013). Draws more than `margin` standard deviations above the expected cutoff are
    rejected map-side, and those equally far below it are accepted without ranking. If a stratum
    misses its sample size, the margin is widened, so it affects only the cost, never the sample.
    """
    if one_in < 1 or margin <= 0:
        raise ValueError("one_in must be at least 1, and the margin above 0")
    df = df.fillna(0, [draw_col])
    sizes = df.groupBy(*strata).agg(count("*").alias("_size"))
    sizes = materialize(
        sizes.withColumn("_wanted", expr(f"(_size - 1) div {one_in:d} + 1"))
    )
    with_sizes = join_null_safe(df, broadcast_if_small(sizes), strata)
    cutoff_offset = (col(draw_col) / 2.0**64 + 0.5) * col("_size") - col("_wanted")
    while True:
        bound = margin * (sqrt("_wanted") + margin)
        filtered = with_sizes.filter(cutoff_offset < bound).withColumn(
            "_doubtful", cutoff_offset > -bound
        )
        candidates = materialize(filtered)
        candidate_counts = candidates.groupBy(*strata).agg(
            count("*").alias("_found"), count_if(~col("_doubtful")).alias("_sure")
        )
        in_bounds = col("_wanted").between(col("_sure"), col("_found")).eqNullSafe(True)
        if (
            join_null_safe(sizes, candidate_counts, strata, "left")
            .filter(~in_bounds)
            .isEmpty()
        ):
            break
        margin *= 4

    data_cols = [name for name in df.columns if name != draw_col]
    rank = col("_sure") + row_number().over(
        Window.partitionBy(*strata).orderBy(draw_col, *data_cols)
    )
    borderline = join_null_safe(
        candidates.filter("_doubtful"), candidate_counts, strata
    )
    accepted = borderline.withColumn("_place", rank).filter(
        col("_place") <= col("_wanted")
    )
    output_cols = [*data_cols, (col("_size") / col("_wanted")).alias("weight")]
    return (
        candidates.filter(~col("_doubtful"))
        .select(*output_cols)
        .union(accepted.select(*output_cols))
    )
