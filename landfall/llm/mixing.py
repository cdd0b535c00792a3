"""Mix data sources according to target weights, with a cap on epochs per source.

Capped water-filling converts weights into target sizes: a source that would need more than
`max_epochs` epochs is clamped to that cap, and its shortfall is redistributed among the others by
weight until no source exceeds its cap. Each document is then emitted once per whole epoch of its
source. For the remaining fractional epoch, documents are sampled in seeded random order until the
total is closest to the target, so each source is within half a document of its target.

Sizes are word counts. A null text has size zero, and a null `source` is treated as its own source.
Sources with no words or no positive weight are excluded. Rows with the same id and text get the
same random draw. Empty input produces an empty mix, and other columns do not affect sampling.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from landfall.llm import documents
from landfall.operators.joins import broadcast_if_small, join_null_safe
from landfall.operators.numbering import number_rows
from landfall.runtime.scratch import materialize

MAX_EPOCHS = 3.0
SEED = 0

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 62


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    `sources` has one row per `source`, with its `source_size`, `target`, `whole_epochs` and
    `cutoff`. A document whose random draw is below the cutoff is emitted one extra time.
    """

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target` and `repeats` for each row."""
        joined = join_null_safe(
            self.sizes, broadcast_if_small(self.sources), ["source"]
        )
        repeats = _repeat_count(col("draw"), struct("whole_epochs", "cutoff")).alias(
            "repeats"
        )
        return joined.select(
            "doc_id", "source", "size", "source_size", "target", repeats
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit each row of `docs` the planned number of times, preserving all columns."""
        rule_col, copy_col = (
            documents.unique_column_name(docs, name) for name in ("rule", "copy")
        )
        rules = self.sources.select(
            struct("source", "whole_epochs", "cutoff").alias(rule_col)
        )
        join_condition = col("source").eqNullSafe(col(rule_col)["source"])
        copies = array_repeat(
            lit(0), _repeat_count(_random_draw(self.seed), col(rule_col))
        )
        joined = docs.join(broadcast_if_small(rules), join_condition)
        return joined.withColumn(copy_col, explode(copies)).drop(rule_col, copy_col)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> MixPlan:
    """Plan a mix containing `size_ratio` times the word count of `docs`.

    `weights` needs `source` and `weight` columns. If the epoch caps make the requested size
    unreachable, every weighted source is sampled up to its cap.
    """
    if size_ratio < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    size = (
        regexp_count(documents.text(), lit(_WORD_PATTERN)).cast("bigint").alias("size")
    )
    sizes = materialize(
        docs.select(
            documents.doc_id(), "source", size, _random_draw(seed).alias("draw")
        )
    )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = join_null_safe(totals, weights, ["source"], "left")
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0.0))))

    targets = water_fill(sources, size_ratio, max_epochs)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumn("whole_epochs", epochs.cast("int"))
    source_plans = join_null_safe(
        targets, _compute_cutoffs(sizes, targets), ["source"], "left"
    )
    return MixPlan(sizes, materialize(source_plans.fillna({"cutoff": 0})), seed)


def water_fill(sources: DataFrame, size_ratio: float, max_epochs: float) -> DataFrame:
    """Add a `target` column, computed from `source_size` and `weight` by capped water-filling.

    The level is the number of words per unit of weight. Each iteration clamps the sources that
    reach their cap at the current level, then raises the level to redistribute the excess. Only
    four aggregates are collected to the driver per iteration.
    """
    cap = col("source_size") * float(max_epochs)
    level, prev_num_clamped = 0.0, None
    while True:
        is_clamped = cap <= col("weight") * level
        total_words, num_clamped, clamped_words, unclamped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_clamped),
            F.sum(when(is_clamped, cap).otherwise(0.0)),
            F.sum(when(~is_clamped, col("weight"))),
        ).first()
        if num_clamped == prev_num_clamped or not unclamped_weight:
            return sources.withColumn("target", least(cap, col("weight") * level))
        level = max(
            level, (size_ratio * total_words - clamped_words) / unclamped_weight
        )
        prev_num_clamped = num_clamped


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights to sources by cycling through `pattern`, in code point order, nulls last."""
    numbered, _ = number_rows(docs.select("source").distinct(), ["source"], "place")
    weight = lit(list(map(float, pattern)))[
        ((col("place") - 1) % len(pattern)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _compute_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the draw cutoff that fills each source's fractional epoch.

    The search runs in two passes: first across ranges of draws, then within one range. A source
    with n documents has √n ranges, so no window partition holds much more than √n rows.
    """
    quotas = targets.select(
        "source",
        (col("target") - col("whole_epochs") * col("source_size")).alias("quota"),
        ceil(sqrt("documents")).alias("ranges"),
    )
    docs = join_null_safe(
        sizes, broadcast_if_small(quotas.filter("quota > 0")), ["source"]
    )
    docs = docs.withColumn("range", floor(col("draw") / 2**_DRAW_BITS * col("ranges")))
    boundary_ranges = materialize(_find_quota_boundary(docs, "range").drop("size"))
    boundary_docs = join_null_safe(
        docs.drop("quota"), broadcast_if_small(boundary_ranges), ["source", "range"]
    )
    is_included = 2 * col("quota") >= col("size")
    cutoff = (col("draw") + is_included.cast("int")).alias("cutoff")
    return _find_quota_boundary(boundary_docs, "draw").select("source", cutoff)


def _find_quota_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each source's cumulative `size` reaches its quota.

    The returned `quota` is the amount still unfilled before that value.
    """
    totals = df.groupBy("source", "quota", order_col).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("size")
    return totals.withColumn("quota", col("quota") - preceding_size).filter(
        "quota > 0 AND quota <= size"
    )


def _random_draw(seed: int) -> Column:
    hashed = xxhash64(lit(seed), documents.doc_id(), documents.text())
    return shiftrightunsigned(hashed, 64 - _DRAW_BITS)


def _repeat_count(draw: Column, rule: Column) -> Column:
    return rule["whole_epochs"] + (draw < rule["cutoff"]).cast("int")
