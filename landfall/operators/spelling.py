"""Fuzzy string matching by edit distance without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    when,
)

from landfall.operators.joins import join_lookup
from landfall.operators.ranking import lowest_per_key
from landfall.runtime.scratch import materialize


def fuzzy_match(probes: DataFrame, names: DataFrame, max_distance: int) -> DataFrame:
    """Return the closest `name` and its `distance` for each `probe` within `max_distance` edits.

    Both inputs have a single string column. Ties are broken by name in ascending order.

    If a string is split into k + 1 segments, at least one is unchanged after k edits, and shifts
    by at most the number of preceding edits (Li, Deng, Wang and Feng, "Pass-Join", 2011). An
    equi-join on segments therefore finds every true match, and the edit distance is only computed
    for those candidate pairs.
    """
    num_segments = max_distance + 1

    def explode_range(first: Column | int, last: Column | int) -> Column:
        return explode(sequence(lit(first), lit(last)))

    def extract_segment(text_col: str, shift: Column | int) -> Column:
        start, end = (
            floor((col("segment") + step) * col("size") / num_segments).cast("int")
            for step in (0, 1)
        )
        return when(
            start + shift >= 0, col(text_col).substr(start + shift + 1, end - start)
        )

    probe_segments = (
        probes.toDF("probe")
        .distinct()
        .withColumns(
            {"size": length("probe"), "segment": explode_range(0, max_distance)}
        )
        .withColumn("piece", extract_segment("probe", 0))
    )
    # At least one unchanged segment i has at most i edits before it, which bounds the shift.
    name_segments = (
        names.toDF("name")
        .withColumn(
            "size",
            explode_range(length("name") - max_distance, length("name") + max_distance),
        )
        .withColumn("segment", explode_range(0, max_distance))
        .withColumn("shift", explode_range(-col("segment"), col("segment")))
        .withColumn("piece", extract_segment("name", col("shift")))
    )
    candidates = join_lookup(
        name_segments, materialize(probe_segments), ["size", "segment", "piece"]
    )
    distance = levenshtein("probe", "name", max_distance).alias("distance")
    matches = candidates.select("probe", "name", distance).filter(col("distance") >= 0)
    return lowest_per_key(matches, ["probe"], ["distance"])
