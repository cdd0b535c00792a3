"""Audit stored tables against their declared constraints."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, length, lit

from landfall.operators.joins import join_lookup
from landfall.operators.shaping import union_all
from landfall.quality.checks import require_passed, sum_or_zero
from landfall.sources.tables import Table, TableSpec

_VIOLATION_TYPES = ("repeated", "orphaned", "missing", "too_long")


def audit_constraints(tables: Sequence[Table]) -> DataFrame:
    """Return one row per table with the number of rows violating each constraint type.

    `repeated` rows have a duplicate key, `orphaned` rows have an unmatched foreign key, `missing`
    rows have a null in a required column, and `too_long` rows exceed a string length limit. Every
    table needs a primary key, and every parent table must be in `tables`.
    """
    dfs_by_spec = {table.spec: table.read() for table in tables}
    primary_keys = {
        spec.name: df.select(spec.primary_key) for spec, df in dfs_by_spec.items()
    }
    violation_counts = [
        counts.withColumn("table_name", lit(spec.name))
        for spec, df in dfs_by_spec.items()
        for counts in (
            _count_row_violations(spec, df, primary_keys),
            _count_duplicate_rows(spec, df),
        )
    ]
    sums = [
        sum_or_zero(col(name)).alias(name) for name in ("row_count", *_VIOLATION_TYPES)
    ]
    results = union_all(violation_counts).groupBy("table_name").agg(*sums)
    return results.withColumn("passed", greatest(*_VIOLATION_TYPES) == 0)


def require_integrity(audit_results: DataFrame) -> None:
    """Raise on uniqueness, foreign key or not-null violations. Length violations are ignored."""
    is_valid = greatest("repeated", "orphaned", "missing") == 0
    require_passed(
        audit_results.withColumn("passed", is_valid), "keys and required columns"
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def _count_row_violations(
    spec: TableSpec, df: DataFrame, primary_keys: Mapping[str, DataFrame]
) -> DataFrame:
    orphan_conditions = []
    for fk in spec.foreign_keys:
        match_flag = f"_found_{fk.column}"
        parent_keys = primary_keys[fk.parent].toDF(fk.column).distinct()
        df = join_lookup(
            df, parent_keys.withColumn(match_flag, lit(True)), fk.column, "left"
        )
        orphan_conditions.append(col(fk.column).isNotNull() & col(match_flag).isNull())
    null_conditions = (
        col(name).isNull() for name in (spec.primary_key, *spec.required)
    )
    too_long_conditions = (
        length(name) > limit for name, limit in spec.max_lengths.items()
    )
    return df.select(
        count("*").alias("row_count"),
        count_if(_any_of(orphan_conditions)).alias("orphaned"),
        count_if(_any_of(null_conditions)).alias("missing"),
        count_if(_any_of(too_long_conditions)).alias("too_long"),
    )


def _find_duplicate_keys(
    df: DataFrame, key: Sequence[str], count_alias: str
) -> DataFrame:
    non_null = df.filter(~_any_of(col(column).isNull() for column in key))
    return (
        non_null.groupBy(*key)
        .agg(count("*").alias(count_alias))
        .filter(col(count_alias) > 1)
    )


def _count_duplicate_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
    if not spec.unique:
        duplicate_keys = _find_duplicate_keys(df, [spec.primary_key], "_rows")
        return duplicate_keys.select(sum_or_zero(col("_rows")).alias("repeated"))
    # Flag individual rows so that a row violating several unique keys is counted only once.
    flagged, duplicate_flags = df, []
    for index, key in enumerate([(spec.primary_key,), *spec.unique]):
        flagged = flagged.join(
            _find_duplicate_keys(df, key, f"_rows_{index}"), list(key), "left"
        )
        duplicate_flags.append(col(f"_rows_{index}").isNotNull())
    return flagged.select(count_if(_any_of(duplicate_flags)).alias("repeated"))
