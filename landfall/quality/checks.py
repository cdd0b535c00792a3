"""Generic data quality checks for any table."""

import logging
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from landfall.operators.shaping import create_literal_df, require_columns
from landfall.runtime.concurrency import run_concurrently
from landfall.schemas import BIGINT, BOOLEAN, TEXT, schema_of

log = logging.getLogger(__name__)

_MAX_FAILURES_SHOWN = 10

# A predicate on a column's non-null values.
Bound = Callable[[Column], Column]


class CheckFailed(ValueError):
    """Raised when a check result contains failing rows."""


def require_passed(results: DataFrame, check_name: str = "data quality") -> None:
    """Raise `CheckFailed` with sample failures unless every row of `results` passed."""
    failures = results.where(~col("passed").eqNullSafe(True)).take(_MAX_FAILURES_SHOWN)
    if failures:
        lines = [
            ", ".join(f"{k}={v}" for k, v in row.asDict().items()) for row in failures
        ]
        raise CheckFailed("\n  ".join([f"check failed: {check_name}", *lines]))


@dataclass(frozen=True)
class ScalarCheck:
    """A SQL query and a condition on its scalar result (first row, first column)."""

    name: str
    query: str
    condition: Callable[[Any], bool]


def run_scalar_checks(
    spark: SparkSession,
    checks: Sequence[ScalarCheck],
    parameters: Mapping[str, object] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    observed_type: DataType = BIGINT,
) -> DataFrame:
    """Run the checks and return `check_name`, `observed`, `passed` and `remark` for each.

    Queries can reference `parameters` as `:name`, `tables` as `{name}`, and any view. The condition
    receives the uncast value, with null as `None`. A value that cannot be cast losslessly to
    `observed_type` is reported in `remark` instead. If a query or condition raises, or a result has
    no rows or columns, that check fails without affecting the others.
    """

    def run_check(check: ScalarCheck) -> tuple:
        observed = None
        try:
            row = _run_parameterized_query(
                spark, check.query, parameters or {}, tables or {}
            ).first()
            if not row:
                return check.name, None, False, "the query gave no cell"
            observed = _cast_lossless(row[0], observed_type)
            remark = (
                f"the cell is {row[0]}"
                if observed is None and row[0] is not None
                else None
            )
            return check.name, observed, bool(check.condition(row[0])), remark
        except Exception as error:
            log.error("the check %s raised: %s", check.name, error)
            return (
                check.name,
                observed,
                False,
                f"{type(error).__name__}: {error}".splitlines()[0],
            )

    results = run_concurrently(spark, [partial(run_check, check) for check in checks])
    schema = schema_of(
        check_name=TEXT, observed=observed_type, passed=BOOLEAN, remark=TEXT
    )
    return create_literal_df(spark, results, schema)


def _run_parameterized_query(
    spark: SparkSession,
    query: str,
    parameters: Mapping,
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Run `query`, escaping any literal braces that are not placeholders for `tables`."""
    used_tables = {name: df for name, df in tables.items() if f"{{{name}}}" in query}
    if used_tables:
        table_or_brace = rf"\{{(?:{'|'.join(map(re.escape, used_tables))})\}}|([{{}}])"
        query = re.sub(table_or_brace, lambda match: match[0] + (match[1] or ""), query)
    return spark.sql(query, dict(parameters), **used_tables)


def _cast_lossless(value: Any, data_type: DataType) -> Any:
    try:
        converted = pa.scalar(value).cast(to_arrow_type(data_type)).as_py()
    except pa.ArrowException:
        return None
    return converted if converted == value else None


def sum_or_zero(value: Column) -> Column:
    """Sum `value`, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def _with_passed_flag(results: DataFrame) -> DataFrame:
    return results.withColumn("passed", col("observed") == 0)


def _count_by_key(
    df: DataFrame, key: Sequence[str], count_column: str | None = None
) -> DataFrame:
    for name in key:
        df = df.where(col(name).isNotNull())
    return df.groupBy(*key).agg(F.sum(count_column or lit(1)).alias("_rows"))


def check_unique(check_name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count duplicated `key` values and their rows beyond the first (`surplus_rows`).

    Rows with a null in the key are ignored, as with a SQL UNIQUE constraint.
    """
    duplicate_keys = _count_by_key(df, key).where(col("_rows") > 1)
    return _with_passed_flag(
        duplicate_keys.select(
            lit(check_name).alias("check_name"),
            count("*").alias("observed"),
            sum_or_zero(col("_rows") - 1).alias("surplus_rows"),
        )
    )


def check_foreign_key(
    check_name: str,
    child: DataFrame,
    parent: DataFrame,
    on: Mapping[str, str],
    count_column: str | None = None,
) -> DataFrame:
    """Count the rows and distinct keys in `child` that have no match in `parent`.

    `on` maps child columns to parent columns. Keys containing a null are not checked. Rows are
    aggregated by key before the join to avoid skew from hot keys. If `child` is pre-aggregated,
    `count_column` names the column that holds its row counts.
    """
    parent_keys = (
        parent.select(*on.values()).toDF(*on).distinct().withColumn("_found", lit(True))
    )
    is_orphan = col("_found").isNull()
    return _with_passed_flag(
        _count_by_key(child, list(on), count_column)
        .join(parent_keys, list(on), "left")
        .select(
            lit(check_name).alias("check_name"),
            sum_or_zero(col("_rows")).alias("checked"),
            sum_or_zero(when(is_orphan, col("_rows"))).alias("observed"),
            count_if(is_orphan).alias("orphan_values"),
        )
    )


def _aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Aggregate all columns in one pass and return one row per column."""
    metric_structs = [
        struct(lit(name).alias("column_name"), *aggregates)
        for name, aggregates in metrics.items()
    ]
    return df.select(array(*metric_structs).alias("entries")).select(inline("entries"))


def check_not_null(df: DataFrame, required_columns: Collection[str]) -> DataFrame:
    """Count the nulls in every column. Only `required_columns` can fail."""
    require_columns(df, required_columns, "the checked table")
    metrics = {
        name: [
            lit(name in required_columns).alias("required"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("observed"),
        ]
        for name in df.columns
    }
    passed = ~col("required") | (col("observed") == 0)
    return _aggregate_per_column(df, metrics).withColumn("passed", passed)


def max_length(code_points: int) -> Bound:
    """Return a predicate that limits string length to `code_points`, including whitespace."""
    return lambda column: length(column) <= code_points


def signed_bits(bits: int) -> Bound:
    """Return a predicate for values whose floor fits a signed integer of this width. NaN fails."""
    return lambda column: (column >= -(2 ** (bits - 1))) & (column < 2 ** (bits - 1))


def check_rules(
    df: DataFrame, rules: Mapping[str, Column], label: str = "check_name"
) -> DataFrame:
    """Count violations of each rule in one pass, skipping rows where the rule evaluates to null."""
    results = df.select(*(rule.alias(name) for name, rule in rules.items()))
    metrics = {
        name: [count(name).alias("checked"), count_if(~col(name)).alias("observed")]
        for name in rules
    }
    return _with_passed_flag(_aggregate_per_column(results, metrics)).withColumnRenamed(
        "column_name", label
    )


def check_bounds(df: DataFrame, bounds: Mapping[str, Bound]) -> DataFrame:
    """Count out-of-bounds values per column. Nulls are ignored."""
    rules = {name: predicate(col(name)) for name, predicate in bounds.items()}
    return check_rules(df, rules, label="column_name")
