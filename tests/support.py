"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.functions.dates import date_to_sas_day
from landfall.operators.shaping import create_literal_df
from landfall.sources.inputs import INPUT_SCHEMAS

NAN = float("nan")
INF = float("inf")


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def make_arrival(
    day: date, country: float | None = 101, port: str | None = "AAA", **overrides
) -> dict:
    """Build a raw arrival that, by default, is filed in its arrival month and loads as a fact."""
    return {
        "i94yr": day.year,
        "i94mon": day.month,
        "arrdate": date_to_sas_day(day),
        "i94cit": country,
        "i94port": port,
        "i94mode": 1,
        "i94visa": 2,
        **overrides,
    }


def write_rows(path: Path, schema: StructType, rows: Iterable[dict | tuple]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_inputs(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to `folder`. Tables that are not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the inputs in `folder`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            # Materialize the table to avoid predicate pushdown: Parquet statistics ignore NaN.
            connection.read_parquet(f"{folder}/{name}.parquet").to_table(name)
        return connection.sql(sql).to_arrow_table()


def _row_sort_key(row: tuple) -> tuple:
    def value_sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (2 if value is None else 1, 0)
        return (0, round(value, 6) if isinstance(value, float) else value)

    return tuple(map(value_sort_key, row))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in ascending order, with NaN and then null last."""
    return sorted(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns)),
        key=_row_sort_key,
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_rows = collect_sorted(actual)
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    result = _to_arrow(actual)
    expected = run_sql(sql, folder)
    assert result.schema.names == expected.schema.names
    assert (
        result.schema.types == expected.schema.types
    ), f"{result.schema} != {expected.schema}"
    assert_rows(result, collect_sorted(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    query_execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )


def data_files(folder: str) -> set[str]:
    """Return the Parquet file paths under `folder`. A rewrite changes the file names."""
    return {str(path) for path in Path(folder).rglob("*.parquet")}


def fail_once(
    monkeypatch, target_class: type, method_name: str, after: bool = False
) -> None:
    """Patch a method so its next call raises `InterruptedError`, before or `after` it runs."""
    original = getattr(target_class, method_name)

    def raise_interrupted(*args, **kwargs):
        monkeypatch.setattr(target_class, method_name, original)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(target_class, method_name, raise_interrupted)
