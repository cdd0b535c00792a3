"""Helpers for validating DataFrames and conforming them to a schema."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def require_columns(df: DataFrame, required_cols: Iterable[str], source: str) -> None:
    """Raise a `ValueError` naming `source` and its missing required columns, if there are any."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required_cols if name.lower() not in present]
    if missing:
        raise ValueError(f"{source} lacks the columns: {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, lenient: bool = False
) -> DataFrame:
    """Select and cast the columns of `schema` by name, filling missing columns with null.

    An invalid cast fails the job, or returns null if `lenient` is set.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    present = {name.lower() for name in source_types}

    def cast_field(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return field.name
        column = col(field.name) if field.name.lower() in present else lit(None)
        cast = column.try_cast if lenient else column.cast
        return cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. It has a known size and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
