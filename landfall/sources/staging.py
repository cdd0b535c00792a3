"""Bulk loading of source files into staging tables. Each file is loaded in full or rejected."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from landfall.operators.joins import join_lookup
from landfall.operators.shaping import create_literal_df, union_all
from landfall.runtime.scratch import materialize, temporary_folder
from landfall.schemas import FILE_LINES, TEXT, schema_of
from landfall.sources.feeds import (
    Delimited,
    JsonLines,
    LineFormat,
    read_lines,
    read_quoted_records,
)
from landfall.sources.tables import Table, TableSpec

FILE_FORMATS = ("csv", "json", "parquet")
BAD_LINES = TableSpec("bad_lines", schema_of(FILE_LINES, reason=TEXT))


class Feed(NamedTuple):
    """Raw lines from source files, with their format and expected schema."""

    lines: DataFrame
    line_format: LineFormat
    schema: StructType


def stage_lines(
    lines_df: DataFrame, line_format: LineFormat, table: Table, truncate: bool = False
) -> DataFrame:
    """Load the fully valid files in `lines_df`, and return the malformed lines of the rest.

    The malformed lines from the latest load are also saved to the sibling `<table>_bad_lines`.
    """
    schema = table.spec.schema
    error_spec = TableSpec(f"{table.spec.name}_{BAD_LINES.name}", BAD_LINES.schema)
    error_table = Table(table.spark, table.root, error_spec)
    error_table.overwrite(line_format.bad_lines(lines_df, schema))
    bad_lines_df = error_table.read()
    valid_df = join_lookup(
        lines_df, bad_lines_df.select("file_name").distinct(), "file_name", "left_anti"
    )
    table.load(line_format.records(valid_df, schema), truncate)
    return bad_lines_df


def stage_files(
    prefix: str,
    file_format: str,
    table: Table,
    pattern: str = "*",
    delimiter: str = ",",
    truncate: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Load the files under `prefix` whose names match `pattern`, and return any malformed lines.

    CSV columns are matched by position, JSON and Parquet columns by name. Parquet has no lines to
    reject, so a missing column or an incompatible value fails the load. With `multi_line`, quoted
    CSV fields may contain line breaks.
    """
    spark = table.spark
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the format must be one of {', '.join(FILE_FORMATS)}, not {file_format}"
        )
    if multi_line and file_format != "csv":
        raise ValueError("only the records of CSV files can span lines")
    if file_format == "parquet":
        table.load(spark.read.parquet(prefix, pathGlobFilter=pattern), truncate)
        return create_literal_df(spark, [], BAD_LINES.schema)
    line_format = Delimited(delimiter) if file_format == "csv" else JsonLines()
    with temporary_folder(spark, "lines") as temp_dir:
        if multi_line:
            lines_df = materialize(
                read_quoted_records(spark, prefix, pattern, temp_dir), temp_dir
            )
        else:
            lines_df = read_lines(spark, prefix, pattern, temp_dir)
        return stage_lines(lines_df, line_format, table, truncate)


def validate_feeds(feeds: Sequence[Feed], error_table: Table) -> DataFrame:
    """Report whether staging would accept each file, and write malformed lines to `error_table`."""
    error_table.overwrite(
        union_all(fmt.bad_lines(lines_df, schema) for lines_df, fmt, schema in feeds)
    )
    line_dfs = [
        feed.lines.select("file_name", feed.line_format.is_record().alias("is_record"))
        for feed in feeds
    ]
    bad_lines_df = error_table.read().select(
        "file_name", col("line_no").alias("bad_line")
    )
    return (
        union_all([*line_dfs, bad_lines_df])
        .groupBy("file_name")
        .agg(
            count_if("is_record").alias("records"),
            count("bad_line").alias("bad_lines"),
            F.min("bad_line").alias("first_bad_line"),
        )
        .withColumn("accepted", col("bad_lines") == 0)
    )
