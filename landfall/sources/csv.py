"""Read CSV files using their header for column names. For strict positional reads, see `feeds`."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


def snake_case(name: str) -> str:
    """Convert a name such as 'AverageTemperature', 'Median Age' or 'Foreign-born' to snake_case."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", name)
    return "_".join(re.findall(r"[^\W_]+", words)).lower()


def with_snake_case_names(df: DataFrame) -> DataFrame:
    """Rename all columns to snake_case so downstream steps do not need to quote them."""
    return df.toDF(*map(snake_case, df.columns))


def read_with_header(
    spark: SparkSession,
    path: str,
    infer_types: bool = False,
    delimiter: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read RFC 4180 files, taking the column names from their header.

    Columns are strings unless `infer_types` is set, which requires an extra pass over the data.
    `multi_line` allows line breaks in quoted fields, but limits parallelism to one task per file.
    The read fails if headers differ between files or a row has the wrong number of fields.
    """
    # Disable column pruning so the parser's field count check also covers unused columns.
    return spark.read.option("columnPruning", False).csv(
        path,
        header=True,
        enforceSchema=False,
        inferSchema=infer_types,
        sep=delimiter,
        escape='"',
        multiLine=multi_line,
        mode="FAILFAST",
    )


def require_well_formed_rows(df: DataFrame, path: str) -> None:
    """Eagerly validate a `read_with_header` result, as a later filter could skip malformed rows."""
    try:
        df.count()
    except (Py4JJavaError, PySparkException) as error:
        match = re.search(
            "Malformed CSV record: (.*?)(?: SQLSTATE.*)?$", str(error), re.MULTILINE
        )
        if not match:
            raise
        raise ValueError(
            f"{path} has a line with a wrong number of fields: {match[1]}"
        ) from None
