"""Read multiple SAS7BDAT files into a single DataFrame.

The input is a DataFrame of `file_name` and `content`, such as the one `read_folder` returns. A null
`content` means `file_name` is a path to read from. Large files are split into page ranges, which is
cheap, and the splits are repartitioned to parallelize the expensive decoding. For files read from
storage, only paths and byte ranges are shuffled, so there is no file size limit.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, raise_error, when
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from landfall.runtime.sizes import get_task_count
from landfall.runtime.tasks import map_batches
from landfall.schemas import BIGINT, BINARY, TEXT, schema_of
from landfall.sources import sas_decoding

SUFFIX = ".sas7bdat"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the SAS7BDAT files under `folder` for tasks to open with `pyarrow.fs`."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    return files_df.select(
        col("path").alias("file_name"), lit(None).cast(BINARY).alias("content")
    )


def decode_files(
    files_df: DataFrame,
    variables: StructType,
    encoding: str = "iso-8859-1",
    piece_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Decode all files into records, plus one status row per file with a null `record_no`.

    `variables` lists the string and double columns to read. They are matched by name, ignoring case
    and order, and are null if missing from a file. An unreadable file produces no records, and its
    status row reports the error in `problem`.
    """
    output_schema = schema_of(
        schema_of(file_name=TEXT, record_no=BIGINT, problem=TEXT), variables
    )
    decode_splits = partial(
        sas_decoding.decode_pieces,
        variables=to_arrow_schema(variables),
        output=to_arrow_schema(output_schema),
        encoding=encoding,
    )
    split_files = partial(sas_decoding.cut_files, piece_bytes=piece_bytes)
    splits_df = map_batches(
        files_df.select("file_name", "content"),
        split_files,
        from_arrow_schema(sas_decoding.SPLIT_SCHEMA),
    )
    repartitioned_df = splits_df.repartition(
        get_task_count(files_df.sparkSession), "file_name", "first_record"
    )
    return map_batches(repartitioned_df, decode_splits, output_schema)


def read_records(
    files_df: DataFrame, variables: StructType, strict: bool = False
) -> DataFrame:
    """Return one row per record, with `file_name`, a 1-based `record_no` and `variables`.

    Unreadable files are skipped, or fail the job if `strict` is set.
    """
    is_record = col("record_no").isNotNull()
    if strict:
        error_expr = raise_error(concat_ws(": ", "file_name", "problem"))
        is_record = when(col("problem").isNull(), is_record).otherwise(error_expr)
    return decode_files(files_df, variables).where(is_record).drop("problem")


def summarize_decoded_files(decoded: DataFrame) -> DataFrame:
    """Aggregate `decode_files` output into a `records` count and any `problem` for each file."""
    return decoded.groupBy("file_name").agg(
        count("record_no").alias("records"), F.max("problem").alias("problem")
    )


def find_unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the corrupt files that cannot be decoded, each with its error in `problem`."""
    decoded_df = decode_files(files_df, variables=schema_of())
    return decoded_df.where(col("problem").isNotNull()).select("file_name", "problem")
