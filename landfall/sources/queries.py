"""Predefined queries that run the readers and writers against an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from landfall.defaults import RUN_DATE
from landfall.functions.dates import sas_day_number
from landfall.plans.cleaning import clean_arrivals_for_day
from landfall.runtime.scratch import materialize, create_scratch_dir, temporary_folder
from landfall.schemas import (
    AIRPORTS,
    DATE,
    DEMOGRAPHICS,
    SAS_ARRIVALS,
    TEMPERATURE,
    TEXT,
    schema_of,
)
from landfall.sources import sas
from landfall.sources.feeds import Delimited, JsonLines, LineFormat
from landfall.sources.inputs import Inputs
from landfall.sources.jdbc import Database
from landfall.sources.staging import BAD_LINES, Feed, stage_lines, validate_feeds
from landfall.sources.tables import Table, TableSpec

# Feed definitions: (file name prefix, file name suffix, line format, schema).
AIRPORT_CSV = ("airports/", ".csv", Delimited(","), AIRPORTS)
AIRPORT_JSON = ("airports/", ".json", JsonLines(), AIRPORTS)
DEMOGRAPHIC_CSV = ("demographics/", ".csv", Delimited(";"), DEMOGRAPHICS)

ROUNDED_READINGS = TableSpec(
    "rounded_readings",
    schema_of(
        country=TEXT,
        reading_date=DATE,
        uncertainty=TEMPERATURE,
        temperature=TEMPERATURE,
        note=TEXT,
    ),
)


def _build_feed(
    inputs: Inputs,
    prefix: str,
    suffix: str,
    line_format: LineFormat,
    schema: StructType,
) -> Feed:
    file_name = col("file_name")
    lines_df = inputs.read("feed_lines").filter(
        file_name.startswith(prefix) & file_name.endswith(suffix)
    )
    return Feed(lines_df, line_format, schema)


def _staged(feed: Feed, name: str) -> DataFrame:
    spark = feed.lines.sparkSession
    table = Table(
        spark, create_scratch_dir(spark, "staging"), TableSpec(name, feed.schema)
    )
    stage_lines(feed.lines, feed.line_format, table)
    return table.read()


def _read_sas_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = Inputs(spark, data_dir).read("arrival_files")
    return files_df.filter(col("file_name").endswith(sas.SUFFIX))


def stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return comma-separated airport records, skipping files with invalid lines."""
    return _staged(
        _build_feed(Inputs(spark, data_dir), *AIRPORT_CSV), "staging_airports"
    )


def stage_csv_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return semicolon-separated demographics, skipping files with invalid lines."""
    return _staged(
        _build_feed(Inputs(spark, data_dir), *DEMOGRAPHIC_CSV), "staging_demographics"
    )


def stage_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return JSON airport records, skipping files with invalid lines."""
    return _staged(
        _build_feed(Inputs(spark, data_dir), *AIRPORT_JSON), "staging_airports"
    )


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file in the three feeds passes staging validation, and where it fails."""
    inputs = Inputs(spark, data_dir)
    feeds = [
        _build_feed(inputs, *spec)
        for spec in (AIRPORT_CSV, AIRPORT_JSON, DEMOGRAPHIC_CSV)
    ]
    return validate_feeds(
        feeds, Table(spark, create_scratch_dir(spark, "validation"), BAD_LINES)
    )


def scan_sas7bdat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable SAS7BDAT files, with file name and record number."""
    return sas.read_records(_read_sas_files(spark, data_dir), SAS_ARRIVALS)


def sas_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count or read error for each SAS7BDAT file."""
    return sas.summarize_decoded_files(
        sas.decode_files(_read_sas_files(spark, data_dir), variables=schema_of())
    )


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert country temperatures by position into a table whose column order and types differ."""
    table = Table(
        spark, create_scratch_dir(spark, "insert"), ROUNDED_READINGS
    ).create_if_missing()
    readings_df = Inputs(spark, data_dir).read("country_temperatures")
    table.insert(readings_df, ["reading_date", "temperature", "uncertainty", "country"])
    return table.read()


def write_jdbc(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE, url: str | None = None
) -> DataFrame:
    """Truncate and load a JDBC staging table twice with one day's arrivals, then read it back."""
    database = Database.configured(spark, url)
    arrivals_df = clean_arrivals_for_day(
        Inputs(spark, data_dir).read("raw_arrivals"), day
    )
    sas_date_columns = {
        "arrdate": sas_day_number(col("arrival_date")),
        "depdate": sas_day_number(col("departure_date")),
    }
    with temporary_folder(spark, "day") as scratch_dir:
        staged_df = materialize(arrivals_df.withColumns(sas_date_columns), scratch_dir)
        for _ in range(2):
            database.write(staged_df, "staging_immigration", truncate=True)
    return database.read("staging_immigration", split_by="age")
