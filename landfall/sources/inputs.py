"""Locate and read the input datasets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall import schemas
from landfall.operators.shaping import conform_to_schema, require_columns
from landfall.runtime import storage
from landfall.sources import csv, feeds, sas

INPUT_SCHEMAS = {
    "raw_arrivals": schemas.RAW_ARRIVALS,
    "arrival_files": schemas.FILE_CONTENTS,
    "countries": schemas.COUNTRIES,
    "ports": schemas.PORTS,
    "address_states": schemas.ADDRESS_STATES,
    "airports": schemas.AIRPORTS,
    "airport_updates": schemas.AIRPORTS,
    "demographics": schemas.DEMOGRAPHICS,
    "city_temperatures": schemas.CITY_TEMPERATURES,
    "country_temperatures": schemas.COUNTRY_TEMPERATURES,
    "feed_lines": schemas.FILE_LINES,
}

_SUFFIXES = (".parquet", ".csv", sas.SUFFIX)
# Per-dataset CSV overrides. By default, columns are mapped by position and separated by commas.
_HEADER_MAPPED_INPUTS = ("raw_arrivals", "city_temperatures", "country_temperatures")
_DELIMITERS = {"demographics": ";"}


class Inputs:
    """Reader for the `<name>.parquet` or `<name>.csv` datasets (files or directories) in `folder`.

    Raw arrivals may also be `.sas7bdat`. `locations` overrides the paths of individual datasets.
    If a directory has no extension, its format is detected from the files it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.locations = dict(locations or {})
        unknown_names = sorted(self.locations.keys() - INPUT_SCHEMAS.keys())
        if unknown_names:
            raise ValueError(f"there are no inputs named: {', '.join(unknown_names)}")

    def locate(self, name: str) -> str:
        """Return the path of a dataset."""
        default_paths = [f"{self.folder}/{name}{suffix}" for suffix in _SUFFIXES]
        paths = (
            [self.locations[name].rstrip("/")]
            if name in self.locations
            else default_paths
        )
        for path in paths:
            if storage.glob_exists(self.spark, path):
                return path
        raise FileNotFoundError(f"{name} is not at {' or '.join(paths)}")

    def is_parquet(self, name: str) -> bool:
        """Return whether a dataset is stored as Parquet."""
        return self._suffix(self.locate(name)) == ".parquet"

    def read(self, name: str) -> DataFrame:
        """Read a dataset with its declared schema.

        Columns missing from the source files are omitted, so a job that references one fails.
        """
        return self._read(name, needed=())

    def read_checked(self, name: str, needed: Sequence[str] | None = None) -> DataFrame:
        """Read a dataset, failing if a `needed` column (default: all declared columns) is missing.

        SAS files skip this check because their columns vary between deliveries.
        """
        return self._read(name, needed or INPUT_SCHEMAS[name].names)

    def _read(self, name: str, needed: Sequence[str]) -> DataFrame:
        path = self.locate(name)
        suffix = self._suffix(path)
        if suffix == sas.SUFFIX and name == "raw_arrivals":
            return self._read_sas(path)
        if suffix == ".csv" and name in _HEADER_MAPPED_INPUTS:
            return self._read_csv_by_header(name, path, needed)
        if suffix == ".csv":
            return self._read_csv_by_position(name, path)
        df = self.spark.read.parquet(path)
        require_columns(df, needed, path)
        schema = _get_declared_schema(name, df)
        return (
            df if df.schema == schema else self.spark.read.schema(schema).parquet(path)
        )

    def _suffix(self, path: str) -> str:
        if path.endswith(_SUFFIXES):
            return path[path.rindex(".") :]
        for suffix in _SUFFIXES:
            if storage.glob_exists(self.spark, f"{path}/*{suffix}"):
                return suffix
        return ".parquet"

    def _read_sas(self, path: str) -> DataFrame:
        files_df = sas.read_folder(self.spark, path)
        records_df = sas.read_records(files_df, schemas.SAS_ARRIVALS, strict=True)
        return conform_to_schema(records_df, schemas.RAW_ARRIVALS, lenient=True)

    def _read_csv_by_header(
        self, name: str, path: str, needed: Sequence[str]
    ) -> DataFrame:
        df = csv.with_snake_case_names(csv.read_with_header(self.spark, path))
        require_columns(df, needed, path)
        csv.require_well_formed_rows(df, path)
        return conform_to_schema(df, _get_declared_schema(name, df))

    def _read_csv_by_position(self, name: str, path: str) -> DataFrame:
        lines_df = feeds.read_lines(self.spark, path)
        schema = INPUT_SCHEMAS[name]
        line_format = feeds.Delimited(_DELIMITERS.get(name, ","))
        bad_line = (
            line_format.bad_lines(lines_df, schema)
            .orderBy("file_name", "line_no")
            .first()
        )
        if bad_line:
            raise ValueError(
                f"{bad_line.file_name}, line {bad_line.line_no}: {bad_line.reason}"
            )
        return line_format.records(lines_df, schema)


def _get_declared_schema(name: str, df: DataFrame) -> StructType:
    source_columns = {column.lower() for column in df.columns}
    return StructType(
        [field for field in INPUT_SCHEMAS[name] if field.name in source_columns]
    )
