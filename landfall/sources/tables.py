"""Parquet tables with a declared schema, partitioning and constraints."""

import hashlib
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    octet_length,
    regexp_extract,
    substr,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from landfall.operators.shaping import (
    conform_to_schema,
    create_literal_df,
    require_columns,
)
from landfall.runtime import storage
from landfall.runtime.concurrency import run_concurrently
from landfall.schemas import INT, schema_of

# One value for each partition column of a table.
Partition = tuple[int | None, ...]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Spark lists up to this many paths on the driver; above that it launches a listing job.
_MAX_EXPLICIT_PARTITION_PATHS = 32


@dataclass(frozen=True)
class ForeignKey:
    """A reference from `column` to the primary key of the `parent` table."""

    column: str
    parent: str


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition. Parquet does not enforce constraints; `landfall.quality` audits them.

    Partition columns are integers. Those not in `schema` exist only in directory names, and
    `generated` maps each of them to a function that builds its expression.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    generated: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    primary_key: str | None = None
    unique: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)


def row_position() -> list[Column]:
    """Return the `source_file` and `source_row` columns that locate a row in a Parquet scan.

    Together they distinguish duplicate rows, regardless of which task reads them. A file rewritten
    under the same name gets a new ID. Moving a partitioned table preserves its file IDs, because
    paths are hashed only from the first partition directory onward.
    """
    path = col("_metadata.file_path")
    # This runs for every row, and counting bytes is much cheaper than counting characters.
    prefix_length = octet_length(substring_index(path, "=", 1)) + 1
    # The modulo keeps the full path when it has no partition directory.
    relative_path = substr(
        path.cast("binary"), prefix_length % (octet_length(path) + 1) + 1
    )
    file_key = relative_path, "_metadata.file_size", "_metadata.file_modification_time"
    return [
        xxhash64(*file_key).alias("source_file"),
        col("_metadata.row_index").alias("source_row"),
    ]


def build_partition_filter(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a predicate that matches `columns` to `partitions` and allows partition pruning."""
    values = array(*(col(name).cast("string") for name in columns))
    partition_key = array_join(values, "/", null_replacement=str(None))
    return partition_key.isin(["/".join(map(str, key)) for key in partitions])


def fingerprint_scans(*scans: DataFrame) -> str:
    """Hash the input file names of `scans`. Every write uses new names, so it changes the hash."""
    file_names = sorted(
        path.rsplit("/", 1)[-1] for scan in scans for path in scan.inputFiles()
    )
    return hashlib.sha256("/".join(file_names).encode()).hexdigest()[:32]


class Table:
    """A Parquet table defined by `spec` and stored at `<root>/<name>`.

    Writes rebalance rows by the partition columns to avoid small files. Pass `clustered` to skip
    that shuffle when the input is already clustered by partition.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.root = root.rstrip("/")
        self.path = f"{self.root}/{spec.name}"

    def create_if_missing(self) -> "Table":
        """Create the table directory if needed, so that a new table reads as empty."""
        storage.make_dirs(self.spark, self.path)
        return self

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        extra: Sequence[Column] = (),
    ) -> DataFrame:
        """Read the table, or only `partitions`, selecting the declared columns plus `extra`."""
        if not storage.exists(self.spark, self.path):
            raise FileNotFoundError(f"there is no table at {self.path}")
        read_schema = schema_of(
            self.spec.schema, **dict.fromkeys(self.spec.generated, INT)
        )
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        if partitions is None:
            df = reader.parquet(self.path)
        else:
            df = reader.parquet(*self._folders_holding(partitions))
            df = df.filter(build_partition_filter(self.spec.partition_by, partitions))
        return df.select(*self.spec.schema.names, *extra)

    def append(self, rows: DataFrame, clustered: bool = False) -> None:
        """Append `rows` to the table."""
        self._writer(rows, clustered).mode("append").save(self.path)

    def overwrite(
        self, rows: DataFrame, within: Partition = (), clustered: bool = False
    ) -> None:
        """Overwrite the table, or only the data under the partition prefix `within`."""
        writer = self._writer(rows, clustered, depth=len(within))
        writer.mode("overwrite").save(
            self.folder(within), partitionOverwriteMode="static"
        )

    def truncate(self, within: Partition = ()) -> None:
        """Delete all rows, or only those under the partition prefix `within`."""
        self.overwrite(create_literal_df(self.spark, [], self.spec.schema), within)

    def load(self, rows: DataFrame, truncate: bool = False) -> None:
        """Append `rows`, or overwrite the table with them if `truncate` is set."""
        if truncate:
            self.overwrite(rows)
        else:
            self.append(rows)

    def replace_partitions(self, rows: DataFrame, clustered: bool = False) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        writer = self._writer(rows, clustered)
        writer.mode("overwrite").save(self.path, partitionOverwriteMode="dynamic")

    def truncate_partitions(self, partitions: Collection[Partition]) -> None:
        """Truncate `partitions`, skipping any that do not exist."""
        paths = list(
            filter(partial(storage.exists, self.spark), map(self.folder, partitions))
        )
        if not paths:
            return
        self.require_writable()
        empty_df = create_literal_df(self.spark, [], self.spec.schema).drop(
            *self.spec.partition_by
        )
        writes = [partial(empty_df.write.parquet, path, "overwrite") for path in paths]
        run_concurrently(self.spark, writes)

    def insert(self, rows: DataFrame, columns: Sequence[str]) -> None:
        """Append `rows`, mapped by position to `columns`, like `INSERT INTO t (columns) SELECT`.

        Values are cast to the table's types. Failed casts and unlisted columns become null.
        """
        schema = self.spec.schema
        unknown_columns = [name for name in columns if name not in schema.names]
        if unknown_columns:
            raise ValueError(
                f"{self.spec.name} has no columns named: {', '.join(unknown_columns)}"
            )
        if len(set(columns)) < len(columns):
            raise ValueError("the column list names a column twice")
        if len(columns) != len(rows.columns):
            raise ValueError(
                f"{len(columns)} columns are listed for {len(rows.columns)} values"
            )
        self.append(conform_to_schema(rows.toDF(*columns), schema, lenient=True))

    def adopt(self, source: "Table") -> None:
        """Move the data files of `source`, which must have the same layout, into this table.

        Files move one at a time and each row is always in exactly one of the two tables, so an
        interrupted call is safe to retry.
        """
        self.require_writable()
        for path in source.data_files():
            relative_parts = path.split("/")[-1 - len(self.spec.partition_by) :]
            storage.move(self.spark, path, "/".join([self.path, *relative_parts]))

    def data_files(self) -> list[str]:
        """Return the paths of the committed Parquet files."""
        partition_glob = "".join(f"/{name}=*" for name in self.spec.partition_by)
        return storage.glob_paths(
            self.spark, f"{self.path}{partition_glob}/[^._]*.parquet"
        )

    def files(self) -> DataFrame:
        """Return each data file's partition values and size in `bytes`, without opening it."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        partition_columns = [
            regexp_extract("path", f".*/{name}=([^/]*)/", 1).try_cast(INT).alias(name)
            for name in self.spec.partition_by
        ]
        return files_df.select(*partition_columns, col("length").alias("bytes"))

    def folder(self, partition: Partition) -> str:
        """Return the directory path for a partition or partition prefix."""
        segments = [
            f"{name}={_NULL_PARTITION_VALUE if value is None else value}"
            for name, value in zip(self.spec.partition_by, partition)
        ]
        return "/".join([self.path, *segments])

    def is_stream_sink(self) -> bool:
        """Return whether this is a streaming sink, where only files in the commit log are read."""
        return storage.exists(self.spark, f"{self.path}/_spark_metadata")

    def require_writable(self) -> None:
        """Raise `ValueError` if the table is a streaming sink."""
        if self.is_stream_sink():
            raise ValueError(
                f"{self.path} is written by a stream and takes no other writes"
            )

    def _writer(
        self, rows: DataFrame, clustered: bool, depth: int = 0
    ) -> DataFrameWriter:
        self.require_writable()
        require_columns(rows, self.spec.schema.names, f"the input of {self.spec.name}")
        generated = {
            name: build_expr() for name, build_expr in self.spec.generated.items()
        }
        static_columns = self.spec.partition_by[:depth]
        dynamic_columns = self.spec.partition_by[depth:]
        rows = (
            conform_to_schema(rows, self.spec.schema)
            .withColumns(generated)
            .drop(*static_columns)
        )
        if dynamic_columns and not clustered:
            rows = rows.hint("rebalance", *dynamic_columns)
        return rows.write.format("parquet").partitionBy(*dynamic_columns)

    def _folders_holding(self, partitions: Collection[Partition]) -> list[str]:
        if self.is_stream_sink():
            return [self.path]
        if len(partitions) > _MAX_EXPLICIT_PARTITION_PATHS:
            partitions = {key[:-1] for key in partitions}
        paths = sorted({self.folder(key) for key in partitions})
        return [path for path in paths if storage.exists(self.spark, path)]


def save_as(rows: DataFrame, root: str, name: str) -> Table:
    """Save `rows` as the table `name` under `root`, overwriting any existing table."""
    table = Table(rows.sparkSession, root, TableSpec(name, rows.schema))
    table.overwrite(rows)
    return table
