"""Read and write relational database tables over parallel JDBC connections."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import isnull, lit

from landfall.runtime.scratch import create_scratch_dir
from landfall.schemas import TEXT
from landfall.sources.tables import TableSpec

URL_SETTING = "spark.landfall.jdbc.url"
MAX_ATTEMPTS = 3
# Databases do not index their unbounded text type, so string key columns use a bounded VARCHAR.
TEXT_KEY_SQL_TYPE = "VARCHAR(32672)"


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `options` holds additional Spark JDBC options, such as `user`."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Return a client for `url` or `spark.landfall.jdbc.url`, or else an embedded database.

        The fallback is the in-memory Derby bundled with Spark. It is only visible within its own
        process, so it works in local mode but not on a cluster.
        """
        url = url or spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"executors cannot share an embedded database; set {URL_SETTING}"
            )
        system = spark._jvm.java.lang.System
        if not system.getProperty("derby.stream.error.file"):
            system.setProperty(
                "derby.stream.error.file",
                f"{create_scratch_dir(spark, 'derby')}/derby.log",
            )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def write(self, df: DataFrame, table: str, truncate: bool = False) -> int:
        """Append `df` and return its row count, creating the table from its schema if needed.

        `truncate` empties the table first, preserving its definition. Tasks commit independently,
        and one retried after committing writes duplicates, so the row count is verified. On a
        mismatch, a truncating write is retried; an append cannot be retried and fails.
        """
        expected_count = df.count()
        for _ in range(MAX_ATTEMPTS if truncate else 1):
            self._save(
                df.filter(lit(False)), table, "overwrite" if truncate else "append"
            )
            initial_count = 0 if truncate else self.count(table)
            self._save(df, table, "append")
            inserted_count = self.count(table) - initial_count
            if inserted_count == expected_count:
                return inserted_count
        raise RuntimeError(
            f"{table} gained {inserted_count} rows instead of {expected_count}"
        )

    def create_if_missing(
        self, spec: TableSpec, parent_specs: Mapping[str, TableSpec]
    ) -> None:
        """Create a table with the column types and constraints in `spec` if it does not exist."""
        with closing(self._connect()) as connection:
            if self._jdbc.JdbcUtils.tableExists(
                connection, self._jvm_options(spec.name)
            ):
                return
        clauses = []
        for column in spec.schema:
            dtype = self.spark._jsparkSession.parseDataType(column.dataType.json())
            dtype = self._jdbc.JdbcUtils.getJdbcType(
                dtype, self._dialect
            ).databaseTypeDefinition()
            dtype = (
                TEXT_KEY_SQL_TYPE
                if column.name in _get_text_key_columns(spec)
                else dtype
            )
            not_null_clause = " NOT NULL" * (
                column.name in (spec.primary_key, *spec.required)
            )
            clauses.append(f"{self.quoted(column.name)} {dtype}{not_null_clause}")
        if spec.primary_key:
            clauses.append(f"PRIMARY KEY ({self.quoted(spec.primary_key)})")
        for key in spec.unique:
            clauses.append(
                f"CONSTRAINT {_build_constraint_name(spec, key)} UNIQUE ({self.quoted(*key)})"
            )
        for fk in spec.foreign_keys:
            target = f"{fk.parent} ({self.quoted(parent_specs[fk.parent].primary_key)})"
            clauses.append(
                f"FOREIGN KEY ({self.quoted(fk.column)}) REFERENCES {target}"
            )
        self.execute(f"CREATE TABLE {spec.name} ({', '.join(clauses)})")

    def drop_unique_key(self, spec: TableSpec, key: tuple[str, ...]) -> None:
        """Drop a unique constraint created by `create_if_missing`, if it still exists."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            table_name = (
                spec.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else spec.name
            )
            index_info = metadata.getIndexInfo(None, None, table_name, False, True)
            indexed_columns = set()
            while index_info.next():
                indexed_columns.add(index_info.getString("COLUMN_NAME"))
        if indexed_columns >= set(key):
            self.execute(
                f"ALTER TABLE {spec.name} DROP CONSTRAINT {_build_constraint_name(spec, key)}"
            )

    def insert(self, df: DataFrame, spec: TableSpec) -> None:
        """Append to a table from `create_if_missing`, whose key rejects duplicate task commits.

        Spark would bind nulls in a `TEXT_KEY_SQL_TYPE` column as a different JDBC type, so those
        rows are inserted without that column.
        """
        split_dfs = [df]
        for column in _get_text_key_columns(spec) - set(spec.required):
            null_key_dfs = [
                split_df.filter(isnull(column)).drop(column) for split_df in split_dfs
            ]
            split_dfs = [
                split_df.dropna(subset=column) for split_df in split_dfs
            ] + null_key_dfs
        for split_df in split_dfs:
            self._save(split_df, spec.name, "append")

    def execute(self, statement: str) -> None:
        """Execute a SQL statement that returns no rows."""
        with closing(self._connect()) as connection:
            connection.createStatement().executeUpdate(statement)

    def quoted(self, *columns: str) -> str:
        """Return comma-separated column names, quoted for this database's SQL dialect."""
        return ", ".join(map(self._dialect.quoteIdentifier, columns))

    @property
    def ignores_trailing_blanks(self) -> bool:
        """Whether the database ignores trailing spaces in string comparisons."""
        return self.url.split(":")[1] in ("db2", "derby", "sqlserver")

    def count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return int(self._ask(f"SELECT COUNT(*) AS total FROM {table}")[0])

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally partitioned by integer column `split_by` modulo `connections`.

        Unlike range partitioning, modulo partitioning avoids skew from outliers and gaps.
        """
        if not split_by:
            return self._reader().option("dbtable", table).load()
        partition_expr = (
            f"COALESCE(ABS(MOD({self.quoted(split_by)}, {self.connections})), 0)"
        )
        predicates = [
            f"{partition_expr} = {index}" for index in range(self.connections)
        ]
        return self._reader().jdbc(self.url, table, predicates=predicates)

    @property
    def _jdbc(self):
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    @cached_property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _jvm_options(self, table: str):
        settings = {name: str(value) for name, value in self._settings().items()}
        scala_map = self.spark._jvm.PythonUtils.toScalaMap(
            {**settings, "dbtable": table}
        )
        return self._jdbc.JdbcOptionsInWrite(scala_map)

    def _connect(self):
        return self._dialect.createConnectionFactory(self._jvm_options("unused")).apply(
            -1
        )

    def _settings(self) -> dict[str, object]:
        batch_options = {"batchsize": self.batch_size, "fetchsize": self.batch_size}
        return {
            "url": self.url,
            "numPartitions": self.connections,
            **batch_options,
            **self.options,
        }

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._settings())

    def _ask(self, query: str) -> tuple:
        return self._reader().option("query", query).load().collect()[0]

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.format("jdbc").options(**self._settings())
        writer.save(mode=mode, dbtable=table, truncate=True)


def _get_text_key_columns(spec: TableSpec) -> set[str]:
    return {
        name
        for key in spec.unique
        for name in key
        if spec.schema[name].dataType == TEXT
    }


def _build_constraint_name(spec: TableSpec, key: tuple[str, ...]) -> str:
    return "_".join([spec.name, *key, "key"])
