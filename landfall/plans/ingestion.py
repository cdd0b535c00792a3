"""Resumable ingestion of monthly deliveries into the lake."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from landfall.operators.joins import join_lookup
from landfall.plans.cleaning import REQUIRED_COLUMNS, clean, is_in_delivery_month
from landfall.plans.lake import DAY_PARTITION_COLUMNS, Lake
from landfall.runtime import storage
from landfall.runtime.concurrency import run_concurrently
from landfall.runtime.scratch import materialize, temporary_folder
from landfall.schemas import BIGINT, INT, SAS_ARRIVALS, TEXT, schema_of
from landfall.sources import sas
from landfall.sources.tables import Partition, Table, TableSpec

log = logging.getLogger(__name__)

# Matches monthly file names such as i94_aug16_sub.sas7bdat.
MONTHLY_FILE_PATTERN = (
    r"i94_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec){year:02d}_sub\.sas7bdat"
)

FILE_LEDGER = TableSpec(
    "ingested_files", schema_of(run=INT, file_name=TEXT, records=BIGINT, problem=TEXT)
)


def filter_monthly_files(files: DataFrame, year: int) -> DataFrame:
    """Keep files whose name matches the monthly pattern for `year`, in any directory."""
    return files.filter(
        col("file_name").rlike(
            rf"(\A|/){MONTHLY_FILE_PATTERN.format(year=year % 100)}\z"
        )
    )


def ingest_files(
    files: DataFrame,
    year: int,
    lake: Lake,
    before_commit: Callable[[list[Partition]], None] | None = None,
) -> DataFrame:
    """Ingest each of the year's monthly SAS7BDAT files exactly once and return the file ledger.

    Files the ledger lists as ingested are skipped, and unreadable ones are retried. A run stages
    its records, then their ledger entries, and commits them in that order. If it is interrupted
    before the entries are staged, the next run decodes again; otherwise it completes the commit.
    Existing rows are never modified. `before_commit` receives the partitions that will gain rows.
    """
    lake.arrivals.require_writable()
    lake.finish_rewrite()
    ledger = Table(lake.spark, lake.root, FILE_LEDGER).create_if_missing()
    staged_records, staged_ledger = (
        Table(lake.spark, f"{lake.root}/incoming", table.spec)
        for table in (lake.arrivals, ledger)
    )

    def commit_staged() -> None:
        if staged_ledger.data_files():
            lake.arrivals.create_if_missing().adopt(staged_records)
            ledger.adopt(staged_ledger)

    commit_staged()
    run_id = (ledger.read().agg(F.max("run")).first()[0] or 0) + 1
    pending = _find_pending_files(filter_monthly_files(files, year), ledger.read())
    read_schema = StructType([SAS_ARRIVALS[name] for name in REQUIRED_COLUMNS])
    with temporary_folder(lake.spark, "decoded") as scratch_dir:
        decoded = clean(
            sas.decode_files(pending, read_schema), "file_name", "record_no", "problem"
        )
        decoded = materialize(decoded, scratch_dir)
        records = decoded.dropna(subset="record_no")
        staged_records.overwrite(records)
        if before_commit:
            before_commit(
                list(
                    map(
                        tuple,
                        records.select(*DAY_PARTITION_COLUMNS).distinct().collect(),
                    )
                )
            )
        staged_ledger.overwrite(
            sas.summarize_decoded_files(decoded)
            .withColumn("run", lit(run_id))
            .coalesce(1)
        )
    commit_staged()

    unreadable_count = (
        ledger.read()
        .filter((col("run") == run_id) & col("problem").isNotNull())
        .count()
    )
    if unreadable_count:
        log.warning(
            "%d files are unreadable; %s gives the reasons",
            unreadable_count,
            ledger.path,
        )
    return ledger.read()


def _find_pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    ingested = ledger.filter(col("problem").isNull()).select("file_name")
    pending = join_lookup(files, ingested, "file_name", "left_anti")
    # A range filter on the name lets the scan skip file contents, which the anti join cannot do.
    min_name, max_name = pending.agg(F.min("file_name"), F.max("file_name")).first()
    return pending.filter(col("file_name").between(min_name, max_name))


class MonthlyIngest:
    """Writes raw arrivals to the lake per delivery, tracking completion with marker files.

    A delivery is the rows of one year and month. It maps to that month's partition directory, so a
    retry overwrites any partial output from an interrupted run.
    """

    def __init__(self, raw_df: DataFrame, lake: Lake):
        self.lake = lake
        self._raw = raw_df

    def run(self) -> list[Partition]:
        """Ingest all pending deliveries and return their (year, month) partitions."""
        self.lake.finish_rewrite()
        self.lake.arrivals.create_if_missing()
        deliveries = map(
            tuple, clean(self._raw).select("year", "month").distinct().collect()
        )
        pending = [
            delivery for delivery in deliveries if not self.is_finished(delivery)
        ]
        run_concurrently(
            self.lake.spark, [partial(self.ingest, delivery) for delivery in pending]
        )
        return pending

    def ingest(self, delivery: Partition) -> None:
        """Write one delivery, then mark it as finished."""
        self.write(delivery)
        storage.touch(self.lake.spark, self._marker(delivery))

    def write(self, delivery: Partition) -> None:
        """Overwrite the month's partition with the delivery's rows."""
        cleaned = clean(self._raw.filter(is_in_delivery_month(*delivery)))
        self.lake.arrivals.overwrite(cleaned, within=delivery)

    def is_finished(self, delivery: Partition) -> bool:
        """Return whether an earlier run has completed the delivery."""
        return storage.exists(self.lake.spark, self._marker(delivery))

    def _marker(self, delivery: Partition) -> str:
        return f"{self.lake.arrivals.folder(delivery)}/_FINISHED"
