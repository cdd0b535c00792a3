"""Tests that streaming matches batch results regardless of micro-batching, restarts and replays."""

import os
import random
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, when

from landfall.functions.dates import sas_date
from landfall.operators.ranking import top_k_per_key
from landfall.plans.cleaning import clean, latest_city_readings
from landfall.plans.facts import with_rejection_reason
from landfall.plans.lake import Lake
from landfall.plans.warehouse import Warehouse
from landfall.quality.constraints import audit_constraints, require_integrity
from landfall.schemas import INT, schema_of
from landfall.sources.inputs import INPUT_SCHEMAS, Inputs
from landfall.sources.tables import Table
from landfall.streaming import arrivals, temperatures
from landfall.streaming import warehouse as following
from landfall.streaming.plumbing import run_available_now, read_landing
from landfall.streaming.warehouse import sync_from_lake
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows, data_files, fail_once, collect_sorted, write_rows

MODIFICATION_TIMES = time.time(), datetime(2016, 6, 1).timestamp(), 0


class LandingZone:
    """A landing directory for one input's edge-case rows, shuffled and split into three files.

    The first has a current mtime. The others are backdated to 2016 and 1970 to simulate old copies.
    """

    def __init__(self, spark, folder: Path, name: str):
        self.spark = spark
        self.folder = folder
        self.schema = INPUT_SCHEMAS[name]
        self.rows = generate_edge_case_tables()[name]
        random.Random(5).shuffle(self.rows)

    def land(self, *parts: int) -> None:
        for part in parts:
            write_rows(self.folder / f"{part}.parquet", self.schema, self.rows[part::3])
            os.utime(
                self.folder / f"{part}.parquet",
                (MODIFICATION_TIMES[part], MODIFICATION_TIMES[part]),
            )

    def stream(self):
        return read_landing(self.spark, str(self.folder), self.schema, max_files=1)


@pytest.fixture
def inputs(spark, folders) -> Inputs:
    return Inputs(spark, folders["awkward"])


@pytest.fixture
def raw(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing", "raw_arrivals")


@pytest.fixture
def batch(inputs):
    """Return all arrivals cleaned in a single batch, with a rejection reason where one applies."""
    cleaned_df = clean(inputs.read("raw_arrivals"))
    return with_rejection_reason(
        cleaned_df, inputs.read("countries"), inputs.read("ports")
    )


@pytest.fixture
def run_with_a_replay(monkeypatch):
    """Return a runner for three micro-batches; the second fails after its write and is replayed."""

    def run(landing: LandingZone, create_writer, write_method: str) -> None:
        landing.land(0)
        run_available_now(create_writer())
        landing.land(1, 2)
        fail_once(monkeypatch, Table, write_method, after=True)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_available_now(create_writer())
        run_available_now(create_writer())

    return run


def test_lake_write_is_idempotent_on_batch_replay(spark, inputs, raw, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    checkpoint = tmp_path / "checkpoint"
    raw.land(0, 1)
    run_available_now(arrivals.write_to_lake(raw.stream(), lake, str(checkpoint)))
    for commit_file in (checkpoint / "commits").glob("*1*"):
        commit_file.unlink()
    raw.land(2)
    run_available_now(arrivals.write_to_lake(raw.stream(), lake, str(checkpoint)))

    expected = collect_sorted(clean(inputs.read("raw_arrivals")))
    assert_rows(lake.arrivals.read(), expected)
    partition = (2016, 5, 1)
    assert_rows(
        lake.arrivals.read([partition]),
        [row for row in expected if row[:3] == partition],
    )
    with pytest.raises(ValueError, match="written by a stream"):
        lake.write_arrivals(inputs.read("raw_arrivals"))


def test_daily_counts_include_late_arriving_rows(
    spark, raw, batch, tmp_path, run_with_a_replay
):
    table = Table(spark, str(tmp_path), arrivals.DAILY_PORT_COUNTS)

    def create_writer():
        return arrivals.write_daily_port_counts(
            raw.stream(), table, str(tmp_path / "checkpoint")
        )

    run_with_a_replay(raw, create_writer, "replace_partitions")
    by_date_and_port = batch.dropna(subset=["arrival_date"]).groupBy(
        "arrival_date", "port_code"
    )
    assert_rows(
        table.read(),
        collect_sorted(
            by_date_and_port.agg(count("*"), count_if(batch["mode"] == "Air"))
        ),
    )


def test_country_ranking_matches_batch_result(
    spark, inputs, raw, batch, tmp_path, run_with_a_replay
):
    table = Table(spark, str(tmp_path), arrivals.LEADING_COUNTRIES)
    checkpoint = tmp_path / "checkpoint"
    countries_df = inputs.read("countries")
    ports_df = inputs.read("ports")

    def create_writer():
        return arrivals.write_leading_countries(
            raw.stream(), countries_df, ports_df, table, str(checkpoint), 2
        )

    run_with_a_replay(raw, create_writer, "overwrite")
    enriched_df = batch.filter("reason IS NULL").join(countries_df, "country_code")
    counts_df = enriched_df.groupBy("year", "month", "country").agg(
        count("*").alias("arrivals")
    )
    top_countries_df = top_k_per_key(
        counts_df, ["year", "month"], "arrivals", ["country"], 2
    )
    assert_rows(
        table.read(), collect_sorted(top_countries_df.select(*table.spec.schema.names))
    )


def test_quality_monitor_counts_rows_exactly_once(
    spark, inputs, raw, batch, tmp_path, run_with_a_replay
):
    counts_table = Table(spark, str(tmp_path), arrivals.STATUS_COUNTS)
    quarantine_table = Table(spark, str(tmp_path), arrivals.QUARANTINE)
    monitor_args = (
        inputs.read("countries"),
        inputs.read("ports"),
        counts_table,
        quarantine_table,
    )

    def create_writer():
        return arrivals.monitor_quality(
            raw.stream(), *monitor_args, str(tmp_path / "checkpoint")
        )

    run_with_a_replay(raw, create_writer, "overwrite")
    by_month_and_status = batch.fillna("ok", ["reason"]).groupBy(
        "year", "month", "reason"
    )
    assert_rows(counts_table.read(), collect_sorted(by_month_and_status.count()))
    assert_rows(
        quarantine_table.read().drop("batch"),
        collect_sorted(batch.filter("reason IS NOT NULL")),
    )


def test_older_readings_do_not_overwrite_latest(spark, inputs, tmp_path, monkeypatch):
    landing = LandingZone(spark, tmp_path / "landing", "city_temperatures")
    table = Table(spark, str(tmp_path), temperatures.CURRENT_TEMPERATURES)

    def run_stream():
        checkpoint = str(tmp_path / "checkpoint")
        run_available_now(
            temperatures.write_current_temperatures(landing.stream(), table, checkpoint)
        )

    landing.land(0, 1)
    run_stream()
    landing.land(2)
    fail_once(monkeypatch, Table, "overwrite")
    with pytest.raises(StreamingQueryException):
        run_stream()
    # Simulate a failure between deleting the old rows and writing the new ones.
    table.truncate()
    run_stream()
    latest_by_city = latest_city_readings(inputs.read("city_temperatures")).groupBy(
        "city", "dt"
    )
    min_temperature = F.min(
        when(~isnan("average_temperature"), col("average_temperature"))
    )
    assert_rows(
        table.read(), collect_sorted(latest_by_city.agg(min_temperature, count("*")))
    )


def test_warehouse_syncs_from_lake_written_by_stream(
    spark, inputs, raw, batch, tmp_path, run_with_a_replay
):
    lake = Lake(spark, str(tmp_path / "lake"))
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), country_key="country_code"
    )
    warehouse.stage(inputs)

    def ingest_and_create_writer():
        run_available_now(
            arrivals.write_to_lake(raw.stream(), lake, str(tmp_path / "cleaning"))
        )
        return sync_from_lake(lake, warehouse, str(tmp_path / "loading"))

    run_with_a_replay(raw, ingest_and_create_writer, "replace_partitions")
    facts_df = warehouse.facts.read().join(warehouse.countries.read(), "country_id")
    facts_df = facts_df.join(warehouse.ports.read(), "port_id")
    expected_df = batch.filter("reason IS NULL").select(
        "arrival_date", "country_code", "port_code"
    )
    stored_df = facts_df.select(sas_date(facts_df.arrdate), "country_code", "port_code")
    assert_rows(stored_df, collect_sorted(expected_df))
    assert_rows(
        warehouse.rejects.read(), collect_sorted(batch.filter("reason IS NOT NULL"))
    )
    require_integrity(audit_constraints(warehouse.model))


def test_running_stream_detects_new_data_in_initially_empty_lake(
    spark, inputs, batch, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), country_key="country_code"
    )
    warehouse.stage(inputs, ["countries", "ports"])
    query = sync_from_lake(lake, warehouse, str(tmp_path / "checkpoint")).start()
    try:
        query.processAllAvailable()
        lake.write_arrivals(inputs.read("raw_arrivals"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.facts.read().count() == batch.filter("reason IS NULL").count()


def test_lake_files_with_old_mtimes_trigger_partition_load(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "lake"))
    loaded_partitions = []
    monkeypatch.setattr(
        following, "load_partitions", lambda *args: loaded_partitions.extend(args[-1])
    )
    for day, mtime in enumerate(MODIFICATION_TIMES, start=1):
        file = Path(lake.arrivals.folder((2016, 5, day))) / "copy.parquet"
        write_rows(file, schema_of(age=INT), [(30,)])
        os.utime(file, (mtime, mtime))
        run_available_now(sync_from_lake(lake, None, str(tmp_path / "checkpoint")))
    assert loaded_partitions == [(2016, 5, 1), (2016, 5, 2), (2016, 5, 3)]


def test_multi_file_batch_writes_one_file_per_partition(spark, raw, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    raw.land(0, 1, 2)
    stream_df = read_landing(spark, str(raw.folder), raw.schema)
    run_available_now(
        arrivals.write_to_lake(stream_df, lake, str(tmp_path / "checkpoint"))
    )
    files = data_files(lake.arrivals.path)
    assert len(files) == len({Path(file).parent for file in files})
