"""Tests for data lake writes: partition layout, idempotency and restarts."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from landfall.plans.cleaning import clean
from landfall.plans.ingestion import MonthlyIngest
from landfall.plans.lake import Lake
from landfall.schemas import READING
from landfall.sources.inputs import Inputs
from tests.support import (
    NAN,
    make_arrival,
    assert_rows,
    data_files,
    collect_sorted,
    write_inputs,
    write_rows,
)

MAY_DAY = date(2016, 5, 1)
JUNE_DAY = date(2016, 6, 2)
AUGUST = date(2013, 8, 1)
SEPTEMBER = date(2013, 9, 1)


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    arrivals = [make_arrival(MAY_DAY)] * 2 + [
        make_arrival(JUNE_DAY),
        make_arrival(JUNE_DAY, arrdate=None),
    ]
    arrivals += [
        make_arrival(JUNE_DAY, i94mon=month) for month in (None, NAN, -1e10, -0.5, 6.5)
    ]
    city_temperatures = [
        (AUGUST, 5.0, None, "Zed", "United States"),
        (SEPTEMBER, None, None, "Zed", "United States"),
        (SEPTEMBER, 12.0, None, "Tied", "United States"),
        (SEPTEMBER, 10.0, None, "Tied", "United States"),
        (SEPTEMBER, None, None, "Unread", "United States"),
        (SEPTEMBER, 1.0, None, "Abroad", "Canada"),
    ]
    input_dir = write_inputs(
        tmp_path / "in", raw_arrivals=arrivals, city_temperatures=city_temperatures
    )
    return Inputs(spark, input_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def test_extract_is_idempotent(inputs, lake):
    lake.extract(inputs)
    first_summary = collect_sorted(lake.summary())
    lake.extract(inputs)
    assert collect_sorted(lake.summary()) == first_summary
    assert (
        Path(lake.root) / "immigration_data/year=2016/month=5/arrival_day=1"
    ).is_dir()
    snapshot = pq.read_table(sorted(data_files(lake.city_temperatures.path)))
    assert snapshot["city"].to_pylist() == ["Tied", "Tied", "Zed"]
    assert snapshot["dt"].to_pylist() == [SEPTEMBER, SEPTEMBER, AUGUST]


def test_extract_writes_nothing_when_input_column_is_missing(inputs, lake):
    write_rows(Path(inputs.locate("country_temperatures")), READING, [])
    with pytest.raises(ValueError, match="lacks the columns: country"):
        lake.extract(inputs)
    assert not Path(lake.root).exists()


def test_write_arrivals_supports_append_and_counts_undated_rows(inputs, lake):
    raw_df = inputs.read("raw_arrivals")
    assert lake.write_arrivals(raw_df) == 1
    assert lake.write_arrivals(raw_df, append=True) == 1
    assert lake.arrivals.read().count() == 2 * raw_df.count()


def test_read_day_scans_only_matching_partition(inputs, lake):
    lake.write_arrivals(inputs.read("raw_arrivals"))
    day_df = lake.read_day(MAY_DAY)
    assert all("/month=5/arrival_day=1/" in file for file in day_df.inputFiles())
    assert [row[:3] for row in day_df.collect()] == [(2016, 5, 1)] * 2
    missing_day_df = lake.read_day(date(2016, 5, 2))
    assert missing_day_df.isEmpty() and missing_day_df.dtypes == day_df.dtypes


def test_monthly_ingest_reprocesses_only_incomplete_deliveries(spark, inputs, lake):
    raw_df = inputs.read("raw_arrivals")
    interrupted_ingest = MonthlyIngest(raw_df, lake)
    interrupted_ingest.ingest((2016, 5))
    interrupted_ingest.write((2016, 6))
    may_files = data_files(lake.arrivals.folder((2016, 5)))

    restarted_ingest = MonthlyIngest(raw_df, Lake(spark, lake.root))
    assert set(restarted_ingest.run()) == {(2016, 6), (2016, 0), (2016, None)}
    assert restarted_ingest.run() == []
    assert data_files(lake.arrivals.folder((2016, 5))) == may_files
    assert_rows(lake.arrivals.read(), collect_sorted(clean(raw_df)))
