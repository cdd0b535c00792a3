"""Tests for warehouse load rules and consistency across reruns, backfills and restarts."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from landfall.functions.dates import date_to_sas_day
from landfall.plans.facts import id_ranges
from landfall.plans.lake import Lake
from landfall.plans.model import get_fact_partitions
from landfall.plans.warehouse import Warehouse
from landfall.schemas import AIRPORTS, COUNTRIES, PORTS
from landfall.sources.inputs import Inputs
from landfall.sources.tables import Table
from tests.sas_writer import NUMERIC, build_sas_file
from tests.support import (
    make_arrival,
    assert_rows,
    data_files,
    create_df,
    collect_sorted,
    write_inputs,
)

FIRST, SECOND, EMPTY, FOURTH = (date(2016, 5, day) for day in (1, 2, 3, 4))
READING_DATE = date(2013, 9, 1)

TABLES = {
    "raw_arrivals": [
        *[make_arrival(FIRST, 802, "ZZZ", depdate=date_to_sas_day(date(2016, 6, 1)))]
        * 2,
        make_arrival(FIRST, 101, "???"),
        make_arrival(SECOND, 801, "AAA"),
        make_arrival(SECOND, 101, "ZZZ"),
        make_arrival(SECOND, None, "BBB"),
        make_arrival(FOURTH, 101, "AAA"),
        make_arrival(date(2016, 4, 4), 102, "CCC", i94mon=5),
    ],
    "countries": [
        ("101", "ALDORIA"),
        ("102", "BRUNE"),
        ("801", "TWICE"),
        ("802", "TWICE"),
    ],
    "ports": [
        ("AAA", "PORTON", "OR"),
        ("BBB", None, None),
        ("CCC", "C", "C"),
        ("ZZZ", "PORTON", "ME"),
    ],
    "airports": [
        {"ident": "AAA", "type": "helipad"},
        {"ident": "KZZZ", "iata_code": "ZZZ"},
    ],
    "demographics": [
        {"city": "Porton", "state_code": "or", "race": None, "demo_count": 1},
        {"city": "Porton", "state_code": "ME", "race": None, "demo_count": 2},
    ],
    "city_temperatures": [
        (READING_DATE, t, None, "Porton", "United States") for t in (12.0, 10.0)
    ],
}


def open_lake_and_warehouse(spark, root: Path, **options) -> tuple[Lake, Warehouse]:
    return Lake(spark, str(root / "lake")), Warehouse(
        spark, str(root / "warehouse"), **options
    )


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list]:
    tables = [*warehouse.model, warehouse.rejects]
    return {table.spec.name: collect_sorted(table.read()) for table in tables}


def raw_arrivals(spark, input_dir: Path, *rows: dict):
    return Inputs(spark, write_inputs(input_dir, raw_arrivals=rows)).read(
        "raw_arrivals"
    )


def read_facts_for_day(warehouse: Warehouse, day: date):
    return warehouse.facts.read(get_fact_partitions([day]))


def test_fact_ids_continue_after_highest_reserved_range_without_size_limit(spark):
    schema = "source_file bigint, first_seen date, last_row bigint"
    source_files = [
        (1, SECOND, 4),
        (2, SECOND, 10**13 - 1),
        (2, FIRST, 0),
        (3, FIRST, 9),
        (4, FOURTH, 0),
    ]
    reserved_ranges = [(1, 1, 5), (3, 6, 2), (9, 8, 100)]
    reserved_ranges = create_df(
        spark, "source_file bigint, id_offset bigint, size bigint", reserved_ranges
    )
    ranges_df = id_ranges(
        create_df(spark, schema, source_files), reserved_ranges
    ).select("source_file", "id_offset")
    assert_rows(ranges_df, [(1, 1), (2, 108), (3, 108 + 10**13), (4, 118 + 10**13)])


def create_june_files_df(spark, *folders: str):
    variables = dict.fromkeys(["i94yr", "i94mon", "arrdate", "i94cit"], NUMERIC) | {
        "i94port": 3
    }
    rows = [
        (2016, day.month, date_to_sas_day(day), 101, "AAA")
        for day in (FIRST, date(2016, 6, 1))
    ]
    files = [
        (f"{folder}/i94_jun16_sub.sas7bdat", build_sas_file(variables, rows))
        for folder in folders
    ]
    return create_df(spark, "file_name string, content binary", files)
