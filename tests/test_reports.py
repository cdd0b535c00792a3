"""Tests for reports on a persisted warehouse and physical plan properties that matter at scale."""

import re
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.analytics import export, ports, queries, reports, travellers
from landfall.crosscheck import load_sql
from landfall.periods import Period
from landfall.plans.build import build
from landfall.plans.cleaning import clean, clean_arrivals_for_day
from landfall.plans.lake import Lake
from landfall.plans.star import StoredStarSchema
from landfall.plans.warehouse import Warehouse
from landfall.quality import lookups
from landfall.quality import queries as quality_queries
from landfall.schemas import RAW_ARRIVALS
from landfall.sources.inputs import Inputs
from landfall.sources.tables import Table
from tests.support import (
    make_arrival,
    assert_matches_sql,
    get_physical_plan,
    write_inputs,
    write_rows,
)

JANUARY = Period.of_month(2016, 1)
ALL_TIME_REPORTS = [
    export.arrivals_wide,
    lookups.enrichment_coverage,
    ports.airport_type_traffic,
    ports.arrivals_per_resident,
    ports.top_countries_per_port,
    ports.weekly_port_trend,
    travellers.age_gender_profile,
    travellers.stay_length_by_country,
    travellers.temperature_gap,
    travellers.visa_mode_breakdown,
]


@pytest.fixture(scope="module")
def site(spark, folders, tmp_path_factory) -> tuple[Lake, Warehouse]:
    root = tmp_path_factory.mktemp("site")
    lake = Lake(spark, str(root / "lake"))
    warehouse = Warehouse(spark, str(root / "warehouse"))
    build(Inputs(spark, folders["awkward"]), lake, warehouse, JANUARY)
    return lake, warehouse


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("report", ALL_TIME_REPORTS, ids=lambda report: report.__name__)
def test_reports_on_stored_star_schema_match_reference_sql(site, folders, report):
    query = getattr(queries, report.__name__, None) or getattr(
        quality_queries, report.__name__
    )
    assert_matches_sql(
        report(StoredStarSchema(site[1])), load_sql(query), folders["awkward"]
    )


@pytest.mark.parametrize("name", reports.MONTHLY_REPORTS)
def test_build_writes_standard_reports(spark, site, folders, name):
    stored_df = spark.read.parquet(f"{site[1].root}/{name}")
    assert_matches_sql(stored_df, load_sql(getattr(queries, name)), folders["awkward"])


def test_monthly_report_reads_only_matching_fact_partition(site):
    files = StoredStarSchema(site[1], JANUARY).facts.inputFiles()
    assert files and all("/arrival_month=201601/" in file for file in files)


def test_time_dimension_filter_triggers_dynamic_partition_pruning(site):
    query = (
        "SELECT count(*) FROM fact_immigration JOIN dim_time ON arrdate = sas_timestamp"
    )
    assert "dynamicpruning" in get_physical_plan(
        site[1].sql(f"{query} WHERE year = 2016 AND month = 1")
    )


def test_cleaning_prunes_columns_and_avoids_python_udfs_and_shuffles(spark, folders):
    cleaned_df = clean(Inputs(spark, folders["awkward"]).read("raw_arrivals"))
    plan = get_physical_plan(cleaned_df)
    assert "Python" not in plan and count_shuffles(plan) == 0 and "admnum" not in plan
    assert "ReadSchema: struct<i94mode:double>" in get_physical_plan(
        cleaned_df.select(F.max("mode"))
    )


def find_raw_scans(plan: str) -> list[str]:
    return re.findall(r"raw_arrivals\.parquet\]\n(.*)", plan)


def test_monthly_report_pushes_down_date_filter(spark, folders):
    plan = get_physical_plan(queries.top_countries(spark, folders["awkward"]))
    assert (
        "GreaterThanOrEqual(arrdate,20454.0)" in plan
        and "TakeOrderedAndProject" in plan
    )
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", reports.MONTHLY_REPORTS)
def test_monthly_report_pushes_down_end_date_to_every_raw_scan(
    spark, folders, setting, name
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    scans = find_raw_scans(
        get_physical_plan(getattr(queries, name)(spark, folders["awkward"]))
    )
    assert scans and all("LessThan(arrdate,20485.0)" in scan for scan in scans)


def test_clean_arrivals_for_day_uses_predicate_pushdown(spark, folders):
    plan = get_physical_plan(
        clean_arrivals_for_day(
            Inputs(spark, folders["awkward"]).read("raw_arrivals"), date(2016, 5, 1)
        )
    )
    assert "LessThan(i94yr,2017.0)" in plan and "GreaterThan(i94mon,4.0)" in plan


def test_duplicate_country_name_resolves_to_code_from_earlier_month(spark, tmp_path):
    rows = [
        make_arrival(date(2016, 1, 9), 802),
        *[make_arrival(date(2016, 2, 1), 801)] * 3,
    ]
    rows.append(make_arrival(date(2016, 2, 2), 802))
    lookup_rows = {
        "countries": [("801", "TWICE"), ("802", "TWICE")],
        "ports": [("AAA", None, None)],
    }
    input_dir = write_inputs(tmp_path, raw_arrivals=rows, **lookup_rows)
    assert queries.top_countries(spark, input_dir, month=2).collect() == [("TWICE", 1)]


def test_reports_fail_on_missing_required_column(spark, tmp_path):
    input_dir = write_inputs(tmp_path)
    missing_columns = ("i94cit", "airline")
    partial_schema = StructType(
        [field for field in RAW_ARRIVALS if field.name not in missing_columns]
    )
    write_rows(tmp_path / "raw_arrivals.parquet", partial_schema, [])
    with pytest.raises(ValueError, match="lacks the columns: i94cit"):
        queries.top_countries(spark, input_dir)
    with pytest.raises(AnalysisException, match="airline"):
        queries.frequent_flights(spark, input_dir)
