"""Tests for SAS7BDAT round trips, corrupt file handling and ingestion into the lake."""

import io
from collections import Counter
from datetime import date

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.functions.dates import date_to_sas_day
from landfall.plans import ingestion
from landfall.plans.cleaning import REQUIRED_COLUMNS
from landfall.plans.lake import Lake
from landfall.plans.queries import (
    ingest_sas_files,
    load_fact_immigration,
    rejected_arrivals,
)
from landfall.schemas import DOUBLE, SAS_ARRIVALS, TEXT, schema_of
from landfall.sources import sas, sas_decoding
from landfall.sources.queries import sas_delivery_report, scan_sas7bdat
from landfall.sources.tables import Table
from tests.sas_writer import NUMERIC, PAGE_SIZE, Architecture, build_sas_file
from tests.support import (
    assert_rows,
    data_dir,
    data_files,
    fail_once,
    create_df,
    write_inputs,
)

VARIABLES = schema_of(age=DOUBLE, port=TEXT)


def create_files_df(spark, **contents):
    return create_df(spark, "file_name string, content binary", list(contents.items()))


def build_monthly_sas_file(*days: date, port: str = "AAA") -> bytes:
    variables = {"i94yr": NUMERIC, "i94mon": NUMERIC, "arrdate": NUMERIC, "i94port": 3}
    return build_sas_file(
        variables, [(day.year, day.month, date_to_sas_day(day), port) for day in days]
    )


def test_variables_are_resolved_by_name_regardless_of_layout(spark):
    files_df = create_files_df(
        spark,
        plain=build_sas_file(
            {"age": NUMERIC, "port": 6}, [(1.5, " é ÿ "), (None, ""), (None, "")]
        ),
        shuffled=build_sas_file(
            {"EXTRA": 2, "PORT": 3, "Age": NUMERIC}, [("x", "AAA", -7)]
        ),
        lacking=build_sas_file({"age": NUMERIC}, [(3,)]),
        retyped=build_sas_file({"age": 3, "port": NUMERIC}, [("12", 47), ("?", None)]),
        blank=build_sas_file({"age": 3, "port": 3}, [("", "")]),
        empty=build_sas_file({"age": NUMERIC}, []),
    )
    expected = [
        ("plain", 1, 1.5, " é ÿ"),
        ("plain", 2, None, None),
        ("plain", 3, None, None),
        ("shuffled", 1, -7.0, "AAA"),
        ("lacking", 1, 3.0, None),
        ("retyped", 1, 12.0, "47"),
        ("retyped", 2, None, None),
        ("blank", 1, None, None),
    ]
    assert_rows(sas.read_records(files_df, VARIABLES), expected)
    assert sas.find_unreadable_files(files_df).isEmpty()


@pytest.mark.parametrize("early", [0, 25])
@pytest.mark.parametrize(
    "machine",
    [
        Architecture(byte_order, word_size)
        for byte_order in "<>"
        for word_size in (4, 8)
    ],
)
def test_large_file_is_decoded_in_splits_across_tasks(spark, early, machine):
    rows = [(float(number), f"P{number}") for number in range(1, 5001)]
    files_df = create_files_df(
        spark, large=build_sas_file({"age": NUMERIC, "port": 8}, rows, early, machine)
    )
    decoded_df = sas.decode_files(files_df, VARIABLES, piece_bytes=2 * PAGE_SIZE)
    expected_records = [("large", int(age), None, age, port) for age, port in rows]
    assert_rows(decoded_df, [*expected_records, ("large", None, None, None, None)])
    assert decoded_df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize("piece_bytes", [PAGE_SIZE, 2**20])
def test_corrupt_file_yields_error_and_no_records(spark, piece_bytes):
    valid_bytes = build_sas_file(
        {"age": NUMERIC}, [(number,) for number in range(2000)]
    )
    row_width_prefix = b"\xf7" * 4 + bytes(16)
    # All but the first of these files are deliberately corrupted for the test.
    files_df = create_files_df(
        spark,
        whole=valid_bytes,
        mid_page=valid_bytes[:-100],
        page_missing=valid_bytes[:-PAGE_SIZE],
        mid_header=valid_bytes[:100],
        scrambled=valid_bytes[:1040] + b"\xff" * (len(valid_bytes) - 1040),
        no_columns=valid_bytes.replace(b"\xf6" * 4, bytes(4)),
        wide_rows=valid_bytes.replace(
            row_width_prefix + b"\x08", row_width_prefix + b"\x10"
        ),
        text=b"transfer failed",
        nothing=b"",
    )
    decoded_rows = sas.decode_files(
        files_df, VARIABLES, piece_bytes=piece_bytes
    ).collect()
    assert Counter(row.file_name for row in decoded_rows if row.record_no) == {
        "whole": 2000
    }
    errors = {row.file_name: row.problem for row in decoded_rows if row.problem}
    assert len(errors) == 8 and errors["page_missing"].startswith("cut short")
    assert dict(sas.find_unreadable_files(files_df).collect()) == errors


def test_file_on_disk_is_read_in_byte_ranges_across_tasks(spark, tmp_path):
    path = tmp_path / "100% é.sas7bdat"
    rows = [(float(number),) for number in range(1, 9001)]
    with path.open("wb") as file:
        file.write(build_sas_file({"age": NUMERIC}, rows, early=25))
        # Use a sparse file to exceed Spark's maximum value size without using disk space.
        file.truncate(2**31 + 1)
    files_df = sas.read_folder(spark, str(tmp_path))
    decoded_df = sas.decode_files(
        files_df, schema_of(age=DOUBLE), piece_bytes=2 * PAGE_SIZE
    )
    records_df = decoded_df.selectExpr(
        "record_no", "age", "spark_partition_id()"
    ).dropna()
    record_numbers, ages, partition_ids = zip(*sorted(records_df.collect()))
    assert (
        record_numbers == ages == tuple(range(1, 9001)) and len(set(partition_ids)) > 1
    )
    splits = pa.Table.from_batches(
        sas_decoding.cut_files(files_df.toArrow().to_batches(), PAGE_SIZE)
    )
    assert splits["content"].null_count == len(splits) > 1


def test_read_records_accepts_files_from_directory(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a.sas7bdat").write_bytes(
        build_sas_file({"age": NUMERIC, "port": 1}, [(4, "A")])
    )
    (tmp_path / "drop" / "a.sas7bdat.md5").write_text("checksum")
    files_df = sas.read_folder(spark, str(tmp_path))
    (record,) = sas.read_records(files_df, schema_of(port=TEXT)).collect()
    assert record.file_name.endswith("drop/a.sas7bdat") and record[1:] == (1, "A")


def test_decoded_source_files_match_pandas_read_sas(spark):
    expected_records, expected_report = [], []
    for file in pq.read_table(
        f"{data_dir('sf0.01')}/arrival_files.parquet"
    ).to_pylist():
        name = file["file_name"]
        content = io.BytesIO(file["content"])
        if not name.endswith(sas.SUFFIX):
            continue
        try:
            pandas_df = pd.read_sas(content, format="sas7bdat", encoding="latin-1")
        except ValueError:
            expected_report.append((name, 0, False))
            continue
        expected_report.append((name, len(pandas_df), True))
        pandas_df = pandas_df.rename(columns=str.lower).reindex(
            columns=SAS_ARRIVALS.names
        )
        for record_no, values in enumerate(pandas_df.itertuples(index=False), start=1):
            expected_records.append(
                (name, record_no, *(v if v == v else None for v in values))
            )
    assert expected_records
    assert_rows(scan_sas7bdat(spark, data_dir("sf0.01")), expected_records)
    report_df = sas_delivery_report(spark, data_dir("sf0.01"))
    assert_rows(
        report_df.withColumn("problem", report_df.problem.isNull()), expected_report
    )


def test_ingests_only_readable_monthly_files_for_target_year(spark, tmp_path):
    new_year = date(2016, 1, 1)
    files = {
        "a/i94_jan16_sub.sas7bdat": build_monthly_sas_file(
            new_year, new_year, date(2016, 1, 2)
        ),
        "b/i94_jan16_sub.sas7bdat": build_monthly_sas_file(new_year, port="BBB"),
        "i94_feb16_sub.sas7bdat": build_sas_file({"depdate": NUMERIC}, [(20500,)]),
        "a/i94_mar16_sub.sas7bdat": build_monthly_sas_file(date(2016, 3, 1))[:-1],
        "a/i94_jan15_sub.sas7bdat": build_monthly_sas_file(new_year),
        "a/old_i94_jan16_sub.sas7bdat": build_monthly_sas_file(new_year),
        "a/i94_JAN16_sub.sas7bdat": build_monthly_sas_file(new_year),
        "a/i94_jan16_sub.sas7bdat.bak": build_monthly_sas_file(new_year),
    }
    result_df = ingest_sas_files(
        spark, write_inputs(tmp_path, arrival_files=files.items())
    )
    assert_rows(
        result_df,
        [(2016, 1, 1, 3, 2, 0), (2016, 1, 2, 1, 1, 0), (None, None, None, 1, 0, 1)],
    )


def test_ingestion_is_idempotent_and_retries_unreadable_files(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path))
    day = date(2016, 1, 1)
    source_files = {
        "a/i94_jan16_sub.sas7bdat": build_monthly_sas_file(day),
        "b/i94_jan16_sub.sas7bdat": b"cut",
    }

    def ingest():
        return ingestion.ingest_files(
            create_files_df(spark, **source_files), 2016, lake
        )

    assert_rows(
        ingest().selectExpr("records", "problem IS NULL"), [(1, True), (0, False)]
    )
    files_before = data_files(lake.arrivals.path)
    ingest()
    assert data_files(lake.arrivals.path) == files_before

    source_files["b/i94_jan16_sub.sas7bdat"] = build_monthly_sas_file(day, port="BBB")
    fail_once(monkeypatch, Table, "adopt", after=True)
    with pytest.raises(InterruptedError):
        ingest()
    ingest()
    assert_rows(lake.arrivals.read().select("port_code"), [("AAA",), ("BBB",)])


@pytest.mark.parametrize(
    ("suffix", "query"),
    [(".sas7bdat", load_fact_immigration), (".csv", rejected_arrivals)],
)
def test_sas_and_csv_arrivals_load_without_lake(spark, tmp_path, suffix, query):
    (tmp_path / "countries.csv").write_text("code,country\n101,ALDORIA")
    (tmp_path / "ports.csv").write_text("code,city,state\nAAA,,")
    rows = [(2016, 6, 101, port, 20606) for port in ("AAA", "AAA", "???", "???")]
    lines = [
        ",".join(REQUIRED_COLUMNS),
        *(",".join(map(str, row)) + "," * 7 for row in rows),
    ]
    variables = dict.fromkeys(REQUIRED_COLUMNS[:5], NUMERIC) | {"i94port": 3}
    content = (
        "\n".join(lines).encode()
        if suffix == ".csv"
        else build_sas_file(variables, rows)
    )
    (tmp_path / f"raw_arrivals{suffix}").write_bytes(content)
    assert query(spark, str(tmp_path)).count() == 2
