"""End-to-end CLI tests covering the initial warehouse build and incremental loads."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from landfall.cli import main
from landfall.sources.jdbc import Database
from tests.sas_writer import NUMERIC, build_sas_file
from tests.support import make_arrival, write_inputs

TABLES = {
    "raw_arrivals": [make_arrival(date(2016, 5, day)) for day in (1, 1, 2, 4)],
    "countries": [("101", "ALDORIA")],
    "ports": [("AAA", "PORTON", "OR")],
}


def build_june_sas_file(port: str, filed_in: int = 6) -> bytes:
    variables = dict.fromkeys(["i94yr", "i94mon", "arrdate", "i94cit"], NUMERIC) | {
        "i94port": 3
    }
    return build_sas_file(variables, [(2016, filed_in, 20606, 101, port)])


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands INPUTS, LAKE and WAREHOUSE to their path options."""
    write_inputs(tmp_path / "inputs", **TABLES)
    option_names = ("inputs", "lake", "warehouse")
    path_options = {
        name.upper(): [f"--{name}", str(tmp_path / name)] for name in option_names
    }

    def run_command(command: str, *extra_args: object, exit_code: int = 0) -> str:
        args = [
            arg for token in command.split() for arg in path_options.get(token, [token])
        ]
        assert main([*args, *map(str, extra_args)]) == exit_code
        return "".join(capsys.readouterr()).replace(" ", "")

    return run_command


def test_runs_pipeline_step_by_step(run):
    assert "thereisnotableat" in run("load-day 2016-05-01 LAKE WAREHOUSE", exit_code=2)
    assert "ingested1deliveries" in run("ingest-months INPUTS LAKE")
    assert "|immigration_data|4|3|" in run("extract INPUTS LAKE")
    assert "|staging_ports|3|1|" in run("bootstrap INPUTS LAKE WAREHOUSE")
    run("load-day 2016-05-01 LAKE WAREHOUSE")
    assert "checkfailed" in run("load-day 2016-05-03 LAKE WAREHOUSE", exit_code=1)
    backfill_output = run("backfill 2016-05-02 2016-05-03 LAKE WAREHOUSE", exit_code=1)
    assert (
        "|2016-05-02|1|1|0|" in backfill_output
        and "run_date=2016-05-03,passed=False" in backfill_output
    )
    assert "UNRESOLVED_COLUMN" in run(
        "sql WAREHOUSE", "SELECT nope FROM dim_time", exit_code=2
    )
    assert "loaded1partitions" in run("catch-up LAKE WAREHOUSE")
    assert "|ALDORIA|4|" in run("report top_countries WAREHOUSE --month 2016-05")
    assert "|fact_immigration|4|0|0|0|0|true|" in run("audit WAREHOUSE")


def test_full_build_then_incremental_loads(spark, run, tmp_path):
    assert "|fact_immigration|11|4|" in run(
        "build-all INPUTS LAKE WAREHOUSE --month 2016-05"
    )
    late_dir = write_inputs(
        tmp_path / "late", raw_arrivals=[make_arrival(date(2016, 5, 2))]
    )
    input_override = f"raw_arrivals={late_dir}/raw_arrivals.parquet"
    assert "reloaded1days" in run(
        "add-late INPUTS LAKE WAREHOUSE --input", input_override
    )

    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (landing_dir / "new.csv").write_text("code,city,state\nBBB,BRUNE,ME\n")
    (landing_dir / "short.csv").write_text("code,city,state\nCCC\n")
    stage_output = run(
        "stage WAREHOUSE --format csv --pattern *.csv ports", landing_dir, exit_code=1
    )
    assert "|staging_ports|3|2|" in stage_output and "1fieldsinsteadof3" in stage_output

    (landing_dir / "i94_jun16_sub.sas7bdat").write_bytes(build_june_sas_file("BBB"))
    assert "sub.sas7bdat|1|NULL|" in run("ingest-sas LAKE --year 2016", landing_dir)
    run("follow LAKE WAREHOUSE --checkpoint", tmp_path / "checkpoint")
    assert "|6|" in run("sql WAREHOUSE", "SELECT count(*) FROM fact_immigration")

    database = Database.configured(spark)
    run("publish WAREHOUSE --url", database.url)
    assert database.count("fact_immigration") == 6

    (landing_dir / "i94_jul16_sub.sas7bdat").write_bytes(
        build_june_sas_file("AAA", filed_in=7)
    )
    assert "jul16_sub.sas7bdat|1|NULL|" in run(
        "add-sas LAKE WAREHOUSE --year 2016", landing_dir
    )
    assert "|2016|7|1|1|0|" in run("refile LAKE WAREHOUSE")
    assert "holds5files" in run("compact LAKE")
    run("publish WAREHOUSE --days 2016-06-01 2016-06-30 --url", database.url)
    assert database.count("fact_immigration") == 7


def test_builds_from_sas_and_csv_files_only(run, tmp_path):
    input_dir = tmp_path / "as_delivered"
    (input_dir / "months").mkdir(parents=True)
    temperature_header = "dt,AverageTemperature,AverageTemperatureUncertainty"
    csv_contents = {
        "countries": 'Code,Country\n101,"ALDORIA, THE"',
        "ports": "Code,City,State\nAAA,PORTON,OR",
        "airports": 'header\nAAA,helipad,Porton Pad,12,NA,XAA,XAA-OR,Porton,,,,"1.5, 2.5"',
        "demographics": "header\nPorton;Orrin;30.5;1;2;3;4;5;2.25;OR;Alder;6",
        "city_temperatures": f"{temperature_header},City,Country,Latitude,Longitude\n"
        "2013-08-01,20.0005,0.1,Porton,United States,1N,2W\n"
        "2013-09-01,,,Porton,United States,1N,2W",
        "country_temperatures": f'{temperature_header},Country\n1743-11-01,4.384,2.3,"Aldoria, The"',
    }
    for name, content in csv_contents.items():
        (input_dir / f"{name}.csv").write_text(content)
    (input_dir / "months" / "june.sas7bdat").write_bytes(build_june_sas_file("AAA"))
    input_args = [
        "--inputs",
        input_dir,
        "--input",
        f"raw_arrivals={input_dir / 'months'}",
    ]
    run("build-all LAKE WAREHOUSE --month 2016-06", *input_args)
    join_sql = """
        SELECT country, c.average_temperature, p.average_temperature, airport_type, race
        FROM fact_immigration JOIN dim_countries c USING (country_id)
        JOIN dim_ports p USING (port_id) JOIN dim_airports USING (port_id)
        JOIN dim_demographics USING (port_id)
    """
    assert "|ALDORIA,THE|4.384|20.001|helipad|Alder|" in run("sql WAREHOUSE", join_sql)
    assert "|us_city_temperature_data|8|1|" in run(
        "extract-temperatures LAKE", *input_args
    )

    (input_dir / "months" / "july.sas7bdat").write_bytes(
        build_june_sas_file("AAA")[:-1]
    )
    with pytest.raises(PySparkException, match="july.sas7bdat: cut short"):
        run("extract LAKE", *input_args)
