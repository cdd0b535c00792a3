"""Tests for tables, strict feed parsing, input discovery and the JDBC sink."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from landfall import schemas
from landfall.schemas import DATE, DOUBLE, DECIMAL_18_2, INT, TEXT, schema_of
from landfall.sources import csv, feeds
from landfall.sources.feeds import Delimited, JsonLines
from landfall.sources.inputs import Inputs
from landfall.sources.jdbc import Database
from landfall.sources.staging import stage_files
from landfall.sources.tables import Table, TableSpec, row_position
from tests.support import NAN, assert_rows, data_files, create_df, write_rows

PAIR_SCHEMA = schema_of(name=TEXT, n=INT)


def create_lines_df(spark, lines):
    rows = [("feed", line_no, line) for line_no, line in enumerate(lines, start=2)]
    return create_df(spark, "file_name string, line_no bigint, line_text string", rows)


@pytest.fixture
def pairs(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "tables"), TableSpec("pairs", PAIR_SCHEMA)
    ).create_if_missing()


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "delivery").mkdir()
    return tmp_path / "delivery"


def test_delimited_parser_preserves_field_values(spark):
    long_text = 'x""' * 50_000
    cases = {
        '"a,b",1': ("a,b", 1),
        '"say ""hi""","-2"': ('say "hi"', -2),
        '"",': ("", None),
        ",+0000000007": (None, 7),
        " 007 ,2147483647": (" 007 ", 2147483647),
        '"ends in \\",0': ("ends in \\", 0),
        f'"{long_text}",1': ('x"' * 50_000, 1),
    }
    lines_df = create_lines_df(spark, cases)
    assert Delimited().bad_lines(lines_df, PAIR_SCHEMA).isEmpty()
    assert_rows(Delimited().records(lines_df, PAIR_SCHEMA), cases.values())


def test_malformed_delimited_lines_report_rejection_reason(spark):
    # These lines are deliberately corrupted for the test.
    cases = dict.fromkeys(
        ['"open,1', 'a"b,1', '"a"b,1', ' "a",1', 'a,"1'], "wrongly quoted"
    )
    cases |= {"": "1 fields instead of 2", "a,1,": "3 fields instead of 2"}
    cases |= dict.fromkeys(
        ["a,x", "a, 1", "a,1.0", 'a,""', "a,2147483648", "a,1\r"], "n is no int"
    )
    bad_lines_df = Delimited().bad_lines(
        create_lines_df(spark, [*cases, "good,1"]), PAIR_SCHEMA
    )
    assert_rows(bad_lines_df.select("line_text", "reason"), cases.items())


@pytest.mark.parametrize("delimiter", [";", "|", "\t", "]"])
def test_delimited_parser_supports_other_delimiters_and_types(spark, delimiter):
    schema = schema_of(figure=DECIMAL_18_2, reading=DOUBLE, day=DATE)
    parser = Delimited(delimiter)
    valid_df = create_lines_df(spark, [delimiter.join(["-1.005", "NaN", "2016-02-29"])])
    assert parser.bad_lines(valid_df, schema).isEmpty()
    assert_rows(
        parser.records(valid_df, schema), [(Decimal("-1.01"), NAN, date(2016, 2, 29))]
    )
    invalid_rows = [["9" * 16 + ".995", "", ""], ["", "1f", ""], ["", "", "2015-02-29"]]
    assert (
        parser.bad_lines(
            create_lines_df(spark, map(delimiter.join, invalid_rows)), schema
        ).count()
        == 3
    )


def test_json_parser_resolves_keys_by_name_and_preserves_numeric_literals(spark):
    cases = {
        '{"n": -1, "other": {"n": "x"}, "name": " \\u00e9\\" "}': (' é" ', -1),
        '{"name": 1.50}': ("1.50", None),
        '{"n":null,"name":1e3}': ("1e3", None),
        '{"name": "{\\"name\\": 1.50}"}': ('{"name": 1.50}', None),
        ' {"name": "", "N": 1} ': ("", None),
        "{}": (None, None),
    }
    lines_df = create_lines_df(spark, cases)
    assert JsonLines().bad_lines(lines_df, PAIR_SCHEMA).isEmpty()
    assert_rows(JsonLines().records(lines_df, PAIR_SCHEMA), cases.values())


def test_json_parser_rejects_malformed_lines_and_invalid_values(spark):
    # These lines are deliberately corrupted for the test.
    malformed = [
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{},0]",
        '{"name":"a",}',
        "{'n':1}",
    ]
    invalid_values = [
        '{"n":"1"}',
        '{"n":""}',
        '{"n":1.0}',
        '{"n":2147483648}',
        '{"n":true}',
    ]
    invalid_values += ['{"name":007}']
    bad_lines_df = JsonLines().bad_lines(
        create_lines_df(spark, malformed + invalid_values), PAIR_SCHEMA
    )
    assert sorted(row.line_text for row in bad_lines_df.collect()) == sorted(
        malformed + invalid_values
    )


def test_line_numbers_are_preserved_across_file_splits(spark, delivery, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    lines = ["" if number % 50 == 0 else f"line {number}" for number in range(1, 1201)]
    for name in ("a.txt", "b.txt"):
        (delivery / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    lines_df = feeds.read_lines(spark, str(delivery))
    assert_rows(lines_df.drop("file_name"), 2 * list(enumerate(lines, start=1)))


def test_staging_rejects_entire_file_with_bad_line(pairs, delivery):
    (delivery / "good.csv").write_text("Name;N\na;1\na;1\n")
    (delivery / "bad.csv").write_text("Name;N\nb;2\nc;x\nd;4\n")
    (delivery / "more.json").write_text('{"name":"e"}\n')
    (bad_line,) = stage_files(
        str(delivery), "csv", pairs, "*.csv", delimiter=";"
    ).collect()
    assert bad_line.file_name.endswith("bad.csv") and bad_line[1:] == (
        3,
        "c;x",
        "n is no int",
    )
    assert stage_files(str(delivery), "json", pairs, "*.json").isEmpty()
    assert_rows(pairs.read(), [("a", 1), ("a", 1), ("e", None)])


def test_multiline_csv_preserves_quoted_line_breaks(
    pairs, delivery, setting, monkeypatch
):
    setting("spark.sql.files.maxPartitionBytes", "500")
    monkeypatch.setattr(feeds, "_LINES_IN_A_RUN", 7)
    names = ["a\nb", "\r\n\r\n", 'say\n"hi"\n', "lone\rreturn", "plain", "", "x\n" * 30]
    rows = [(name, number) for number in range(20) for name in names]
    text = "name,n\n" + "".join(
        '"%s",%d\r\n' % (name.replace('"', '""'), n) for name, n in rows
    )
    (delivery / "good.csv").write_bytes(text.encode())
    # This copy is deliberately corrupted for the test.
    (delivery / "torn.csv").write_bytes(f'{text}"open,1\nmore,2\n'.encode())
    (bad_line,) = stage_files(str(delivery), "csv", pairs, multi_line=True).collect()
    assert bad_line[1:] == (text.count("\n") + 1, '"open,1', "wrongly quoted")
    assert_rows(pairs.read(), rows)


def test_parquet_staging_filters_by_glob_and_resolves_columns_by_name(
    spark, pairs, delivery
):
    pairs.append(create_df(spark, "name string, n int", [("old", 0)]))
    for name in ("data.parquet", "data.parquet.bak"):
        write_rows(
            delivery / name, schema_of(n=DOUBLE, name=TEXT, extra=INT), [(1.0, "a", 9)]
        )
    write_rows(delivery / "narrow.pq", schema_of(name=TEXT), [("a",)])
    stage_files(str(delivery), "parquet", pairs, "*.parquet", truncate=True)
    with pytest.raises(ValueError, match="lacks the columns: n"):
        stage_files(str(delivery), "parquet", pairs, "*.pq", truncate=True)
    with pytest.raises(ValueError, match="format must be one of"):
        stage_files(str(delivery), "xml", pairs)
    assert_rows(pairs.read(), [("a", 1)])


def test_truncate_preserves_schema(spark, pairs):
    pairs.load(create_df(spark, "name string, n int", [("a", 1)]))
    pairs.truncate()
    stored_df = spark.read.parquet(pairs.path)
    assert stored_df.schema == PAIR_SCHEMA and stored_df.isEmpty()


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (["n", "nope"], "no columns named: nope"),
        (["n", "n"], "twice"),
        (["n"], "1 columns are"),
    ],
)
def test_insert_rejects_invalid_column_list(spark, pairs, columns, message):
    with pytest.raises(ValueError, match=message):
        pairs.insert(create_df(spark, "a int, b int", [(1, 2)]), columns)


def test_partitions_are_read_replaced_and_truncated_independently(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        TableSpec("t", schema_of(a=INT, b=INT, v=TEXT), ("a", "b")),
    )
    ddl = "a int, b int, v string"
    table.append(
        create_df(
            spark, ddl, [(1, 11, "x"), (11, 1, "y"), (None, 1, "z"), (1, None, "w")]
        )
    )
    files_before = data_files(table.folder((11, 1)))
    table.replace_partitions(create_df(spark, ddl, [(None, 1, "new")]))
    table.truncate_partitions([(1, None), (5, 5)])
    assert_rows(table.read(), [(1, 11, "x"), (11, 1, "y"), (None, 1, "new")])
    assert data_files(table.folder((11, 1))) == files_before
    assert_rows(table.read([(None, 1), (7, 7)]), [(None, 1, "new")])
    assert_rows(table.read([(11, 1), *((1, b) for b in range(20, 60))]), [(11, 1, "y")])
    assert table.read([]).isEmpty()


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    table = Table(
        spark, str(tmp_path), TableSpec("t", schema_of(day=INT, v=INT), ("day",))
    )
    table.append(
        spark.range(0, 200_000, 1, 8).selectExpr("if(id < 9, 2, 1) AS day", "id AS v")
    )
    assert (
        len(data_files(table.folder((1,)))) > 1 == len(data_files(table.folder((2,))))
    )


def test_csv_schema_is_inferred_from_all_files(spark, delivery):
    header = "dt,AverageTemperature,Median Age,Foreign-born\n"
    (delivery / "a.csv").write_text(header + '1743-11-01,4,1," a,""b"""\n')
    (delivery / "b.csv").write_text(header + "2013-09-01,NaN,,\n")
    df = csv.with_snake_case_names(
        csv.read_with_header(spark, str(delivery), infer_types=True)
    )
    assert df.schema == schema_of(
        dt=DATE, average_temperature=DOUBLE, median_age=INT, foreign_born=TEXT
    )
    assert_rows(
        df, [(date(1743, 11, 1), 4.0, 1, ' a,"b"'), (date(2013, 9, 1), NAN, None, None)]
    )


def test_inputs_support_csv(spark, tmp_path, delivery):
    (tmp_path / "ports.csv").write_text('Code,City,State\n047," A, B",\n')
    (tmp_path / "demographics.csv").write_text(
        "header\nA;B;30.5;1;2;3;4;5;2.25;OR;Alder;6\n"
    )
    (tmp_path / "countries.csv").write_text("Code,Country\n1,A\n2,B,C\n")
    (delivery / "part.csv").write_text(
        "Country,dt,AverageTemperature,AverageTemperatureUncertainty\nA,2013-09-01,1.5,\n"
    )
    inputs = Inputs(spark, str(tmp_path), {"country_temperatures": str(delivery)})
    assert_rows(inputs.read_checked("ports"), [("047", " A, B", None)])
    assert inputs.read("demographics").first().median_age == Decimal("30.50")
    assert_rows(
        inputs.read("country_temperatures"), [(date(2013, 9, 1), 1.5, None, "A")]
    )
    with pytest.raises(ValueError, match="countries.csv, line 3: 3 fields"):
        inputs.read("countries")
    with pytest.raises(FileNotFoundError):
        inputs.read("airports")


@pytest.mark.parametrize("line", ["2013-09-01,1", "2013-09-01,1,2,A,surplus"])
def test_csv_input_with_wrong_field_count_is_rejected(spark, tmp_path, line):
    header = "dt,AverageTemperature,AverageTemperatureUncertainty,Country"
    (tmp_path / "country_temperatures.csv").write_text(
        f"{header}\n2013-08-01,1,2,A\n{line}\n"
    )
    with pytest.raises(ValueError, match=f"wrong number of fields: {line}"):
        Inputs(spark, str(tmp_path)).read("country_temperatures")


def test_jdbc_read_partitions_are_balanced_despite_outliers(spark):
    database = Database.configured(spark)
    database.write(
        create_df(spark, "n int", [(n,) for n in [*range(80), -2, 99999, None]]),
        "staged",
    )
    partition_ids_df = database.read("staged", split_by="n").selectExpr(
        "spark_partition_id() AS task"
    )
    assert {
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    } == {10, 11}


def test_jdbc_write_supports_append_and_truncate(spark):
    database = Database.configured(spark)
    rows = [
        (n, text, date(2016, 5, 1))
        for n, text in enumerate(["", " é ", None, "x" * 40_000])
    ]
    staged_df = create_df(
        spark, "n int, text string, day date", [*rows, (None, "a", None)]
    )
    assert (
        database.write(staged_df, "staged") == database.write(staged_df, "staged") == 5
    )
    assert database.count("staged") == 10

    database.write(
        staged_df.withColumn("n", staged_df.n.cast(schemas.BIGINT)),
        "staged",
        truncate=True,
    )
    stored_df = database.read("staged", split_by="n")
    assert stored_df.dtypes == staged_df.dtypes and stored_df.rdd.getNumPartitions() > 1
    assert_rows(stored_df, [*rows, (None, "a", None)])


def test_jdbc_append_fails_on_duplicate_commit(spark, monkeypatch):
    original_save = Database._save
    monkeypatch.setattr(
        Database, "_save", lambda db, df, *args: original_save(db, df.union(df), *args)
    )
    with pytest.raises(RuntimeError, match="gained 2 rows instead of 1"):
        Database.configured(spark).write(create_df(spark, "n int", [(1,)]), "staged")


def test_jdbc_write_with_truncate_recovers_from_duplicate_commit(spark, monkeypatch):
    original_save = Database._save

    def duplicate_first_append(database, rows, table, mode):
        if mode == "append":
            monkeypatch.setattr(Database, "_save", original_save)
            original_save(database, rows, table, mode)
        original_save(database, rows, table, mode)

    monkeypatch.setattr(Database, "_save", duplicate_first_append)
    database = Database.configured(spark)
    database.write(create_df(spark, "n int", [(1,)]), "staged", truncate=True)
    assert_rows(database.read("staged"), [(1,)])


@pytest.mark.parametrize("folder", ["plain", "year=2016/month=5", "a b/=/day=1"])
def test_source_file_id_hashes_path_from_first_partition_value(spark, tmp_path, folder):
    write_rows(tmp_path / folder / "rows.parquet", PAIR_SCHEMA, [("a", 1)])
    metadata_columns = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    df = spark.read.parquet(str(tmp_path / folder)).select(
        *metadata_columns, *row_position()
    )
    path_suffix = lit(df.first().file_path.split("=", 1)[-1])
    expected = xxhash64(path_suffix, "file_size", "file_modification_time")
    assert_rows(df.select(col("source_file") == expected), [(True,)])
