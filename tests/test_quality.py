"""Tests that data quality checks pass on valid data and detect violations in invalid data."""

from datetime import date

import pytest

from landfall.operators.shaping import create_literal_df
from landfall.quality import checks
from landfall.quality.arrivals import compare_with_facts
from landfall.quality.checks import CheckFailed, ScalarCheck, require_passed
from landfall.quality.constraints import audit_constraints, require_integrity
from landfall.schemas import INT, TEXT, schema_of
from landfall.sources.tables import ForeignKey, Table, TableSpec
from tests.support import assert_rows, create_df

PARENTS = TableSpec(
    "parents",
    schema_of(id=INT, code=TEXT, kind=TEXT),
    primary_key="id",
    unique=(("code", "kind"),),
    required=("code",),
    max_lengths={"code": 3},
)
CHILDREN = TableSpec(
    "children",
    schema_of(id=INT, mother=INT, father=INT),
    primary_key="id",
    foreign_keys=(ForeignKey("mother", "parents"), ForeignKey("father", "parents")),
)


def run_audit(spark, root, parent_rows, child_rows):
    tables = [Table(spark, str(root), spec) for spec in (PARENTS, CHILDREN)]
    for table, rows in zip(tables, (parent_rows, child_rows)):
        table.overwrite(create_literal_df(spark, rows, table.spec.schema))
    return audit_constraints(tables)


def test_audit_counts_each_violating_row_once(spark, tmp_path):
    parent_rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (2, "a", "x"),
        (3, "b", None),
        (4, "b", None),
    ]
    parent_rows += [(5, None, "x"), (None, None, "y"), (None, "long", "y")]
    child_rows = [(1, 1, None), (2, 9, 9), (2, 1, 8), (3, None, None)]
    audit_df = run_audit(spark, tmp_path, parent_rows, child_rows)
    assert_rows(
        audit_df,
        [("parents", 8, 3, 0, 3, 1, False), ("children", 4, 2, 2, 0, 0, False)],
    )
    with pytest.raises(CheckFailed, match="orphaned=2"):
        require_integrity(audit_df)


def test_length_violations_are_reported_without_failing_integrity_check(
    spark, tmp_path
):
    audit_df = run_audit(
        spark, tmp_path, [(1, "long", None), (2, "ééé", None)], [(1, 1, 2)]
    )
    assert_rows(
        audit_df, [("parents", 2, 0, 0, 0, 1, False), ("children", 1, 0, 0, 0, 0, True)]
    )
    require_integrity(audit_df)


def test_require_passed_treats_null_as_failure(spark):
    require_passed(create_df(spark, "name string, passed boolean", [("a", True)]))
    with pytest.raises(CheckFailed, match="name=b"):
        require_passed(
            create_df(spark, "name string, passed boolean", [("a", True), ("b", None)])
        )


def test_scalar_checks_continue_after_failure(spark):
    queries = {
        "bound": "SELECT count(*) FROM {days} WHERE day = :run_date",
        "zero": "SELECT 0, 1",
        "no_rows": "SELECT 1 WHERE false",
        "no_columns": "SELECT * EXCEPT (day) FROM {days}",
        "null": "SELECT NULL",
        "invalid": "SELECT nothing FROM nowhere",
    }
    results_df = checks.run_scalar_checks(
        spark,
        [
            ScalarCheck(name, query, lambda value: value > 0)
            for name, query in queries.items()
        ],
        {"run_date": date(2016, 5, 1)},
        {
            "days": create_df(
                spark, "day date", [(date(2016, 5, 1),), (date(2016, 5, 2),)]
            )
        },
    )
    null_results = [
        (name, None, False) for name in ("no_rows", "no_columns", "null", "invalid")
    ]
    assert_rows(
        results_df.drop("remark"),
        [("bound", 1, True), ("zero", 0, False), *null_results],
    )


def test_scalar_checks_support_arbitrary_queries_types_and_predicates(spark):
    cases = {
        "good": ("SELECT count(*) FROM {codes}", lambda value: value == 2),
        "braces": (
            "SELECT count_if(code RLIKE '^[0-9]{8}$') FROM {codes}",
            lambda value: value == 1,
        ),
        "only_braces": ("SELECT length('{}{other}')", lambda value: value == 9),
        "raising": ("SELECT 0", lambda value: 1 / value),
        "null": ("SELECT max(1) FROM {codes} WHERE false", lambda value: value is None),
        "fraction": ("SELECT 0.97D", lambda value: value > 0.95),
        "whole": ("SELECT 3.0", lambda value: value == 3),
        "date": ("SELECT DATE '2016-05-01'", lambda value: value.year == 2015),
    }
    tables = {"codes": create_df(spark, "code string", [("20160501",), ("OPEN",)])}
    scalar_checks = [ScalarCheck(name, *case) for name, case in cases.items()]
    expected = [
        ("good", 2, True, None),
        ("braces", 1, True, None),
        ("only_braces", 9, True, None),
        ("raising", 0, False, "ZeroDivisionError: division by zero"),
        ("null", None, True, None),
        ("fraction", None, True, "the cell is 0.97"),
        ("whole", 3, True, None),
        ("date", None, False, "the cell is 2016-05-01"),
    ]
    assert_rows(checks.run_scalar_checks(spark, scalar_checks, tables=tables), expected)


def test_composite_foreign_keys_ignore_nulls_and_duplicate_parents(spark):
    child_df = create_df(
        spark, "a int, b string", [(1, "x"), (1, ""), (1, ""), (2, "x"), (9, None)]
    )
    parent_df = create_df(spark, "b int, a string", [(1, "x"), (1, "x")])
    result_df = checks.check_foreign_key(
        "pair", child_df, parent_df, {"a": "b", "b": "a"}
    )
    assert_rows(result_df, [("pair", 4, 3, 2, False)])


def test_reconciliation_reports_dates_missing_from_either_side(spark):
    staged_df = create_df(
        spark, "run_date date, staged bigint", [(date(1960, 1, 1), 2)]
    )
    result_df = compare_with_facts(staged_df, create_df(spark, "arrdate int", [(1,)]))
    assert_rows(
        result_df,
        [(date(1960, 1, 1), 2, 0, 2, False), (date(1960, 1, 2), 0, 1, -1, False)],
    )
