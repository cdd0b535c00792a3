"""Tests for column functions using hand-picked values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col

from landfall.functions import codes, dates, numbers
from landfall.functions.custom import make_arrow_udf
from landfall.periods import Period
from landfall.schemas import TEMPERATURE
from tests.support import INF, NAN, create_df


def assert_cases(spark, data_type, column_func, cases):
    input_df = create_df(spark, f"x {data_type}", [(value,) for value, _ in cases])
    results = input_df.select(column_func(col("x"))).toArrow().column(0).to_pylist()
    assert results == [expected for _, expected in cases]


@pytest.fixture(
    autouse=True, params=[("true", "UTC"), ("false", "Pacific/Apia")], ids=str
)
def session_mode(request, setting):
    """Vary ANSI mode and the session time zone, since no function may depend on either."""
    setting("spark.sql.ansi.enabled", request.param[0])
    setting("spark.sql.session.timeZone", request.param[1])


def test_sas_dates_are_floored_and_null_when_out_of_range(spark):
    cases = [
        (-0.5, date(1959, 12, 31)),
        (0.9, date(1960, 1, 1)),
        (20513, date(2016, 2, 29)),
    ]
    cases += [(-715509, date.min), (2936549.9, date.max)]
    cases += [
        (invalid, None) for invalid in (None, NAN, INF, -INF, -715509.1, 2936550, 1e10)
    ]
    assert_cases(spark, "double", dates.sas_date, cases)
    assert_cases(spark, "double", dates.sas_day, [(20513.5, 29), (NAN, None)])
    assert_cases(
        spark,
        "double",
        dates.sas_timestamp,
        [(20513.5, datetime(2016, 2, 29)), (None, None)],
    )


def test_calendar_uses_iso_weeks_and_sunday_based_weekdays(spark):
    cases = [
        (date(1959, 12, 31), [-1, 1959, 12, 31, 53, 4, 4]),
        (date(2016, 1, 1), [20454, 2016, 1, 1, 53, 5, 1]),
        (date(2016, 1, 3), [20456, 2016, 1, 3, 53, 0, 1]),
        (date(2016, 1, 4), [20457, 2016, 1, 4, 1, 1, 1]),
        (date(2016, 12, 31), [20819, 2016, 12, 31, 52, 6, 4]),
    ]
    assert_cases(
        spark,
        "date",
        lambda day: array(*dates.calendar_attributes(day).values()),
        cases,
    )


def test_parse_compact_date_requires_valid_eight_digit_date(spark):
    invalid_dates = [
        "02302016",
        "01010000",
        "OPEN",
        "1012016",
        "01012016\n",
        " 1012016",
        "٠١٠١٢٠١٦",
        "",
    ]
    cases = [("02292016", date(2016, 2, 29)), ("12302011", date(2011, 12, 30))]
    cases += [
        ("01010001", date.min),
        (None, None),
        *((text, None) for text in invalid_dates),
    ]
    assert_cases(
        spark, "string", lambda x: dates.parse_compact_date(x, "MMDDYYYY"), cases
    )


def test_invalid_dates_are_null(spark):
    cases = [([2016, 2, 29], date(2016, 2, 29))]
    cases += [
        (parts, None)
        for parts in ([2015, 2, 29], [2016, 13, 1], [0, 1, 1], [2016, None, 1])
    ]
    assert_cases(
        spark, "array<int>", lambda x: dates.date_or_null(x[0], x[1], x[2]), cases
    )


def test_numbers_are_truncated_or_null(spark):
    cases = [
        (582.9, 582),
        (-0.5, 0),
        (2147483647.9, 2147483647),
        (-2147483648.9, -2147483648),
    ]
    cases += [(invalid, None) for invalid in (2147483648, -2147483649, NAN, INF, None)]
    assert_cases(spark, "double", numbers.truncate_to_int, cases)
    assert_cases(
        spark, "double", codes.code_text, [(582.0, "582"), (7.5, "7"), (NAN, None)]
    )


def test_decimals_round_half_away_from_zero(spark):
    cases = [(1.0005, Decimal("1.001")), (-2.6745, Decimal("-2.675"))]
    cases += [(invalid, None) for invalid in (1e13, NAN, -INF, None)]
    assert_cases(
        spark, "double", lambda x: numbers.round_to_decimal(x, TEMPERATURE), cases
    )


def test_only_exact_codes_are_decoded(spark):
    unmapped_cases = [(code, "Not Reported") for code in (9, 0, 1.5, NAN, None)]
    assert_cases(
        spark,
        "double",
        codes.decode_travel_mode,
        [(1, "Air"), (2, "Sea"), (3, "Land"), *unmapped_cases],
    )
    assert_cases(
        spark,
        "double",
        codes.decode_visa,
        [(1, "Business"), (3, "Student"), *unmapped_cases],
    )


def test_arrow_udfs_receive_nulls_and_exact_values(spark):
    large_int = 2**62 + 1
    cases = [(None, "None"), (large_int, str(large_int)), (None, "None"), (3, "3")]
    repr_udf = make_arrow_udf(repr, "string")
    assert_cases(spark, "bigint", repr_udf, cases)
    assert_cases(
        spark, "double", repr_udf, [(NAN, "nan"), (0.0, "0.0"), (-0.0, "-0.0")]
    )
    reverse_udf = make_arrow_udf(lambda items: items and items[::-1], "array<int>")
    assert_cases(spark, "array<int>", reverse_udf, [([1, 2], [2, 1]), (None, None)])


def test_period_bounds_are_inclusive(spark):
    february = Period.of_month(2016, 2)
    assert len(february) == 29
    assert [
        row.day for row in february.to_frame(spark, "day").collect()
    ] == february.days()
    with pytest.raises(ValueError, match="before it starts"):
        Period(february.last, february.first)
