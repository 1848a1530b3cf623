"""Edge cases where the column functions differ from Spark's built-ins."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from martwright.functions import arrays, dates, geo, numbers, text
from martwright.plans.marketing.mart import AGE_BANDS
from tests.support import table


def evaluate_column_function(spark, data_types, column_fn, inputs):
    """Apply a column function to rows of arguments, and return the results in order."""
    schema = ", ".join(f"c{i} {data_type}" for i, data_type in enumerate(data_types))
    df = table(
        spark, schema, [row if len(data_types) > 1 else (row,) for row in inputs]
    )
    return [value for (value,) in df.select(column_fn(*map(col, df.columns))).collect()]


def assert_function_results(spark, data_types, column_fn, cases):
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, data_types, column_fn, cases),
                strict=True,
            )
        )
        == cases
    )


def test_title_case_capitalizes_after_any_separator(spark):
    cases = {
        "O'NEIL-SMITH_3RD": "O'Neil-Smith_3rd",
        "  двойной  ПРОБЕЛ ": "  Двойной  Пробел ",
        "a😀b\nc": "A😀B\nC",
        "": "",
        None: None,
    }
    assert_function_results(spark, ["string"], text.title_case, cases)


def test_like_patterns_from_column_never_raise(spark):
    cases = {
        ("clerk", "c%k"): True,
        ("clerk", "C%"): False,
        ("a\nb", "a_b"): True,
        ("😀", "_"): True,
        ("clerk", "cl\\erk"): True,
        ("100%", "100\\%"): True,
        ("1000", "100\\%"): False,
        ("a\\", "a\\\\"): True,
        ("a\\", "a\\"): False,
        ("%", "x"): False,
        ("clerk", None): None,
    }
    assert_function_results(spark, ["string", "string"], text.fits_pattern, cases)


def test_parses_only_valid_dates_in_exact_format(spark):
    cases = {"29.02.2020": date(2020, 2, 29), "01.01.0001": date(1, 1, 1), None: None}
    invalid_dates = [
        "29.02.2019",
        "29.02.1500",
        "1.02.2020",
        "2020-02-01",
        "01.02.2020\n",
        "01.01.0000",
    ]
    assert_function_results(
        spark, ["string"], dates.parse_day_first, cases | dict.fromkeys(invalid_dates)
    )


def test_seconds_are_truncated_toward_zero(spark):
    noon = datetime(2020, 1, 1, 12)
    later = datetime(2020, 1, 1, 12, 0, 1, 900_000)
    cases = {(later, noon): 1, (noon, later): -1, (noon, None): None}
    assert_function_results(
        spark,
        ["timestamp_ntz"] * 2,
        lambda a, b: dates.interval_to_seconds(a - b),
        cases,
    )


def test_month_number_converts_to_month_end(spark):
    cases = {
        date(2020, 2, 1): date(2020, 2, 29),
        date(2019, 12, 31): date(2019, 12, 31),
    }
    assert_function_results(
        spark, ["date"], lambda day: dates.month_end(dates.month_number(day)), cases
    )


def test_whole_quotient_truncates_toward_zero(spark):
    assert_function_results(
        spark,
        ["int", "int"],
        numbers.whole_quotient,
        {(7, 2): 3, (-7, 2): -3, (7, None): None},
    )


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    cases = {
        (195, 60): Decimal("3.3"),
        (-195, 60): Decimal("-3.3"),
        (325 * 10**16 - 1, 10**18): Decimal("3.2"),
    }
    assert_function_results(
        spark,
        ["bigint", "bigint"],
        lambda a, b: numbers.rounded_ratio(a, b, 5, 1),
        cases,
    )


def test_age_band_bounds_are_inclusive(spark):
    cases = {
        None: None,
        17: None,
        18: "18–25",
        25: "18–25",
        26: "26–30",
        55: "41–55",
        56: "55+",
    }
    assert_function_results(
        spark, ["int"], lambda age: numbers.band_label(age, AGE_BANDS), cases
    )


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (
            lambda a: arrays.contains_all(a, ["x", "y"]),
            [None, False, False, False, True],
        ),
        (
            lambda a: arrays.contains_any(a, ["x", "y"]),
            [None, False, False, True, True],
        ),
        (lambda a: arrays.position_of(a, "x"), [None, None, None, 2, 2]),
    ],
)
def test_array_searches_treat_null_elements_as_no_match(spark, search, expected):
    inputs = [None, [], [None], [None, "x"], ["y", "x", "x"]]
    assert (
        evaluate_column_function(spark, ["array<string>"], search, inputs) == expected
    )


def test_great_circle_edge_cases(spark):
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    cases = {
        (12.3, 45.6, 12.3, 45.6): 0.0,
        (12.5, 30.0, -12.5, -150.0): pytest.approx(half_circumference, abs=1e-9),
        (0.0, 179.0, 0.0, -179.0): pytest.approx(half_circumference / 90),
        (None, 1.0, 2.0, 3.0): None,
        (math.nan, 1.0, 2.0, 3.0): None,
        (0.0, math.inf, 2.0, 3.0): None,
    }
    assert_function_results(spark, ["double"] * 4, geo.great_circle_km, cases)


def test_great_circle_is_exactly_symmetric(spark):
    routes = [(55.97, 37.41, -33.94, 151.18), (-33.94, 151.18, 55.97, 37.41)]
    forward_km, reverse_km = evaluate_column_function(
        spark, ["double"] * 4, geo.great_circle_km, routes
    )
    assert forward_km == reverse_km
