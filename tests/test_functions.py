"""Check column functions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cardloom.functions import parsing, temporal, values
from cardloom.functions.names import find_duplicate_names
from cardloom.operators.encoding import format_level
from tests.support import evaluate_column_function

NAN = float("nan")


def test_yes_no_requires_exact_match(spark):
    flags = ["Y", "N", "y", " Y", "", None]
    assert evaluate_column_function(spark, values.yes_no, "string", flags) == [
        1,
        0,
        None,
        None,
        None,
        None,
    ]


def test_nan_becomes_null(spark):
    assert evaluate_column_function(
        spark, values.nan_to_null, "double", [NAN, None, 1.5]
    ) == [None, None, 1.5]


def test_levels_are_formatted_as_plain_decimals(spark):
    cases = {
        1.0: "1",
        0.0: "0",
        100.0: "100",
        -2.5: "-2.5",
        1e7: "10000000",
        -1.25e20: "-125000000000000000000",
        12345678.5: "12345678.5",
        1e-5: "0.00001",
        -1.02e-4: "-0.000102",
    }
    assert evaluate_column_function(
        spark, values.plain_decimal, "double", cases
    ) == list(cases.values())
    assert [format_level(number) for number in cases] == list(cases.values())


def test_elapsed_days_rounds_down_to_whole_days(spark):
    start = temporal.timestamp_ntz_literal(datetime(2017, 3, 11, 23))
    cases = {
        datetime(2017, 3, 12, 1): 0,
        datetime(2017, 3, 12, 22, 59, 59, 999999): 0,
        datetime(2017, 3, 12, 23): 1,
        datetime(2017, 3, 11, 22, 59, 59, 999999): -1,
        datetime(2017, 3, 10, 23): -1,
        None: None,
    }
    actual = evaluate_column_function(
        spark, lambda end: temporal.elapsed_days(start, end), "timestamp_ntz", cases
    )
    assert actual == list(cases.values())


def test_month_diff_rounds_negative_ages_down(spark):
    timestamps = [
        datetime(2018, 2, 1, 1),
        datetime(2018, 1, 2, 1),
        datetime(2018, 1, 2),
    ]

    def compute_month_diff(timestamp):
        return temporal.month_diff(timestamp, F.lit(10), date(2018, 2, 1))

    assert evaluate_column_function(
        spark, compute_month_diff, "timestamp_ntz", timestamps
    ) == [9, 10, 11]


def test_epoch_seconds_ignores_session_time_zone(spark):
    timestamps = [datetime(1970, 1, 2, 0, 0, 0, 500000), datetime(2001, 4, 1, 2, 30)]
    assert evaluate_column_function(
        spark, temporal.epoch_seconds, "timestamp_ntz", timestamps
    ) == [86400.5, 986092200]


def test_iso_week_is_paired_with_calendar_year(spark):
    def extract_parts(timestamp):
        return F.array(
            *temporal.extract_calendar_parts(timestamp).values(),
            temporal.is_weekend(timestamp),
        )

    assert evaluate_column_function(
        spark, extract_parts, "timestamp_ntz", [datetime(2017, 1, 1, 23), None]
    ) == [
        [2017, 1, 52, 6, 23, 1],
        [None, None, None, None, None, 0],
    ]


# The malformed inputs are synthetic.
@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_bigint,
            {"+007": 7, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1.0", " 1", "1\n", "-", "١"],
        ),
        (
            parsing.parse_double,
            {"1.": 1.0, "-.5": -0.5, "2E3": 2000.0, "7": 7.0},
            ["NaN", "Infinity", "1e999", "1d", "0x10", ".", "1e", "1 "],
        ),
        (
            parsing.parse_date,
            {"2017-03": date(2017, 3, 1), "2016-02-29": date(2016, 2, 29)},
            [
                "2017-02-29",
                "2017-13",
                "2017-3",
                "2017",
                "2017-03 ",
                "07/2015",
                "0000-01",
            ],
        ),
        (
            parsing.parse_datetime,
            {"2017-03-12 02:30:00.5": datetime(2017, 3, 12, 2, 30, 0, 500000)},
            [
                "2017-03-12",
                "2017-03-12 24:00:00",
                "2017-03-12 01:00:60",
                "2017-03-12 01:00:00Z",
            ],
        ),
    ],
)
def test_parsers_require_exact_format(spark, parse, readable, unreadable):
    actual = evaluate_column_function(spark, parse, "string", [*readable, *unreadable])
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_csv_fields_handles_quoting(spark):
    long_field = 'x,"' * 20_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""", c ,""': ["a,b", 'say "hi"', " c ", ""],
        '"""",1': ['"', "1"],
        'a,"cut, short': ["a", "cut, short"],
        '"' + long_field.replace('"', '""') + '",1': [long_field, "1"],
    }
    assert evaluate_column_function(spark, parsing.csv_fields, "string", cases) == list(
        cases.values()
    )


def test_find_duplicate_names_is_case_insensitive():
    assert find_duplicate_names(["Score", "age", "score"]) == ["score"]
