import csv
import math
from datetime import UTC, date, datetime

import pytest

from riskloom.functions import calendar, distributions, geo, hashing, numbers, text
from riskloom.functions.frames import create_local_dataframe
from tests import brute_force
from tests.helpers import INF, NAN, collect_rows


def evaluate(spark, sql, values, value_type):
    df = create_local_dataframe(
        spark, [{"x": value} for value in values], f"x {value_type}"
    )
    return [row["result"] for row in collect_rows(df.selectExpr(f"{sql} AS result"))]


def test_parses_only_ascii_decimals_and_non_finite_literals(spark):
    # Synthetic values, some deliberately malformed.
    valid_inputs = {
        "7": 7,
        " 7.0 ": 7,
        "7e0": 7,
        "+.5": 0.5,
        "-5.": -5,
        "-Infinity": -INF,
        " +inf": INF,
        "-nAn": NAN,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "1,200",
        "1d",
        "0x1p3",
        "１２",
        "1e999",
        "1e",
        ".",
        "7\n",
        "\t7",
        "1 2",
    ]
    parsed = evaluate(
        spark, numbers.parse_double("x"), [*valid_inputs, *invalid_inputs], "string"
    )
    assert parsed[: len(valid_inputs)] == pytest.approx(
        list(valid_inputs.values()), nan_ok=True
    )
    assert parsed[len(valid_inputs) :] == [None] * len(invalid_inputs)


def test_csv_fields_match_stdlib_reader(spark):
    # Synthetic lines; the last is long enough to overflow the stack with a backtracking regex.
    lines = [
        "a,b",
        ",,",
        '"a,b",c,',
        '"say ""hi""","",x"y',
        ' "a" , b',
        '"' + 'memo, ""' * 10_000 + '",1',
    ]
    assert evaluate(spark, text.csv_fields("x"), lines, "string") == list(
        csv.reader(lines)
    )


def test_string_literals_escape_quotes_and_backslashes(spark):
    assert evaluate(spark, text.string('it\'s \\ "so"'), [0], "int") == [
        'it\'s \\ "so"'
    ]


def test_ratios_round_half_up_exactly(spark):
    assert evaluate(
        spark, numbers.rounded_ratio("x", "200"), [201, 29, 0], "bigint"
    ) == [1.01, 0.15, 0]


def test_calendar_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(2024, 1, 28, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    hours = [
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    ]
    assert evaluate(spark, calendar.utc_hour("x"), timestamps, "timestamp") == hours
    assert evaluate(spark, calendar.utc_date("x"), timestamps, "timestamp") == [
        date(2024, 1, 28),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, calendar.utc_week("x"), timestamps, "timestamp") == [
        date(2024, 1, 22),
        date(1969, 12, 29),
    ]


def test_kolmogorov_tail(spark):
    points = [0.0, 0.05, 0.19, 0.21, 0.8, 1.3581, 3.0]
    p_values = evaluate(spark, distributions.kolmogorov_tail("x"), points, "double")
    assert p_values == pytest.approx(
        [brute_force.kolmogorov_tail(x) for x in points], abs=1e-11
    )
    assert p_values[5] == pytest.approx(0.05, abs=1e-5)


def test_chi_square_tail(spark):
    cases = [
        (x, dof)
        for dof in (1, 2, 3, 10, 301)
        for x in (0.0, 1e-9, 0.5, 3.841459, 25.0, 90.0, 330.0, 1e6)
    ]
    p_values = evaluate(
        spark,
        distributions.chi_square_tail("x.s", "x.d"),
        cases,
        "struct<s: double, d: bigint>",
    )
    assert p_values == pytest.approx(
        [brute_force.chi_square_tail(*case) for case in cases], abs=1e-11
    )
    assert p_values[3] == pytest.approx(0.05)


def test_payload_hash_equality_matches_numeric_equality(spark):
    payloads = [[0.0, 1.5], [-0.0, 1.5], [1.5, 0.0], [0.0, math.nextafter(1.5, 2)]]
    hashes = evaluate(spark, hashing.payload_hash("x"), payloads, "array<double>")
    assert hashes[0] == hashes[1] and len(set(hashes)) == 3 and len(hashes[0]) == 64


def test_great_circle_distance(spark):
    locations = [(0.0, 0.0), (0.0, 180.0), (90.0, 7.0), None]
    origin = "named_struct('lat', 0D, 'lon', 0D)"
    distances = evaluate(
        spark,
        geo.great_circle_km(origin, "x"),
        locations,
        "struct<lat: double, lon: double>",
    )
    assert distances == pytest.approx([0, math.pi * 6371, math.pi * 6371 / 2, None])
