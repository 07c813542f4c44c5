"""Compare column expressions with plain Python results. All malformed text is synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, try_variant_get

from gaugehouse.functions import (
    clock,
    fields,
    formatting,
    parsing,
    payloads,
    sphere,
    weather,
)
from tests.support import make_df

# Each example is a whole batch of values, since a Spark job per value would be too slow.
batches = settings(max_examples=8, deadline=None, database=None, derandomize=True)
line_text = st.text(st.sampled_from('ab", \t\\é🌧\x01[]{}'), max_size=6)


def evaluate_column_function(spark, function, values, dtype="string"):
    df = make_df(spark, ([value] for value in values), f"value {dtype}")
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


def assert_function_outputs(spark, function, expected, dtype="string"):
    assert (
        dict(zip(expected, evaluate_column_function(spark, function, expected, dtype)))
        == expected
    )


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {" 1.5 ": 1.5, "1e3": 1000, "-.5": -0.5, "5.": 5, "+2": 2, "12e-1": 1.2}
    invalid = [
        "",
        None,
        "NA",
        "NaN",
        "72F",
        "1d",
        "0x1p3",
        "inf",
        "12,5",
        "1e999",
        "1.5\n",
    ]
    too_large = "9" * 400 + ".0"
    assert_function_outputs(
        spark, parsing.parse_number, valid | dict.fromkeys([*invalid, too_large])
    )


def test_parse_whole_number_accepts_only_safe_integers(spark):
    valid = {"3": 3, "003": 3, "3.0": 3, "-0": 0, "1e2": 100, str(2**53 - 1): 2**53 - 1}
    invalid = dict.fromkeys(["3.5", "x", "", "3d", str(2**53), "1e30"])
    assert_function_outputs(spark, parsing.parse_whole_number, valid | invalid)


def test_parse_time_preserves_wall_clock_time_in_any_timezone(strained_spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    valid = ["2024-03-10T02:30", " 2024-03-10 02:30:00Z ", "2024-03-10T02:30+03:00"]
    invalid = [
        "bad",
        "2024-03-10",
        "2024-02-30T00:00",
        "2024-03-10T24:00",
        "0000-01-01T00:00",
    ]
    expected = dict.fromkeys(valid, dst_gap_time) | dict.fromkeys(invalid)
    assert_function_outputs(strained_spark, parsing.parse_time, expected)
    expected["10.03.2024 02:30"] = dst_gap_time
    assert_function_outputs(
        strained_spark, lambda t: parsing.parse_time(t, ["dd.MM.yyyy HH:mm"]), expected
    )


def test_hour_start_floors_pre_epoch_timestamps(strained_spark):
    expected = {datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23)}
    assert_function_outputs(strained_spark, clock.hour_start, expected, "timestamp_ntz")


def test_header_names_are_normalised(spark):
    expected = {
        "temperature_2m (°C)": "temperature_2m_degc",
        " Timestamp ": "timestamp",
        "relative_humidity_2m (%)": "relative_humidity_2m_pct",
        "wind_speed_10m (km/h)": "wind_speed_10m_km_h",
        "PM2.5": "pm2.5",
    }
    assert_function_outputs(spark, fields.normalise_name, expected)


def test_column_lookup_prefers_highest_priority_alias_then_leftmost(spark):
    def find_time_index(header):
        return fields.find_column_index(
            fields.parse_header_names(header), fields.OBSERVATION_COLUMN_ALIASES["time"]
        )

    assert_function_outputs(
        spark,
        find_time_index,
        {"timestamp,Time,time": 1, "a,b,timestamp": 2, "a": None},
    )


@batches
@given(st.lists(st.lists(line_text, min_size=1, max_size=5), min_size=25))
def test_csv_round_trip_preserves_fields(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    assert (
        evaluate_column_function(
            spark, fields.split_fields, buffer.getvalue().split("\n")[:-1]
        )
        == rows
    )


@batches
@given(st.lists(line_text, min_size=50))
def test_json_round_trip_preserves_text(spark, texts):
    assert (
        list(
            map(
                json.loads, evaluate_column_function(spark, payloads.json_string, texts)
            )
        )
        == texts
    )


@pytest.mark.parametrize("decimals", [1, 3, 6])
def test_format_decimal_matches_python_rounding(spark, decimals):
    ties = [float(f"{n}5e-{decimals + 1}") for n in range(-300, 3000, 7)]
    values = [
        *ties,
        *(n / 128 for n in range(200)),
        0.05,
        0.0005,
        5e-7,
        -1e-9,
        1234567.25,
    ]
    formatted = evaluate_column_function(
        spark,
        lambda value: formatting.format_decimal(value, decimals),
        values,
        "double",
    )
    assert formatted == [f"{value:.{decimals}f}" for value in values]


def test_coordinate_hash_is_sha1_of_formatted_coordinates(spark):
    coordinates = [(10.0, 20.0), (0.0078125, -0.0), (None, 20.0)]
    df = make_df(spark, coordinates, "latitude double, longitude double")
    hash_inputs = [b"10.000000:20.000000", b"0.007812:0.000000"]
    hashes = [row[0] for row in df.select(formatting.coordinate_hash()).collect()]
    assert hashes == [*(hashlib.sha1(text).hexdigest() for text in hash_inputs), None]


def test_payload_fields_can_be_queried_as_variants(spark):
    def extract_offset(payload):
        return try_variant_get(
            payloads.parse_payload(payload)["zone"], "$.offset", "long"
        )

    assert_function_outputs(
        spark, extract_offset, {'{"zone": {"offset": 3600}}': 3600, "{broken": None}
    )
    assert_function_outputs(
        spark,
        extract_offset,
        {'{"a": [], "zone": {"offset": 7}}': 7, '{"zone": {}},{}': None},
    )


def test_distance_is_accurate_for_nearby_and_antipodal_points(spark):
    def distance_from_antimeridian(longitude):
        equator = lit(0.0)
        start = sphere.to_cartesian(equator, lit(180.0))
        end = sphere.to_cartesian(equator, longitude)
        return sphere.distance_km(start, end)

    actual = evaluate_column_function(
        spark, distance_from_antimeridian, [-179.99999, 90.0, 0.0], "double"
    )
    assert actual == pytest.approx(
        [6371 * math.radians(d) for d in (0.00001, 90, 180)], abs=1e-8
    )


def test_weather_formulas_match_published_values(spark):
    summer = lit(date(2023, 7, 15))
    polar_night = lit(date(2023, 12, 21))
    formulas = [
        weather.dew_point(lit(20.0), lit(50.0)),
        weather.wind_chill(lit(-20.0), lit(30.0)),
        weather.apparent_temperature(lit(30.0), lit(50.0), lit(0.0)),
        weather.evapotranspiration(lit(14.8), lit(26.6), lit(45.72), summer),
        weather.evapotranspiration(lit(-5.0), lit(0.0), lit(85.0), polar_night),
    ]
    actual = list(spark.range(1).select(*formulas).first())
    assert actual == pytest.approx([9.3, -32.6, 33.0, 5.0, 0.0], abs=0.06)
