import csv
import json
import string
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct
from support import make_df, collect_sorted_tuples

from skyledger.functions import columns, exact, labels, text, times
from skyledger.functions.csv_text import split_fields
from skyledger.functions.json_text import nested_object

few_large_examples = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def text_lists(alphabet: str):
    return st.lists(
        st.text(alphabet, min_size=1, max_size=12), min_size=80, unique=True
    )


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, f"position int, value {data_type}", enumerate(values))
    return [
        row[1]
        for row in df.select("position", expression).orderBy("position").collect()
    ]


@few_large_examples
@given(names=text_lists("abXY09 " + string.punctuation))
def test_title_case_matches_python(spark, names):
    assert evaluate_expression(spark, "string", names, text.title_case("value")) == [
        n.title() for n in names
    ]


@few_large_examples
@given(values=text_lists("a~!é\x01" + text.WHITE_SPACE))
def test_strip_matches_python(spark, values):
    assert evaluate_expression(spark, "string", values, text.strip("value")) == [
        v.strip() for v in values
    ]


@few_large_examples
@given(lines=text_lists('aé, "\\'))
def test_split_fields_matches_python(spark, lines):
    expected = [next(csv.reader([line])) for line in lines]
    assert (
        evaluate_expression(spark, "string", lines, split_fields("value")) == expected
    )


@few_large_examples
@given(
    groups=st.lists(
        st.lists(st.integers(-499, 499), min_size=4, max_size=4), min_size=40
    )
)
def test_rounded_mean_rounds_half_away_from_zero(spark, groups):
    values = [
        (group, tenths / 10)
        for group, group_values in enumerate(groups)
        for tenths in group_values
    ]
    df = make_df(spark, "group int, value double", values)
    means_df = df.groupBy("group").agg(exact.rounded_mean("value"))
    expected = [
        (Decimal(sum(g)) / 40).quantize(Decimal("0.01"), ROUND_HALF_UP) for g in groups
    ]
    assert collect_sorted_tuples(means_df) == list(enumerate(map(float, expected)))


def test_drop_code_suffix_truncates_by_length_only(spark):
    names = [
        ("HOLM (9999)", 9999),
        ("HOLM (10000)", 10000),
        ("NO SUFFIX HERE", 1000),
        ("X", 1000),
    ]
    df = make_df(spark, "name string, code bigint", names)
    truncated_df = df.select(text.drop_code_suffix("name", "code"))
    assert collect_sorted_tuples(truncated_df) == [
        ("",),
        ("HOLM",),
        ("HOLM",),
        ("NO SUFF",),
    ]


def test_equals_ignore_case_ignores_only_ascii_case(spark):
    is_match = text.equals_ignore_case("value", lit("Éire"))
    names = ["ÉIRE", "éire", "", None]
    assert evaluate_expression(spark, "string", names, is_match) == [
        True,
        False,
        None,
        None,
    ]


def test_visibility_bands_include_lower_bound(spark):
    expected = {
        None: None,
        -1: None,
        0: "Very poor",
        999: "Very poor",
        1000: "Poor",
        3999: "Poor",
        4000: "Moderate",
        9999: "Moderate",
        10000: "Good",
        19999: "Good",
        20000: "Very good",
        39999: "Very good",
        40000: "Excellent",
    }
    actual = evaluate_expression(
        spark, "bigint", expected, labels.visibility_description("value")
    )
    assert actual == list(expected.values())


def test_unknown_and_missing_codes(spark):
    codes = [0, 16, 31, None]
    assert evaluate_expression(
        spark, "bigint", codes, labels.wind_compass("value")
    ) == ["N", "N", None, None]
    weather_types = evaluate_expression(
        spark, "bigint", codes, labels.weather_type("value")
    )
    assert weather_types == [
        "Clear night",
        "Sleet shower (night)",
        None,
        "Not available",
    ]
    no_null_label_expr = labels.weather_type("value", null_label=None)
    assert evaluate_expression(spark, "bigint", [None], no_null_label_expr) == [None]


def test_missing_columns_are_filled_with_nulls(spark):
    conformed_df = columns.conform_columns(
        spark.sql("SELECT 1 AS a, 2 AS b"), {"x": "b", "y": "c"}
    )
    assert conformed_df.columns == ["x", "y"]
    assert collect_sorted_tuples(conformed_df) == [(2, None)]


@pytest.mark.parametrize("zone", ["Europe/London", "Asia/Kathmandu"])
def test_time_arithmetic_ignores_session_time_zone(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    timestamps = [
        datetime(2024, 3, 31, 1, 30, 5),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    expression = struct(
        times.truncate_to_hour("value"),
        times.plus_hours("value", 1),
        times.with_hour("value", lit(1)),
        times.epoch_hours("value"),
        times.from_epoch_micros(times.epoch_micros("value")),
    )
    for timestamp, actual in zip(
        timestamps, evaluate_expression(spark, "timestamp_ntz", timestamps, expression)
    ):
        assert tuple(actual) == (
            timestamp.replace(minute=0, second=0, microsecond=0),
            timestamp + timedelta(hours=1),
            timestamp.replace(hour=1),
            (timestamp - datetime(1970, 1, 1)) // timedelta(hours=1),
            timestamp,
        )


def test_nested_object_parses_only_strict_json_objects(spark):
    # The malformed documents are synthetic test data.
    expected = {
        '{"a": {"k": "1", "k": "2", "n": null, "v": [1, 2]}}': {
            "k": "2",
            "n": None,
            "v": "[1,2]",
        },
        '{"a": {}}': {},
        '{"a": {"k": 12345678.9, "v": [-0.00012 , 1.5]}}': {
            "k": "12345678.9",
            "v": "[-0.00012,1.5]",
        },
        r'{"a": {"k": "\", 12345678.9]", "v": 10.0001}}': {
            "k": '", 12345678.9]',
            "v": "10.0001",
        },
        '{"a": {"k": 012345678.9}}': None,
        '{"a": {12345678.9: 1}}': None,
        '{"a": 3, "a": {"k": "1"}}': {"k": "1"},
        '{"a": {"k": "1"}, "a": 3}': None,
        '{"a": {"k": "1"}, "a": null}': None,
        '{"A": {"k": "1"}}': None,
        '{"a": []}': None,
        '{"a": ""}': None,
        json.dumps({"a": '{"k": "1"}'}): None,
        '[{"a": {}}]': None,
        '{"a": {}} x': None,
        '{"a": {}}]': None,
        '{"a": {}}}': None,
        '{"a": {}}, "d": {"a": {}}': None,
        '{"a": {},}': None,
        '{"a": {}, "b": "cut': None,
        '{"a": {}': None,
        '{"a": {"k": NaN}}': None,
        "{'a': {}}": None,
        "": None,
        None: None,
    }
    actual = evaluate_expression(spark, "string", expected, nested_object("value", "a"))
    assert dict(zip(expected, actual)) == expected
