import math

import pytest
from support import make_feed, make_df, make_report, collect_sorted_tuples
from skyledger.fields import Field, Kind
from skyledger.operators import validation
from skyledger.operators.cleaning import clean, nullify_missing_markers
from skyledger.preset import SOURCE_FIELDS

LEVEL_FIELD = Field("level", "Level", Kind.WHOLE, required=True, bounds=(0, 10))


def get_failed_checks(spark, field, values):
    df = make_df(
        spark,
        f"raw string, `{field.name}` string",
        [(value, value) for value in values],
    )
    violations_df = validation.find_violations(clean(df, [field]), ["raw"], [field])
    failures = collect_sorted_tuples(violations_df, "raw", "rule_name")
    return {
        value: " ".join(rule for raw, rule in failures if raw == value)
        for value in values
    }


def test_missing_markers_are_nullified_before_trimming(spark):
    df = make_df(
        spark, "level string", [("-99",), (" -99 ",), ("NA",), ("na",), ("",), (" ",)]
    )
    assert collect_sorted_tuples(clean(df, [LEVEL_FIELD])) == [(None,)] * 3 + [
        ("",),
        ("-99",),
        ("na",),
    ]


def test_missing_markers_are_configurable(spark):
    fields = [LEVEL_FIELD, Field("note", "Note", Kind.TEXT)]
    df = make_df(
        spark, "level double, note string", [(-1.0, "?"), (-99.0, "NA"), (math.nan, "")]
    )
    result_df = nullify_missing_markers(df, fields, markers=["?"], missing_number=-1)
    assert collect_sorted_tuples(result_df) == [(None, None), (None, ""), (-99.0, "NA")]


def test_range_checks_include_lower_bound_and_exclude_upper_bound(spark):
    reports, expected = [], {}
    for field in (field for field in SOURCE_FIELDS if field.bounds):
        low, high = field.bounds
        for value, is_invalid in (
            (low - 1, True),
            (low, False),
            (high - 1, False),
            (high, True),
        ):
            reports.append(make_report(**{field.name: value}))
            expected[reports[-1]["report_id"]] = field.name if is_invalid else ""
    cleaned_df = clean(make_feed(spark, reports))
    result_df = cleaned_df.select("report_id", validation.bad_column_names(cleaned_df))
    assert dict(collect_sorted_tuples(result_df)) == expected


def test_numbers_require_plain_decimal_notation(spark):
    expected = {
        "0": "",
        "-0": "",
        "+09.00": "",
        "8.5": "type",
        "10": "range",
        "-1": "range",
        "10.5": "range type",
        "8d": "range type",
        "1e0": "range type",
        "8.": "range type",
        "Infinity": "range type",
        "NaN": "required",
        " ": "required",
    }
    assert get_failed_checks(spark, LEVEL_FIELD, expected) == expected


def test_integer_field_rejects_decimal_point(spark):
    field = Field("odd name", "Odd", Kind.INTEGER)
    assert get_failed_checks(spark, field, ["8", "8.0", ""]) == {
        "8": "",
        "8.0": "type",
        "": "",
    }


def test_datetimes_must_be_valid_and_zero_padded(spark):
    valid_values = ["2024-02-29T23:59:59", "2024-03-31T01:30:00"]
    invalid_values = [
        "2023-02-29T00:00:00",
        "2024-3-01T00:00:00",
        "2024-03-01 00:00:00",
        "2024-03-01T00:00",
        "2024-03-01T24:00:00",
        "2024-03-01T00:00:00Z",
    ]
    actual = get_failed_checks(
        spark, Field("day", "Day", Kind.DATETIME), valid_values + invalid_values
    )
    assert actual == dict.fromkeys(valid_values, "") | dict.fromkeys(
        invalid_values, "format"
    )


def test_require_valid_returns_valid_input_unchanged(spark):
    df = clean(
        make_feed(spark, [make_report(), make_report(wind_speed=-99.0, region=None)])
    )
    assert validation.require_valid(df) is df


def test_validation_does_not_require_ansi_mode(spark, setting):
    setting("spark.sql.ansi.enabled", "false")
    assert get_failed_checks(spark, LEVEL_FIELD, ["1", "x"]) == {
        "1": "",
        "x": "range type",
    }
