"""Handle schema drift in source files: reordered, added or dropped columns and case changes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, transform, trim

from skyledger.functions.text import ascii_lower
from skyledger.operators import csv_records
from skyledger.operators.cleaning import clean
from skyledger.operators.csv_records import FILE_KEY, LINE_KEY
from skyledger.preset import CODE, SOURCE_COLUMNS, SOURCE_FIELDS
from skyledger.workspace import materialize

# Columns required to identify a record's station and hour.
_REQUIRED_COLUMNS = (CODE, "observation_time", "observation_date")


class SchemaAlignmentResult(NamedTuple):
    records: DataFrame
    over_long: DataFrame


def align_drifted_files(lines: DataFrame) -> SchemaAlignmentResult:
    """Align records from files with a mismatched header to the 15-column schema by name.

    `lines` comes from `split_lines`. Matching ignores ASCII case and surrounding spaces, and uses
    the first occurrence of a duplicate name. Values are cleaned but not validated. Records with
    more fields than their header cannot be aligned and are returned separately.
    """
    files = csv_records.audit_files(lines)
    drifted = materialize(files.filter(col("status").isin(*csv_records.HEADER_ERRORS)))
    normalized_names = transform("raw_fields", lambda name: ascii_lower(trim(name)))
    position_exprs = (
        f"nullif(int(array_position(names, '{field.header.lower()}')), 0) AS {field.name}"
        for field in SOURCE_FIELDS
    )
    metadata_columns = ["header_line", "last_block", "header_width"]
    layouts = materialize(
        csv_records.header_lines(lines, drifted, carried=metadata_columns)
        .withColumn("names", normalized_names)
        .selectExpr(*FILE_KEY, *metadata_columns, *position_exprs)
        .dropna(subset=_REQUIRED_COLUMNS)
    )

    records = csv_records.record_lines(
        lines, layouts, carried=["header_width", *SOURCE_COLUMNS]
    )
    fits_header = col("width") <= col("header_width")
    value_exprs = (
        f"try_element_at(raw_fields, {name}) AS {name}" for name in SOURCE_COLUMNS
    )
    return SchemaAlignmentResult(
        records=clean(records.filter(fits_header).selectExpr(*LINE_KEY, *value_exprs)),
        over_long=records.filter(~fits_header).select(*LINE_KEY, "raw_fields"),
    )
