"""Clean raw values: replace missing-value markers with null, trim whitespace and cast types.

Every step accepts both the typed feed and CSV records, where all columns are strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.fields import Field, Kind
from skyledger.functions.columns import sql_name, sql_text
from skyledger.functions.text import strip
from skyledger.operators.computed import add_codegen_barrier
from skyledger.preset import MISSING_MARKERS, MISSING_NUMBER, SOURCE_FIELDS

# Cast whole numbers via DOUBLE so that the string `8.0` parses. Adding zero normalises -0 to 0.
_CASTS = {
    Kind.INTEGER: "try_cast({} AS BIGINT)",
    Kind.WHOLE: "try_cast(try_cast({} AS DOUBLE) AS BIGINT)",
    Kind.NUMBER: "try_cast({} AS DOUBLE) + 0",
    Kind.DATETIME: "try_cast({} AS TIMESTAMP_NTZ)",
    Kind.TEXT: "{}",
}

# With more string columns, the two cleaning steps generate a method too large to JIT-compile.
_TEXT_COLUMNS_PER_METHOD = 6


def clean(df: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS) -> DataFrame:
    """Replace missing-value markers with null, then trim strings, so padded markers stay non-null."""
    nullified = nullify_missing_markers(df, fields)
    if len(text_columns(df)) > _TEXT_COLUMNS_PER_METHOD:
        nullified = add_codegen_barrier(nullified)
    return strip_text(nullified, fields)


def nullify_missing_markers(
    df: DataFrame,
    fields: Sequence[Field] = SOURCE_FIELDS,
    markers: Sequence[str] = MISSING_MARKERS,
    missing_number: float = MISSING_NUMBER,
) -> DataFrame:
    """Convert `markers` in string columns, and NaN and `missing_number` in numeric ones, to null."""
    string_columns = text_columns(df)
    markers_sql = f"CAST(array({', '.join(map(sql_text, markers))}) AS ARRAY<STRING>)"

    def build_nullify_sql(name: str) -> str:
        column = sql_name(name)
        if name in string_columns:
            return f"if(array_contains({markers_sql}, {column}), NULL, {column})"
        return f"if({column} = {missing_number} OR isnan({column}), NULL, {column})"

    return df.withColumns(
        {field.name: expr(build_nullify_sql(field.name)) for field in fields}
    )


def strip_text(df: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS) -> DataFrame:
    """Trim leading and trailing whitespace from every string column in `fields`."""
    string_columns = text_columns(df)
    return df.withColumns(
        {f.name: strip(f.name) for f in fields if f.name in string_columns}
    )


def cast_fields(df: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS) -> DataFrame:
    """Cast validated columns to their target types."""
    return df.withColumns(
        {
            field.name: expr(_CASTS[field.kind].format(sql_name(field.name)))
            for field in fields
        }
    )


def text_columns(df: DataFrame) -> set[str]:
    return {name for name, data_type in df.dtypes if data_type == "string"}
