"""Helpers for column selection and SQL quoting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def optional_column(df: DataFrame, name: str, data_type: str = "string") -> Column:
    """Return the named column if it exists in `df`, otherwise a typed null literal."""
    return col(name) if name in df.columns else lit(None).cast(data_type)


def conform_columns(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select `{output name: source name}` in order, filling missing columns with nulls."""
    return df.select(
        [optional_column(df, old).alias(new) for new, old in column_map.items()]
    )


def sql_name(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote `text` as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
