"""Strict parsing of JSON objects with dynamic keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    concat,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    transform,
    transform_values,
    when,
)

from skyledger.functions.columns import ColumnOrName, sql_name

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_SCHEMA = "map<string, string>"

# Spark would rewrite these decimals in scientific notation, so they are parsed as strings wrapped
# in sentinels. The sentinels are two Unicode noncharacters, which are reserved for internal use.
_EXTREME_DECIMAL = r"-?(?:[1-9]\d{7,}+\.|0\.000)\d++(?=\s*+[,\]}])"
_OTHER_TOKEN = rf'"(?:[^"\\]++|\\.)*+"|(?!{_EXTREME_DECIMAL})(?:[-+.\w]++|[^"])'
_OPEN, _CLOSE = chr(0xFDD0), chr(0xFDD1)


def nested_object(document: ColumnOrName, key: str) -> Column:
    """Parse the value at `key` as a string map; null unless both it and `document` are objects.

    Non-string values are serialized as compact JSON. For duplicate keys, the last value is
    kept.
    """
    # `from_json` ignores anything after the first value. No trailing text is valid in both an
    # array and an object, so parsing with both wrappers rejects all trailing content.
    as_array = _parse_wrapped_json(
        "[", _mark_decimals(document), "]", f"array<{_OBJECT_SCHEMA}>"
    )
    as_struct = _parse_wrapped_json(
        '{"d":', document, "}", f"d struct<{sql_name(key)}: {_OBJECT_SCHEMA}>"
    )
    root = _evaluate_once(
        as_array, lambda objects: when(size(objects) == 1, objects[0])
    )
    nested = _deduplicate_keys(
        from_json(_deduplicate_keys(root)[key], _OBJECT_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    return when(
        as_struct["d"][key].isNotNull(), transform_values(nested, _unmark_decimals)
    )


def _mark_decimals(document: ColumnOrName) -> Column:
    next_decimal = rf"\G((?:{_OTHER_TOKEN})*+)({_EXTREME_DECIMAL})"
    return regexp_replace(document, next_decimal, f'$1"{_OPEN}$2{_CLOSE}"')


def _unmark_decimals(key: Column, value: Column) -> Column:
    return regexp_replace(value, rf'"?{_OPEN}([-.\d]+){_CLOSE}"?', "$1")


def _parse_wrapped_json(
    prefix: str, document: ColumnOrName, suffix: str, schema: str
) -> Column:
    return from_json(
        concat(lit(prefix), document, lit(suffix)), schema, _STRICT_JSON_OPTIONS
    )


def _deduplicate_keys(parsed: Column) -> Column:
    """Keep the last value for each map key, since `from_json` preserves duplicate keys."""

    def upsert_entry(acc: Column, entry: Column) -> Column:
        return array_append(
            F.filter(acc, lambda other: other["key"] != entry["key"]), entry
        )

    def deduplicate(map_col: Column) -> Column:
        initial = array().cast("array<struct<key: string, value: string>>")
        deduped = map_from_entries(
            aggregate(map_entries(map_col), initial, upsert_entry)
        )
        has_duplicates = size(array_distinct(map_keys(map_col))) < size(map_col)
        return when(has_duplicates, deduped).otherwise(map_col)

    return _evaluate_once(parsed, deduplicate)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once however often `func` references it."""
    return transform(array(expr), func)[0]
