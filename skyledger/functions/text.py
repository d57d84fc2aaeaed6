"""String normalization and comparison."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    initcap,
    length,
    lit,
    regexp_replace,
    replace,
    translate,
    when,
)

from skyledger.functions.columns import ColumnOrName, column, sql_name, sql_text

# Every character with Unicode's White_Space property.
_WHITE_SPACE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_POINTS))

# Listed explicitly: Java matches a list of characters several times faster than a negated range.
_DIGITS_AND_SIGNS = re.escape(string.digits + string.punctuation)


def strip(name: str) -> Column:
    """Strip leading and trailing Unicode whitespace from a column; `trim` removes only spaces.

    A fast path checks the first and last bytes, so most values skip the slower `btrim`.
    """
    col = sql_name(name)
    is_trimmed = f"{col} BETWEEN '!' AND '~' AND substr(binary({col}), -1) BETWEEN X'21' AND X'7E'"
    return expr(f"if({is_trimmed}, {col}, btrim({col}, {sql_text(WHITE_SPACE)}))")


def empty_as_null(text: ColumnOrName) -> Column:
    return when(column(text) != "", column(text))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def equals_ignore_case(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compare for equality ignoring ASCII case; null if either side is null or empty."""
    return ascii_lower(empty_as_null(left)) == ascii_lower(empty_as_null(right))


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each run of ASCII letters: `FOO (S. BAR)` becomes `Foo (S. Bar)`.

    `initcap` treats only spaces as word boundaries, so a sentinel ending in a space is temporarily
    inserted wherever a letter follows a digit or punctuation.
    """
    sentinel = "\0 "
    spaced = regexp_replace(text, f"[{_DIGITS_AND_SIGNS}](?=[A-Za-z])", f"$0{sentinel}")
    return replace(initcap(spaced), lit(sentinel), lit(""))


def drop_code_suffix(name: ColumnOrName, code: ColumnOrName) -> Column:
    """Remove a ` (1234)` or ` (12345)` suffix by length, without checking its contents."""
    suffix_length = when(column(code) < 10000, 7).otherwise(8)
    return F.left(name, length(name) - suffix_length)
