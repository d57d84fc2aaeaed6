"""Split a CSV line into fields.

Spark's CSV reader pads or truncates records to fit the schema and does not expose the original
field count, which file validation needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from skyledger.functions.columns import ColumnOrName, column

# Contents of a quoted field. Possessive quantifiers prevent backtracking on long fields.
_INSIDE_QUOTES = '[^"]*+(?:""[^"]*+)*+'
_FIELD_AFTER_COMMA = f',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)'
_QUOTED_FIELD = f'(?s)^"({_INSIDE_QUOTES})"?(.*)'


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into an array of unquoted fields.

    A field that starts with `"` is quoted, with `""` as an escaped quote. Text after the closing
    quote is kept, and an unterminated quote extends to the end of the line.
    """
    line = column(line)
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    unquoted = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)
