"""Parse the lines of CSV files, validate the files and extract their cleaned records.

A trailing carriage return is ignored, and lines containing only spaces are skipped. The first
non-blank line of a file is its *header*; each subsequent one is a *record*.

`parse_lines` does all the expensive work, and the other functions consume its output. Jobs
materialize that output once, so validation reads four small columns and no line is parsed twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    is_valid_utf8,
    isnull,
    left,
    length,
    when,
)

from skyledger.fields import Field
from skyledger.functions.columns import optional_column, sql_name, sql_text
from skyledger.functions.csv_text import split_fields
from skyledger.operators.cleaning import clean
from skyledger.operators.computed import with_computed
from skyledger.operators.validation import bad_cell_count
from skyledger.preset import SOURCE_FIELDS
from skyledger.workspace import materialize

FILE_KEY = ("batch_id", "file_name")
LINE_KEY = (*FILE_KEY, "line_no")

WELL_FORMED = "ok"
EMPTY = "empty"
HEADER_ERRORS = ("missing_columns", "extra_columns", "unexpected_columns")

FILE_REJECTED = "file_rejected"
VALIDATION_FAILED = "validation_failed"
ACCEPTED = "accepted"

# Salt the line-to-file join key by block, so a huge file causes no skew even without a broadcast.
_LINE_BLOCK = "pmod(line_no DIV 100000, 4096)"


def split_lines(lines: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS) -> DataFrame:
    """Replace `raw_line` with `raw_fields` and the columns needed for file validation.

    These are `decodable` (the line is valid UTF-8), `width` (its field count, null if blank) and
    `is_expected` (it matches the expected header).
    """
    text = col("raw_line").cast("string")
    line = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    raw_fields = when(F.expr("decodable AND trim(line) != ''"), split_fields("line"))
    expected_header = ", ".join(sql_text(field.header) for field in fields)
    return (
        lines.withColumns({"decodable": is_valid_utf8(text), "line": line})
        .withColumn("raw_fields", raw_fields)
        .selectExpr(
            "* EXCEPT (raw_line, line)",
            "array_size(raw_fields) AS width",
            f"raw_fields = array({expected_header}) AS is_expected",
        )
    )


def parse_lines(lines: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS) -> DataFrame:
    """Apply `split_lines`, then add a cleaned string column per field and a `bad_cells` count.

    Lines with too few fields are padded with nulls.
    """
    field_exprs = (
        f"get(raw_fields, {i}) AS {sql_name(field.name)}"
        for i, field in enumerate(fields)
    )
    cleaned = clean(
        split_lines(lines, fields).selectExpr("* EXCEPT (raw_fields)", *field_exprs),
        fields,
    )
    return with_computed(cleaned, "bad_cells", bad_cell_count(cleaned, fields))


def audit_files(
    parsed: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Return one audit row per file, using partial aggregation so that huge files cause no skew.

    `status` is the first match among `hidden_name`, `bad_encoding`, `empty`, `missing_columns`,
    `extra_columns`, `unexpected_columns`, `long_rows` and `ok`. `data_rows`, `short_rows`,
    `long_rows`, `bad_records` and `bad_cells` are counts, null for a file that cannot be decoded.
    Only the last two require `parse_lines`; the output of `split_lines` is enough for the rest.
    """

    def sum_over_records(expr: str) -> str:
        """Build SQL that sums `expr` over non-blank lines, excluding the header."""
        total = f"sum(if(line_no IS NULL, 0, {expr})) - coalesce(min_by({expr}, line_no), 0)"
        return f"if(every(decodable), {total}, NULL)"

    n_columns = len(fields)
    status = (
        when(isnull("decodable"), "hidden_name")
        .when(~col("decodable"), "bad_encoding")
        .when(col("data_rows") == 0, EMPTY)
        .when(col("header_width") < n_columns, "missing_columns")
        .when(col("header_width") > n_columns, "extra_columns")
        .when(~col("header_is_expected"), "unexpected_columns")
        .when(col("long_rows") > 0, "long_rows")
        .otherwise(WELL_FORMED)
    )
    return (
        parsed.withColumn("line_no", F.expr("if(width IS NULL, NULL, line_no)"))
        .withColumn("bad_cells", optional_column(parsed, "bad_cells", "int"))
        .groupBy(*FILE_KEY)
        .agg(
            F.expr("every(decodable) AS decodable"),
            F.expr("min(line_no) AS header_line"),
            F.expr(f"max({_LINE_BLOCK}) AS last_block"),
            F.expr("min_by(width, line_no) AS header_width"),
            F.expr("min_by(is_expected, line_no) AS header_is_expected"),
            F.expr(sum_over_records("1")).alias("data_rows"),
            F.expr(sum_over_records(f"int(width < {n_columns})")).alias("short_rows"),
            F.expr(sum_over_records(f"int(width > {n_columns})")).alias("long_rows"),
            F.expr(sum_over_records("int(bad_cells > 0)")).alias("bad_records"),
            F.expr(sum_over_records("bad_cells")).alias("bad_cells"),
        )
        .withColumn("status", status)
        .drop("decodable", "header_is_expected")
    )


def check_files(
    parsed: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Run `audit_files`, add each file's `batch_status` and materialize the result.

    A batch is `file_rejected` if any of its files is malformed, otherwise `validation_failed` if
    any cell is invalid. All other batches are `accepted`.
    """
    batch_window = Window.partitionBy("batch_id")
    batch_status = (
        when(bool_or(col("status") != WELL_FORMED).over(batch_window), FILE_REJECTED)
        .when(F.sum("bad_cells").over(batch_window) > 0, VALIDATION_FAILED)
        .otherwise(ACCEPTED)
    )
    return materialize(
        audit_files(parsed, fields).withColumn("batch_status", batch_status)
    )


def filter_well_formed(files: DataFrame) -> DataFrame:
    return files.filter(col("status") == WELL_FORMED)


def filter_accepted(files: DataFrame) -> DataFrame:
    return files.filter(col("batch_status") == ACCEPTED)


def extract_records(
    parsed: DataFrame, files: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Return the line key and cleaned field values of each record in the audited `files`."""
    return record_lines(parsed, files).select(
        *LINE_KEY, *(field.name for field in fields)
    )


def record_lines(
    parsed: DataFrame, files: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the parsed record lines of the audited `files`, with each file's `carried` columns."""
    exploded_block = F.expr("explode(sequence(0, last_block)) AS block")
    file_blocks = files.select(*FILE_KEY, *carried, "header_line", exploded_block)
    joined = parsed.withColumn("block", F.expr(_LINE_BLOCK)).join(
        file_blocks, [*FILE_KEY, "block"]
    )
    return joined.filter("line_no > header_line AND width IS NOT NULL").drop(
        "header_line", "block"
    )


def header_lines(
    parsed: DataFrame, files: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the parsed header lines of the audited `files`, with each file's `carried` columns."""
    headers = files.select(*FILE_KEY, *carried, col("header_line").alias("line_no"))
    return parsed.join(headers, list(LINE_KEY))
