"""Validate cleaned rows against their column rules in a single pass, without a shuffle.

A value is *missing* if it is null or empty, and *valid* if it is present and meets its rule. A
cell is *bad* if it is present but not valid, or missing in a required column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from skyledger.errors import ValidationError
from skyledger.fields import Field, Kind
from skyledger.functions.columns import sql_name, sql_text
from skyledger.operators.cleaning import text_columns
from skyledger.operators.computed import where_computed
from skyledger.preset import SOURCE_FIELDS

# Accepted string format per kind. Casts alone are too lenient: they accept `8d` and `2024-3-1`.
_KIND_PATTERNS = {
    Kind.INTEGER: r"[+-]?[0-9]+",
    Kind.WHOLE: r"[+-]?[0-9]+(?:\.0+)?",
    Kind.NUMBER: r"[+-]?[0-9]+(?:\.[0-9]+)?",
    Kind.DATETIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}",
}


@dataclass(frozen=True)
class Rule:
    """A field's validation rule, expressed as SQL predicates on a string or numeric column."""

    field: Field
    holds_text: bool

    @property
    def value(self) -> str:
        return sql_name(self.field.name)

    @property
    def missing(self) -> str:
        if self.holds_text:
            return f"({self.value} IS NULL OR {self.value} = '')"
        return f"({self.value} IS NULL)"

    @property
    def valid(self) -> str:
        return f"(NOT {self.missing} AND {self._well_formed} AND {self._within_bounds})"

    @property
    def invalid(self) -> str:
        return f"(NOT {self.missing} AND NOT ({self._well_formed} AND {self._within_bounds}))"

    @property
    def bad(self) -> str:
        return f"(NOT {self.valid})" if self.field.required else self.invalid

    @property
    def failures(self) -> dict[str, str]:
        """Failure predicates by check name. Non-numeric values also fail the range check."""
        if self.field.is_numeric:
            checks = {"type": self._well_formed}
            if self.field.bounds:
                is_number = (
                    self._matches(_KIND_PATTERNS[Kind.NUMBER])
                    if self.holds_text
                    else "true"
                )
                checks["range"] = f"{is_number} AND {self._within_bounds}"
        else:
            checks = {
                (
                    "pattern" if self.field.kind is Kind.TEXT else "format"
                ): self._well_formed
            }
        failures = {
            name: f"NOT {self.missing} AND NOT ({cond})"
            for name, cond in checks.items()
        }
        return (
            {"required": self.missing, **failures} if self.field.required else failures
        )

    @property
    def _well_formed(self) -> str:
        kind = self.field.kind
        if kind is Kind.TEXT:
            return self._matches(self.field.pattern) if self.field.pattern else "true"
        if not self.holds_text:
            is_whole = f"{self.value} = rint({self.value})"
            return is_whole if kind in (Kind.INTEGER, Kind.WHOLE) else "true"
        matches_format = self._matches(_KIND_PATTERNS[kind])
        if kind is Kind.DATETIME:
            return f"{matches_format} AND try_cast({self.value} AS TIMESTAMP_NTZ) IS NOT NULL"
        return matches_format

    @property
    def _within_bounds(self) -> str:
        if not self.field.bounds:
            return "true"
        low, high = self.field.bounds
        if self.holds_text:
            # A single bucket is equivalent to two comparisons but parses the number only once.
            return (
                f"width_bucket(try_cast({self.value} AS DOUBLE), {low}, {high}, 1) = 1"
            )
        return f"{self.value} >= {low} AND {self.value} < {high}"

    def _matches(self, pattern: str) -> str:
        anchored_pattern = rf"\A(?:{pattern})\z"
        return f"{self.value} RLIKE {sql_text(anchored_pattern)}"


def build_rules(df: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS) -> list[Rule]:
    string_cols = text_columns(df)
    return [Rule(field, field.name in string_cols) for field in fields]


def is_valid_row(df: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS) -> Column:
    """Return a predicate that is true for rows with no bad cells. It is never null."""
    return expr(
        "NOT (" + " OR ".join(rule.bad for rule in build_rules(df, fields)) + ")"
    )


def bad_cell_count(df: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS) -> Column:
    return expr(" + ".join(f"int({rule.bad})" for rule in build_rules(df, fields)))


def bad_column_names(df: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS) -> Column:
    """Return a row's failing column names, comma-separated in column order; empty if valid."""
    names = (
        f"if({r.bad}, {sql_text(r.field.name)}, NULL)" for r in build_rules(df, fields)
    )
    return expr(f"concat_ws(',', {', '.join(names)})")


def filter_valid_rows(
    df: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Return the rows with no bad cells."""
    return where_computed(df, is_valid_row(df, fields))


def nullify_invalid(
    df: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Replace invalid and empty values with null, keeping all rows."""
    return df.withColumns(
        {
            r.field.name: expr(f"if({r.valid}, {r.value}, NULL)")
            for r in build_rules(df, fields)
        }
    )


def find_violations(
    df: DataFrame, id_cols: Sequence[str], fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Return one row per failed check, with `id_cols`, the column header, check name and value."""
    checks = [
        (rule, condition, f"'{name}'")
        for rule in build_rules(df, fields)
        for name, condition in rule.failures.items()
    ]
    return df.select(*id_cols, _findings(checks))


def bad_cells(
    df: DataFrame, id_cols: Sequence[str], fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Like `find_violations`, but return one row per bad cell with comma-separated check names."""

    def failed_checks_sql(rule: Rule) -> str:
        names = (
            f"if({condition}, '{name}', NULL)"
            for name, condition in rule.failures.items()
        )
        return f"concat_ws(',', {', '.join(names)})"

    checks = [
        (rule, rule.bad, failed_checks_sql(rule)) for rule in build_rules(df, fields)
    ]
    return df.select(*id_cols, _findings(checks))


def bad_cells_per_column(
    df: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Return a `bad_cells` count and a `passed` flag for each column."""
    counts = df.selectExpr(
        [f"count_if({r.bad}) AS {r.value}" for r in build_rules(df, fields)]
    )
    per_column = counts.unpivot([], None, "column_name", "bad_cells")
    return per_column.withColumn("passed", col("bad_cells") == 0)


def require_valid(df: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS) -> DataFrame:
    """Return `df` unchanged, or raise `ValidationError` if any cell is bad."""
    failed_columns = bad_cells_per_column(df, fields).filter("NOT passed").collect()
    bad_counts = {row.column_name: row.bad_cells for row in failed_columns}
    if bad_counts:
        raise ValidationError(f"Bad cells by column: {bad_counts}")
    return df


def _findings(checks: Sequence[tuple[Rule, str, str]]) -> Column:
    """Generate a row for each (rule, condition SQL, name SQL) tuple whose condition is true."""
    violation_structs = ", ".join(
        f"""if({condition}, named_struct(
            'column_name', {sql_text(rule.field.header)},
            'rule_name', {name},
            'cell_value', string({rule.value})), NULL)"""
        for rule, condition, name in checks
    )
    return expr(f"inline(array_compact(array({violation_structs})))")
