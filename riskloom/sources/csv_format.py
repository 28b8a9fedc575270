"""Parsing and strict schema validation for CSV exports, which have one record per line.

A field either has no double quotes, or is fully quoted with inner quotes doubled. Only an unquoted empty field is null.
Whitespace is not trimmed, and ``NULL``, ``\\N`` and backslashes are treated as literal text.

Spark's CSV reader cannot enforce this. It accepts stray quotes and padded numbers, requires a null sentinel, and does
not report which column is invalid. Validation therefore uses built-in string expressions. One regex per table
provides a fast path for nearly every line, and only the remaining lines are validated field by field.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    TimestampNTZType,
    VarcharType,
)

from riskloom.sources.schemas import WAREHOUSE_TABLES, stored_schema

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# SQL expressions that validate the quoting of ``line_text`` and split a correctly quoted line into field values.
_VALID_QUOTING_SQL = rf"line_text RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'"
_SPLIT_FIELDS_SQL = f"""transform(
    if(contains(line_text, '"'), regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),'), split(line_text, ',')),
    field -> CASE WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                  WHEN field != '' THEN field END
)"""

_TIME_PATTERN = r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_NON_LEAP_DAY_PATTERN = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"


def _type_pattern(
    kind: DataType, digits_pattern: str = r"\d+", month_day_pattern: str = r"\d\d-\d\d"
) -> str:
    """Return the regex for a number, date or timestamp. Overflow and invalid dates are rejected later by a cast."""
    int_pattern = f"[+-]?{digits_pattern}"
    date_pattern = rf"(?!0000)\d{{4}}-{month_day_pattern}"
    patterns = {
        DecimalType: int_pattern + r"(?:\.\d+)?",
        DateType: date_pattern,
        TimestampNTZType: date_pattern + _TIME_PATTERN,
    }
    return patterns.get(type(kind), int_pattern)


def _fast_path_field_pattern(kind: DataType) -> str:
    """Return a regex for fields that are guaranteed to be valid. It excludes leap days and numbers near overflow."""
    if isinstance(kind, VarcharType):
        return f'(?:[^",]{{0,{kind.length}}}+|"(?:[^"]|""){{0,{kind.length}}}+")'
    if isinstance(kind, DecimalType):
        max_safe_digits = kind.precision - kind.scale - 1
    else:
        max_safe_digits = 18 if isinstance(kind, LongType) else 9
    value_pattern = _type_pattern(
        kind, rf"\d{{1,{max_safe_digits}}}+", _NON_LEAP_DAY_PATTERN
    )
    return f'(?:{value_pattern}|"{value_pattern}"|)'


def _is_fast_path_line_sql(columns: dict[str, DataType]) -> str:
    return rf"line_text RLIKE r'\A{','.join(map(_fast_path_field_pattern, columns.values()))}\z'"


def _declarations_sql(columns: dict[str, DataType]) -> str:
    declarations = [
        f"struct('{name}' AS name, '{dtype.simpleString()}' AS type, int({getattr(dtype, 'length', 'NULL')}) AS length)"
        for name, dtype in columns.items()
    ]
    return f"array({', '.join(declarations)})"


def _case_by_table_sql(build_sql: Callable[[dict[str, DataType]], str]) -> str:
    branches = " ".join(
        f"WHEN '{table}' THEN {build_sql(columns)}"
        for table, columns in WAREHOUSE_TABLES.items()
    )
    return f"CASE target_table {branches} END"


def _field_error_sql() -> str:
    """Build a SQL lambda that maps a field's ``text`` and column declaration to an error struct, or null if valid."""
    dtypes = dict.fromkeys(
        dtype for columns in WAREHOUSE_TABLES.values() for dtype in columns.values()
    )
    type_checks = " ".join(
        rf"WHEN '{dtype.simpleString()}' THEN text RLIKE r'\A{_type_pattern(dtype)}\z'"
        f" AND try_cast(text AS {dtype.simpleString()}) IS NOT NULL"
        for dtype in dtypes
        if not isinstance(dtype, VarcharType)
    )
    is_valid = f"text IS NULL OR CASE declared.type {type_checks} ELSE length(text) <= declared.length END"
    field_error = "struct(if(declared.length IS NULL, 'bad_value', 'too_long') AS reason, declared.name AS column_name)"
    return f"(text, declared) -> if({is_valid}, NULL, {field_error})"


def is_data_line() -> Column:
    """Return a predicate that excludes each file's header (first) line."""
    return expr("line_no != 1")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that target a warehouse table and add a ``fault`` column, null for headers and valid lines.

    ``fault.reason`` is ``malformed`` for invalid quoting or a wrong field count. Otherwise ``fault.column_name`` is
    the first invalid column, and the reason is ``too_long`` for strings and ``bad_value`` for any other type.
    """
    declarations = _case_by_table_sql(_declarations_sql)
    field_errors = (
        f"zip_with({_SPLIT_FIELDS_SQL}, {declarations}, {_field_error_sql()})"
    )
    line_error = f"""
        CASE WHEN {_case_by_table_sql(_is_fast_path_line_sql)} THEN NULL
             WHEN {_VALID_QUOTING_SQL} AND size({_SPLIT_FIELDS_SQL}) = size({declarations}) THEN get(array_compact({field_errors}), 0)
             ELSE struct('malformed' AS reason, string(NULL) AS column_name) END
    """
    warehouse_lines = lines.filter(col("target_table").isin(*WAREHOUSE_TABLES))
    return warehouse_lines.withColumn("fault", when(is_data_line(), expr(line_error)))


def parse_valid_lines(
    valid_lines: DataFrame, table: str, *passthrough_cols: str
) -> DataFrame:
    """Parse already validated data lines into the table's typed columns, retaining ``passthrough_cols``."""
    casts = [
        f"try_cast(get(texts, {index}) AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(stored_schema(table))
    ]
    return valid_lines.selectExpr(
        *passthrough_cols, f"{_SPLIT_FIELDS_SQL} AS texts"
    ).selectExpr(*passthrough_cols, *casts)
