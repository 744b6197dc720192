"""Validate and parse CSV lines against a declared schema.

The files have no quoting, fields are not trimmed, and an empty field is null. Spark's CSV reader is
too lenient for them: it skips empty lines and accepts signs, whitespace and partial dates that the source
systems never send. Instead, each schema is compiled to one regular expression that matches exactly the valid
lines. Validating a line takes a single match, and only the lines that are loaded get split and cast.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, split, when
from pyspark.sql.types import DataType, StructType

from starmill.schemas import DATE, INT, LONG, TEXT, TIMESTAMP

MAX_TEXT_LENGTH = 50


def _any_of(*patterns: str) -> str:
    return f"(?:{'|'.join(patterns)})"


def _number_up_to(limit: int) -> str:
    """Build a regex that matches integers from 0 to ``limit``, allowing leading zeros.

    A number matches if it has fewer digits than ``limit``, is smaller at the first differing digit, or equals it.
    """
    digits = str(limit)
    shorter = f"[0-9]{{1,{len(digits) - 1}}}"
    smaller = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return "0*" + _any_of(shorter, *smaller, digits)


def _integer_pattern(bits: int) -> str:
    bound = 2 ** (bits - 1)
    return _any_of(_number_up_to(bound - 1), "-" + _number_up_to(bound))


_MULTIPLE_OF_FOUR = _any_of("[02468][048]", "[13579][26]")
_LEAP_YEAR = _any_of(f"[0-9][0-9](?!00){_MULTIPLE_OF_FOUR}", f"{_MULTIPLE_OF_FOUR}00")
_NON_LEAP_MONTH_DAY = _any_of(
    "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
    "(?:0[13-9]|1[0-2])-(?:29|30)",
    "(?:0[13578]|1[02])-31",
)
_DATE_PATTERN = "(?!0000)" + _any_of(
    f"[0-9]{{4}}-{_NON_LEAP_MONTH_DAY}", f"{_LEAP_YEAR}-02-29"
)
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# The pattern that a non-empty field must match, by data type.
_TYPE_PATTERNS = {
    INT: _integer_pattern(32),
    LONG: _integer_pattern(64),
    DATE: _DATE_PATTERN,
    TIMESTAMP: f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
    TEXT: f"[^,]{{1,{MAX_TEXT_LENGTH}}}",
}


def _matches_schema(
    schema: StructType, checked_types: Collection[DataType] = tuple(_TYPE_PATTERNS)
) -> Column:
    """Check that the line has one field per column and that fields with a type in ``checked_types`` are valid."""
    patterns = [
        _TYPE_PATTERNS[field.dataType] if field.dataType in checked_types else "[^,]+"
        for field in schema
    ]
    terminators = [","] * (len(schema) - 1) + [r"\r?\z"]
    # Each field is an atomic group, so an invalid field does not cause backtracking into earlier fields.
    groups = (
        f"(?>(?:{pattern})?{terminator})"
        for pattern, terminator in zip(patterns, terminators, strict=True)
    )
    return col("line_text").rlike("^" + "".join(groups))


def _rejection_reason(schema: StructType) -> Column:
    """Return the reason code for the first check that an invalid line fails."""
    return (
        when(~_matches_schema(schema, []), "field_count")
        .when(~_matches_schema(schema, [INT, LONG]), "bad_number")
        .when(~_matches_schema(schema, [DATE, TIMESTAMP]), "bad_date")
        .otherwise("too_long")
    )


def _filter_data_lines(lines: DataFrame, tables: Collection[str]) -> DataFrame:
    return lines.filter(col("table_name").isin(*tables) & ~col("line_no").eqNullSafe(1))


def _strip_carriage_return() -> Column:
    return expr(
        r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    )


def parse_valid_lines(lines: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Parse the valid data lines of ``table`` into rows of ``schema``, keeping each row's ``file_name``."""
    cast_exprs = (
        f"try_cast(nullif(get(fields, {position}), '') AS {field.dataType.simpleString()}) AS {field.name}"
        for position, field in enumerate(schema)
    )
    return (
        _filter_data_lines(lines, [table])
        .filter(_matches_schema(schema))
        .withColumn("fields", split(_strip_carriage_return(), ","))
        .selectExpr(*cast_exprs, "file_name")
    )


def find_bad_lines(lines: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Return the data lines that do not match their table's schema, each with the first ``reason`` that applies.

    All tables are validated in one scan. The line text is unchanged apart from stripping a trailing carriage return.
    """

    def apply_per_table(rule: Callable[[StructType], Column]) -> Column:
        return coalesce(
            *(
                when(col("table_name") == table, rule(schema))
                for table, schema in schemas.items()
            )
        )

    bad_lines = _filter_data_lines(lines, schemas).filter(
        ~apply_per_table(_matches_schema)
    )
    return bad_lines.withColumns(
        {
            "line_text": _strip_carriage_return(),
            "reason": apply_per_table(_rejection_reason),
        }
    )
