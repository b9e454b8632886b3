"""Column expressions for parsing and formatting strings. Malformed input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts alone are too lenient: they accept "1d" as a number and "2009" as a timestamp.
JAVA_LITERAL_PATTERN = "[0-9.][dDfFxX]"
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\r?\z"


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it as one identifier, even with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def once(value: Column) -> Column:
    """Wrap `value` in a single-row generator so Spark does not inline it into every filter that uses it."""
    return F.explode(F.array(value))


def parse_id(field: str) -> Column:
    return F.expr(f"try_cast({field} AS BIGINT)")


def parse_double(field: str) -> Column:
    """Parse a decimal number, NaN or infinity. Exponents and surrounding whitespace are allowed."""
    return F.expr(
        f"CASE WHEN {field} NOT RLIKE '{JAVA_LITERAL_PATTERN}' THEN try_cast({field} AS DOUBLE) END"
    )


def parse_number(field: str) -> Column:
    """Parse with `parse_double`, returning null for non-finite values."""
    value = parse_double(field)
    return F.when(F.abs(value) < float("inf"), value)


def parse_time(field: str) -> Column:
    """Parse a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, allowing a trailing CR."""
    return F.expr(
        f"CASE WHEN {field} RLIKE r'{TIMESTAMP_PATTERN}' THEN try_cast({field} AS TIMESTAMP_NTZ) END"
    )


def strip_trailing_cr(line: str) -> Column:
    return F.expr(
        rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    )


def remove_line_breaks(line: str) -> Column:
    return F.expr(rf"replace(replace({line}, '\r'), '\n')")


def is_blank(line: str) -> Column:
    return ~F.col(line).rlike(r"\S")


def extract_month(line: str) -> Column:
    """Extract the month by fixed offset from a line that ends in ``yyyy-MM-dd HH:mm:ss``.

    The result is null unless the 14th and 13th characters from the end exist and are ASCII digits.
    """
    month = f"substring({line}, -14, 2)"
    return F.expr(
        f"CASE WHEN {month} RLIKE '^[0-9][0-9]' THEN try_cast({month} AS INT) END"
    )


def format_two_digits(number: str) -> Column:
    return F.format_string("%02d", number)
