"""Parsing raw CSV point files held one line per row.

Each line is split on commas; field 1 is x and field 2 is y.  A field is
trimmed of white space and of one enclosing pair of double quotes, and
accepted only as a finite ASCII decimal number (optional sign, digits,
optional point, optional exponent).  Everything else (empty, NaN, inf,
full-width digits, junk) gives null.  One trailing carriage return is
dropped before splitting.

A file's first line is a header when, after a leading byte-order mark, its
first two fields (trimmed) equal the dataset's column names ignoring case.

All of it is built-in string and regex expressions, evaluated inside the
scan's generated code; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An ASCII decimal number: sign, digits with an optional point (or a point
# and digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BYTE_ORDER_MARK = "﻿"


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def field(line: Column, i: int) -> Column:
    """Field ``i`` (1-based) of a comma-separated line, or null if missing."""
    return F.try_element_at(F.split(line, ",", -1), F.lit(i))


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _unquote(c: Column) -> Column:
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, F.substring(c, 2, F.length(c) - 2)).otherwise(c)


def parse_number(raw: Column) -> Column:
    """A finite double from one raw field, else null."""
    text = _unquote(_trim(raw))
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_xy(line: Column) -> tuple[Column, Column]:
    """x and y of one raw line."""
    body = without_cr(line)
    return parse_number(field(body, 1)), parse_number(field(body, 2))


def is_header(line: Column, x_name: Column, y_name: Column) -> Column:
    """True when the line names the two columns (BOM and case ignored)."""
    body = F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")
    first = _trim(field(body, 1))
    second = _trim(field(body, 2))
    return F.coalesce((F.lower(first) == F.lower(x_name)) & (F.lower(second) == F.lower(y_name)), F.lit(False))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parsed ``x`` and ``y`` (null where a field does not parse)."""
    x, y = parse_xy(F.col("line"))
    return lines.withColumns({"x": x, "y": y})


POSITIONAL_SCHEMA = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


def read_csv_positional(spark: SparkSession, paths: str | list[str], schema: T.StructType = POSITIONAL_SCHEMA) -> DataFrame:
    """Headerless CSV files with an explicit schema: the first column is x and
    the second y by position; unparsable fields become null."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(paths)
    )


def read_csv_header(spark: SparkSession, paths: str | list[str], schema: T.StructType = POSITIONAL_SCHEMA) -> DataFrame:
    """CSV files whose first line is a header, read with an explicit schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(paths)
    )
