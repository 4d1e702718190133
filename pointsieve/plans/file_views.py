"""Queries over raw point files (``point_lines``): header and headerless
reads, ingest with a quarantine of bad lines, and a per-file header audit."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.session import bounded_broadcast, output_root
from pointsieve.sources.lines import is_header, parsed_lines
from pointsieve.sources.store import publish
from pointsieve.sources.tables import read_table

LINE_COLUMNS = ["line_id", "file_id", "line_no", "x", "y"]


def positional_csv_points(spark: SparkSession, base: str) -> DataFrame:
    """Every non-empty line as data, x and y by position."""
    lines = read_table(spark, base, "point_lines").where(F.col("line") != "")
    return parsed_lines(lines).select(*LINE_COLUMNS)


# DuckDB statement of the field rules, shared by the SQL statements below.
PARSED_LINES_CTE = r"""
pl AS (
    SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM point_lines
),
pf AS (
    SELECT *,
        regexp_replace(regexp_replace(coalesce(f[1], ''), '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1', 's') AS f1,
        regexp_replace(regexp_replace(coalesce(f[2], ''), '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1', 's') AS f2
    FROM pl
),
parsed AS (
    SELECT *,
        CASE WHEN len(f) >= 1 AND regexp_matches(f1, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             AND isfinite(TRY_CAST(f1 AS DOUBLE)) THEN CAST(f1 AS DOUBLE) END AS x,
        CASE WHEN len(f) >= 2 AND regexp_matches(f2, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             AND isfinite(TRY_CAST(f2 AS DOUBLE)) THEN CAST(f2 AS DOUBLE) END AS y
    FROM pf
)
"""

POSITIONAL_CSV_POINTS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, file_id, line_no, x, y FROM parsed WHERE line <> ''
"""


def header_csv_points(spark: SparkSession, base: str) -> DataFrame:
    """Every line after the first of each file as data; the first is skipped
    as a header whatever it holds."""
    lines = read_table(spark, base, "point_lines").where((F.col("line_no") > 1) & (F.col("line") != ""))
    return parsed_lines(lines).select(*LINE_COLUMNS)


HEADER_CSV_POINTS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, file_id, line_no, x, y FROM parsed WHERE line <> '' AND line_no > 1
"""


def classified_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line with ``header`` (line 1 naming the dataset's columns), parsed
    x and y, and ``valid`` (a non-header line with both numbers)."""
    lines = read_table(spark, base, "point_lines")
    names = bounded_broadcast(read_table(spark, base, "datasets").select("dataset_id", "x_name", "y_name", "has_header"))
    joined = lines.join(names, "dataset_id", "left")
    header = (F.col("line_no") == 1) & is_header(F.col("line"), F.col("x_name"), F.col("y_name"))
    parsed = parsed_lines(joined.withColumn("header", header))
    return parsed.withColumn("valid", ~F.col("header") & F.col("x").isNotNull() & F.col("y").isNotNull())


def point_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Raw point files parsed into typed points: valid lines are written as a
    point table, bad lines with their text to a quarantine table, and per-file
    counts of valid, header and quarantined lines to a report."""
    # Parsed once, written three ways.
    lines = classified_lines(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    root = output_root(spark)
    body = lines.where(~F.col("header"))
    good = publish(spark, f"{root}/file_points", body.where("valid").select("line_id", "file_id", "dataset_id", "line_no", "x", "y"))
    bad = publish(spark, f"{root}/quarantined_lines", body.where(~F.col("valid")).select("line_id", "file_id", "dataset_id", "line_no", "line"))
    publish(
        spark,
        f"{root}/file_line_counts",
        lines.groupBy("file_id", "dataset_id").agg(
            F.sum(F.col("valid").cast("long")).alias("valid"),
            F.sum(F.col("header").cast("long")).alias("header"),
            F.sum((~F.col("valid") & ~F.col("header")).cast("long")).alias("quarantined"),
        ),
    )
    lines.unpersist()
    good = good.withColumn("valid", F.lit(True))
    bad = bad.select(
        "line_id",
        "file_id",
        "dataset_id",
        "line_no",
        F.lit(None).cast("double").alias("x"),
        F.lit(None).cast("double").alias("y"),
        F.lit(False).alias("valid"),
    )
    return good.unionByName(bad)


POINT_FILE_INGEST_SQL = f"""
WITH {PARSED_LINES_CTE},
hd AS (
    SELECT p.*, p.line_no = 1 AND coalesce(
        lower(trim(string_split(regexp_replace(p.line, '^﻿', ''), ',')[1])) = lower(d.x_name)
        AND lower(trim(string_split(regexp_replace(p.line, '^﻿', ''), ',')[2])) = lower(d.y_name), false) AS header
    FROM parsed p LEFT JOIN datasets d USING (dataset_id)
)
SELECT line_id, file_id, dataset_id, line_no,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x END AS x,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y END AS y,
       x IS NOT NULL AND y IS NOT NULL AS valid
FROM hd WHERE NOT header
"""


def file_header_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per raw file: whether it starts with a header, what its dataset usually
    does, and how many lines parse."""
    lines = classified_lines(spark, base)
    per_file = lines.groupBy("file_id", "dataset_id").agg(
        F.max(F.col("header")).alias("has_header"),
        F.max("has_header").alias("expected"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("valid").cast("long")).alias("valid"),
        F.sum((~F.col("valid") & ~F.col("header")).cast("long")).alias("invalid"),
    )
    return per_file.select(
        "file_id",
        "dataset_id",
        "has_header",
        "expected",
        (F.col("has_header") != F.col("expected")).alias("mismatch"),
        "lines",
        "valid",
        "invalid",
    )
