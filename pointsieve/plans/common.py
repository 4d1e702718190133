"""Building blocks shared by the point queries: the scaled point table and
the coarse stand-in groupings (quadrants and 10 x 10 cells)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.scaling import column_ranges, minmax_scale
from pointsieve.session import stored
from pointsieve.sources.points import complete_points, read_points

# DuckDB prelude shared by the SQL statements of the point queries: complete
# points one row per point_id, their per-dataset extremes and scaled values.
SCALED_POINTS_CTE = """
complete AS (
    SELECT DISTINCT point_id, dataset_id, x, y
    FROM points
    WHERE isfinite(x) AND isfinite(y)
),
ranges AS (
    SELECT dataset_id, count(*) AS n, min(x) AS x_min, max(x) AS x_max,
           min(y) AS y_min, max(y) AS y_max
    FROM complete GROUP BY dataset_id
),
scaled AS (
    SELECT c.point_id, c.dataset_id, c.x, c.y,
           CASE WHEN r.x_max > r.x_min THEN (c.x - r.x_min) / (r.x_max - r.x_min) ELSE 0.0 END AS x_scaled,
           CASE WHEN r.y_max > r.y_min THEN (c.y - r.y_min) / (r.y_max - r.y_min) ELSE 0.0 END AS y_scaled
    FROM complete c JOIN ranges r USING (dataset_id)
),
quadrants AS (
    SELECT *, CAST(2 * (CASE WHEN x_scaled >= 0.5 THEN 1 ELSE 0 END)
                   + (CASE WHEN y_scaled >= 0.5 THEN 1 ELSE 0 END) AS INTEGER) AS quadrant
    FROM scaled
),
cells AS (
    SELECT *, CAST(10 * least(floor(10 * x_scaled), 9) + least(floor(10 * y_scaled), 9) AS INTEGER) AS cell
    FROM scaled
)
"""


def complete_point_table(spark: SparkSession, base: str) -> DataFrame:
    """Complete points, one row per point_id: point_id, dataset_id, x, y.

    They are written once: ranges, scaling and all that follows read them again, and
    each would shuffle all points anew to find the copies."""
    return stored(complete_points(read_points(spark, base).select("point_id", "dataset_id", "x", "y")), "points")


def dataset_ranges(points: DataFrame) -> DataFrame:
    """Per dataset: n and the extremes of x and y."""
    return column_ranges(points, ["dataset_id"], ["x", "y"])


def scale_points(points: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Adds x_scaled and y_scaled, the unit-range coordinates within each dataset."""
    return minmax_scale(points, ["dataset_id"], ["x", "y"], ranges=ranges)


def scaled_point_table(spark: SparkSession, base: str) -> DataFrame:
    """point_id, dataset_id, x, y, x_scaled, y_scaled for every complete point."""
    return scale_points(complete_point_table(spark, base))


def quadrant_of(xs: str = "x_scaled", ys: str = "y_scaled") -> Column:
    """Quadrant of the unit square: 2 * (x >= 0.5) + (y >= 0.5), from 0 to 3."""
    return (F.when(F.col(xs) >= 0.5, 2).otherwise(0) + F.when(F.col(ys) >= 0.5, 1).otherwise(0)).cast("int")


def cell_of(xs: str = "x_scaled", ys: str = "y_scaled") -> Column:
    """Stand-in micro-cluster: the 10 x 10 grid cell, 10 * col + row, 0 to 99."""
    col = F.least(F.floor(F.col(xs) * 10), F.lit(9))
    row = F.least(F.floor(F.col(ys) * 10), F.lit(9))
    return (col * 10 + row).cast("int")


def with_quadrants(scaled: DataFrame) -> DataFrame:
    return scaled.withColumn("quadrant", quadrant_of())


def with_cells(scaled: DataFrame) -> DataFrame:
    return scaled.withColumn("cell", cell_of())
