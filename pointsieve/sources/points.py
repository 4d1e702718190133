"""Cleaning of delivered point readings.

A point may be delivered more than once; its copies are identical rows.  The
point table is therefore one row per ``point_id``.  A point can be scored only
when both coordinates are finite; the rest are kept aside in a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.numeric import is_finite, value_state
from pointsieve.sources.tables import read_table

POINT_COLUMNS = ["point_id", "dataset_id", "x", "y", "recorded_at", "ingested_at", "source"]


def read_points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "points")


def distinct_points(points: DataFrame) -> DataFrame:
    """One row per point_id, all columns as delivered.

    Copies of a point are identical, so any row may stand for it; the
    shuffle is on point_id, which is close to unique and never skewed.
    """
    return points.dropDuplicates(["point_id"])


def complete_points(points: DataFrame, cols: tuple[str, str] = ("x", "y")) -> DataFrame:
    """One row per point_id whose coordinates are all finite.

    The finiteness filter runs before the de-duplication shuffle, so bad rows
    are never shipped.
    """
    keep = is_finite(cols[0])
    for c in cols[1:]:
        keep = keep & is_finite(c)
    return distinct_points(points.where(keep))


def quarantined_points(points: DataFrame) -> DataFrame:
    """One row per point_id that cannot be scored, with each coordinate's state."""
    bad = ~(is_finite("x") & is_finite("y"))
    return (
        distinct_points(points.where(bad).select("point_id", "dataset_id", "x", "y"))
        .select(
            "point_id",
            "dataset_id",
            value_state("x").alias("x_state"),
            value_state("y").alias("y_state"),
        )
    )


def drop_incomplete(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drops rows where any of ``subset`` is null or NaN (infinities kept)."""
    keep = F.lit(True)
    for c in subset:
        keep = keep & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(keep)
