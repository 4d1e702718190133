"""Applying point corrections (upserts and deletes) to a point table.

Per point only the latest correction counts, ordered by ``corrected_at`` and
then ``correction_id``.  The stored table keeps, per point, the key of the
correction that produced its row, and keeps deleted points as tombstones, so
that:

* applying the same corrections again changes nothing;
* a correction older than the one already applied (a late arrival) never
  overwrites it, whatever the batch it arrives in.

The latest correction per point is a ``max`` over a struct that leads with
the ordering key: a partial aggregate, no window, no sort of the whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORED_COLUMNS = ["point_id", "dataset_id", "x", "y", "last_corrected_at", "last_correction_id", "deleted"]


def stored_points(points: DataFrame) -> DataFrame:
    """The initial stored table: one row per point, no correction applied."""
    return points.select(
        "point_id",
        "dataset_id",
        "x",
        "y",
        F.lit(None).cast("timestamp").alias("last_corrected_at"),
        F.lit(None).cast("long").alias("last_correction_id"),
        F.lit(False).alias("deleted"),
    )


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """One row per point_id: its latest correction, op normalised."""
    c = corrections.withColumn("op", F.lower(F.regexp_replace("op", r"^\s+|\s+$", "")))
    best = c.groupBy("point_id").agg(
        F.max(F.struct("corrected_at", "correction_id", "op", "dataset_id", "x", "y")).alias("c")
    )
    return best.select(
        "point_id",
        F.col("c.corrected_at").alias("c_at"),
        F.col("c.correction_id").alias("c_id"),
        F.col("c.op").alias("c_op"),
        F.col("c.dataset_id").alias("c_dataset_id"),
        F.col("c.x").alias("c_x"),
        F.col("c.y").alias("c_y"),
    )


def merge_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """The stored table after applying a batch of corrections."""
    latest = latest_corrections(corrections)
    joined = stored.join(latest, "point_id", "full_outer")
    newer = F.col("c_id").isNotNull() & (
        F.col("last_correction_id").isNull()
        | (F.struct(F.col("c_at"), F.col("c_id")) > F.struct(F.col("last_corrected_at"), F.col("last_correction_id")))
    )
    upsert = F.col("c_op") == "upsert"
    return joined.select(
        "point_id",
        F.when(newer & upsert, F.col("c_dataset_id")).otherwise(F.col("dataset_id")).alias("dataset_id"),
        F.when(newer & upsert, F.col("c_x")).when(newer, F.col("x")).otherwise(F.col("x")).alias("x"),
        F.when(newer & upsert, F.col("c_y")).when(newer, F.col("y")).otherwise(F.col("y")).alias("y"),
        F.when(newer, F.col("c_at")).otherwise(F.col("last_corrected_at")).alias("last_corrected_at"),
        F.when(newer, F.col("c_id")).otherwise(F.col("last_correction_id")).alias("last_correction_id"),
        F.when(newer, F.col("c_op").eqNullSafe("delete")).otherwise(F.coalesce(F.col("deleted"), F.lit(False))).alias("deleted"),
    )


def current_points(stored: DataFrame) -> DataFrame:
    """The live points of a stored table (tombstones left out)."""
    return stored.where(~F.col("deleted")).select("point_id", "dataset_id", "x", "y", "last_correction_id")
