"""Corrections with odd operations, on rows made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from pointsieve.operators.corrections import current_points, merge_corrections, stored_points


def test_only_a_delete_removes_a_point(spark):
    points = spark.createDataFrame([(i, 1, 0.5, 0.5) for i in range(4)], "point_id long, dataset_id long, x double, y double")
    operations = [(0, None), (1, " Delete "), (2, "unknown"), (3, "upsert")]
    corrections = spark.createDataFrame([(10 + i, i, op, 2, 0.1, 0.2) for i, op in operations],
        "correction_id long, point_id long, op string, dataset_id long, x double, y double",
    ).withColumn("corrected_at", F.lit("2024-01-01").cast("timestamp"))
    live = current_points(merge_corrections(stored_points(points), corrections)).collect()
    assert {r["point_id"]: (r["dataset_id"], r["x"]) for r in live} == {0: (1, 0.5), 2: (1, 0.5), 3: (2, 0.1)}
