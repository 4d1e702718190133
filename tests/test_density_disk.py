"""What density queries write, on dense clouds made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pointsieve.operators import density
from pointsieve.operators.components import density_labels
from pointsieve.operators.neighbourhood import rank_distances
from pointsieve.plans.common import scaled_point_table
from pointsieve.session import checkpoint_root

POINTS = 30_000


@pytest.fixture(scope="module")
def cloud(spark):
    xy = np.clip(np.random.default_rng(5).normal(0.5, 0.1, (POINTS, 2)), 0, 1)
    rows = pd.DataFrame({"id": range(POINTS), "g": 1, "x": xy[:, 0], "y": xy[:, 1], "eps": 0.035, "min_samples": 57})
    return spark.createDataFrame(rows)


def written_bytes(spark) -> int:
    root = checkpoint_root(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)


@pytest.mark.parametrize(
    "query",
    [
        lambda points: density.radius_counts(points, ["g"], "x", "y"),
        lambda points: density.density_roles(points, ["g"], "x", "y"),
        lambda points: rank_distances(points.withColumn("w", F.lit(1)), ["g"], "min_samples"),
        lambda points: density_labels(points, ["g"], "x", "y", "id"),
    ],
    ids=["radius counts", "roles", "core distances", "labels"],
)
def test_disk_stays_near_the_size_of_the_points(spark, cloud, query):
    before = written_bytes(spark)
    assert query(cloud).agg(F.count("*")).first()[0] == POINTS
    assert written_bytes(spark) - before < POINTS * 400


def test_only_points_of_sparse_cells_look_for_their_role(spark, cloud):
    placed = density.with_cells(cloud, "x", "y")
    sparse = density.sparse_positions(placed, ["g"], "x", "y")
    searched, dense = density.split_by_sparseness(placed, sparse, ["g"])
    assert searched.count() == sparse.count() < POINTS / 4
    assert dense.count() == POINTS - sparse.count()
    assert dense.groupBy("cx", "cy").count().where("count < 57").isEmpty()


def test_copies_are_sought_once(spark, tmp_path):
    rows = [(i % 50, 1, float(i % 50), 2.0) for i in range(80)]
    spark.createDataFrame(rows, "point_id long, dataset_id long, x double, y double").write.parquet(f"{tmp_path}/points.parquet")
    scaled = scaled_point_table(spark, str(tmp_path))
    assert scaled.count() == 50
    assert "hashpartitioning(point_id" not in scaled._jdf.queryExecution().toString()
