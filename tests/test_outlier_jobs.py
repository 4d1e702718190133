"""The end-to-end jobs: merging and outlier marks recomputed in NumPy from the
micro-clusters that each job returns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pointsieve.plans import job_views


def merged(own: pd.DataFrame, target: int = 5) -> dict[int, int]:
    """Final cluster of each micro-cluster by joining the closest two until
    ``target`` are left."""
    members = {m: part[["x_scaled", "y_scaled"]].to_numpy() for m, part in own.groupby("micro_cluster")}
    model = own.groupby("micro_cluster")[["micro_cx", "micro_cy"]].first()
    final = {m: m for m in members}
    apart = {(a, b): np.hypot(*(model.loc[a] - model.loc[b])) for a in members for b in members if a < b}
    while len(members) > target:
        a, b = min(apart, key=lambda pair: (apart[pair], pair))
        members[a] = np.concatenate([members[a], members.pop(b)])
        final = {m: a if label == b else label for m, label in final.items()}
        apart = {pair: d for pair, d in apart.items() if b not in pair}
        for other in members.keys() - {a}:
            apart[min(a, other), max(a, other)] = np.hypot(*(members[a].mean(0) - members[other].mean(0)))
    return final


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def check_merging(points: pd.DataFrame) -> None:
    for _, own in points.groupby("dataset_id"):
        assert own.cluster.tolist() == own.micro_cluster.map(merged(own)).tolist()


def test_zscore_job(spark, base):
    points = job_views.zscore_outlier_job(spark, base).toPandas()
    check_merging(points)
    for _, own in points.groupby(["dataset_id", "cluster"]):
        xy = own[["x_scaled", "y_scaled"]]
        wide = np.ptp(xy.to_numpy(), axis=0)
        limit = 3.0 if wide[1] > 0 and wide[0] / wide[1] > 1.7 else 2.28
        spread = xy.std(ddof=1).where(wide > 0)
        z = ((xy - xy.mean()) / spread).abs()
        assert (own.threshold == limit).all()
        assert np.allclose(own[["abs_z_x", "abs_z_y"]].astype(float), z, rtol=1e-6, atol=1e-9, equal_nan=True)
        assert own.is_outlier.tolist() == (z > limit).any(axis=1).tolist()


def test_density_job(spark, base):
    scaled = job_views.clustered_points(spark, base, 1)[2].select("point_id", "x_scaled", "y_scaled").toPandas()
    points = job_views.dbscan_outlier_job(spark, base).toPandas().merge(scaled, on="point_id")
    check_merging(points)
    for _, own in points.groupby(["dataset_id", "cluster"]):
        xy = own[["x_scaled", "y_scaled"]].to_numpy()
        near = np.sqrt(((xy[:, None] - xy[None]) ** 2).sum(2)) <= 0.035
        core = near.sum(1) >= 57
        assert own.is_outlier.tolist() == (~core & ~(near & core).any(1)).tolist()
