"""Distances to the k-th nearest other point against all distances."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pointsieve.operators import disks
from pointsieve.operators.neighbourhood import rank_distances
from pointsieve.plans import density_views, point_views


def all_distances(xy: np.ndarray) -> np.ndarray:
    """Sorted distances of each point to all points, itself first."""
    apart = xy[:, None, :] - xy[None, :, :]
    return np.sort(np.sqrt(apart[..., 0] * apart[..., 0] + apart[..., 1] * apart[..., 1]), axis=1)


@pytest.mark.parametrize("rank", [1, 2, 57])
def test_ranks_equal_brute_force(spark, rank):
    chance = np.random.default_rng(rank)
    # Made up for the test: a dense blob with far points, repeated whole-number positions, a small group.
    groups = {
        1: np.concatenate([chance.normal(0.4, 0.004, (500, 2)), chance.random((60, 2)), [[0, 0], [1, 1]]]),
        2: chance.integers(0, 5, (300, 2)) / 4,
        3: chance.random((57, 2)),
        4: np.full((90, 2), 0.5),
    }
    table = pd.concat([pd.DataFrame({"g": g, "x": xy[:, 0], "y": xy[:, 1]}) for g, xy in groups.items()])
    weighted = table.groupby(["g", "x", "y"]).size().reset_index(name="w").assign(wanted=rank + 1)
    found = {(r["g"], r["x"], r["y"]): r["distance"] for r in rank_distances(spark.createDataFrame(weighted), ["g"], "wanted").collect()}
    expected = {}
    for g, xy in groups.items():
        if len(xy) > rank:
            expected |= {(g, *p): d for p, d in zip(xy.tolist(), all_distances(xy)[:, rank].tolist())}
    assert found == pytest.approx(expected, rel=1e-12)


def test_core_distance_curve(spark, data_root):
    base = f"{data_root}/sf0.001"
    curve = density_views.core_distance_curve(spark, base).toPandas()
    points = point_views.minmax_scale_points(spark, base).toPandas()
    seen = 0
    for dataset, own in points.groupby("dataset_id"):
        rows = curve[curve.dataset_id == dataset].sort_values("position")
        if rows.empty:
            continue
        wanted = rows.min_samples.iloc[0]
        assert rows.position.tolist() == list(range(1, len(own) + 1))
        distances = np.sort(all_distances(own[["x_scaled", "y_scaled"]].to_numpy())[:, wanted - 1])
        assert np.allclose(rows.distance.to_numpy(), distances, rtol=1e-12, atol=0)
        seen += 1
    assert seen


def test_dense_clouds_measure_few_distances(monkeypatch):
    """Clouds made up for the test: tight clusters far apart hold nearly all points, so
    no one radius suits both them and the points between."""
    chance = np.random.default_rng(3)
    xy = np.concatenate([chance.normal(c, 1e-5, (4000, 2)) for c in (0.1, 0.5, 0.9)] + [chance.random((300, 2))])
    measured = []
    reach = disks._reach
    monkeypatch.setattr(disks, "_reach", lambda qx, qy, x, *rest: measured.append(len(qx) * len(x)) or reach(qx, qy, x, *rest))
    found = disks.ranked_distances(*xy.T, *xy.T, np.ones(len(xy), np.int64), 57, np.inf)
    assert sum(measured) < len(xy) * 57 * 40
    some = chance.choice(len(xy), 500)
    apart = xy[some, None] - xy
    assert (found[some] == np.sort(np.sqrt(apart[..., 0] * apart[..., 0] + apart[..., 1] * apart[..., 1]), 1)[:, 56]).all()


def test_large_groups_are_searched_in_tiles(spark):
    chance = np.random.default_rng(4)
    xy = np.concatenate([chance.normal(0.4, 0.01, (900, 2)), chance.random((100, 2))])
    rows = pd.DataFrame({"g": 1, "x": xy[:, 0], "y": xy[:, 1], "w": 1, "wanted": 9})
    found = rank_distances(spark.createDataFrame(rows), ["g"], "wanted", leaf_rows=100).toPandas()
    expected = dict(zip(map(tuple, xy.tolist()), all_distances(xy)[:, 8]))
    assert {(r.x, r.y): r.distance for r in found.itertuples()} == pytest.approx(expected, rel=1e-12)
