"""Initial centres of k-means: scalable k-means++ against other starts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointsieve.operators import kmeans
from pointsieve.plans import cluster_views

SCHEMA = "g long, id long, features array<double>"


def costs(points: np.ndarray, centres: list) -> float:
    return ((points[:, None] - np.array(centres)[None]) ** 2).sum(2).min(1).sum()


def scattered(seed: int) -> dict[int, np.ndarray]:
    """Groups made up for the test: small far clusters beside one large one, few
    positions repeated often, a single position."""
    chance = np.random.default_rng(seed)
    blobs = [chance.normal((i % 5, i // 5), 0.01, (15, 2)) for i in range(24)]
    return {
        1: np.concatenate([chance.normal(9, 0.05, (2000, 2)), *blobs]),
        2: np.repeat(chance.random((7, 2)), 30, 0),
        3: np.ones((4, 2)),
    }


@pytest.mark.parametrize("limit", [200_000, 10], ids=["small table of centres", "large one"])
def test_spread_centres(spark, monkeypatch, limit):
    monkeypatch.setattr(kmeans, "MAX_BROADCAST_ROWS", limit)
    groups = scattered(1)
    rows = [(g, i, p.tolist()) for g, points in groups.items() for i, p in enumerate(points)]
    points = spark.createDataFrame(rows, SCHEMA)
    k = 25
    found = [kmeans.initial_centers(points.repartition(n), "g", "id", k, "parallel") for n in (3, 5)]
    first, again = ({(r["g"], r["center_index"]): tuple(r["center"]) for r in f.collect()} for f in found)
    assert first == again
    for g, own in groups.items():
        centres = [c for (group, _), c in sorted(first.items()) if group == g]
        positions = {tuple(p) for p in own.tolist()}
        assert len(centres) == len(set(centres)) == min(k, len(positions)) and set(centres) <= positions
    # Every small cluster gets a centre, which random positions miss.
    other = kmeans.initial_centers(points, "g", "id", k, "random").where("g = 1").select("center").collect()
    assert 20 * costs(groups[1], [c for (g, _), c in first.items() if g == 1]) < costs(groups[1], [r[0] for r in other])


def test_spread_centres_with_a_number_for_each_group(spark):
    points = spark.range(60).select((F.col("id") % 2).alias("g"), "id", F.array(F.col("id").cast("double")).alias("features"))
    wanted = points.withColumn("k", F.when(F.col("g") == 0, 3).otherwise(40))
    found = kmeans.initial_centers(wanted, "g", "id", "k", "parallel").groupBy("g").count().collect()
    assert {r["g"]: r["count"] for r in found} == {0: 3, 1: 30}
    assert kmeans.initial_centers(points.where("false"), "g", "id", 5, "parallel").count() == 0


def test_comparison_of_starts(spark, data_root):
    base = f"{data_root}/sf0.01"
    points = cluster_views.feature_points(spark, base).toPandas()
    own = {d: np.stack(p["features"]) for d, p in points.groupby("dataset_id")}
    rows = cluster_views.kmeans_parallel_init(spark, base).collect()
    assert {(r["dataset_id"], r["start"]) for r in rows} == {(d, s) for d in own for s in ("parallel", "random", "first_k")}
    good = []
    for r in rows:
        positions = np.unique(own[r["dataset_id"]], axis=0)
        assert r["k"] == min(150, len(positions)) == len({*map(tuple, r["start_centres"])}) == len(r["centres"])
        for name, centres in (("start_cost", "start_centres"), ("cost", "centres")):
            assert r[name] == pytest.approx(costs(own[r["dataset_id"]], r[centres]), rel=1e-9, abs=1e-12)
        assert r["cost"] <= r["start_cost"] * (1 + 1e-9) + 1e-12
        if r["start"] == "parallel" and len(positions) > 300:
            good.append(r["start_cost"] <= 3 * min(o["cost"] for o in rows if o["dataset_id"] == r["dataset_id"]))
    assert good and np.mean(good) >= 0.9


def test_seeded_fit_uses_the_settings_and_takes_empty_tables(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    fitted = cluster_views.kmeans_fit_seeded(spark, base).toPandas()
    points = cluster_views.feature_points(spark, base).toPandas()
    assert fitted.groupby("dataset_id")["n"].sum().to_dict() == points.groupby("dataset_id").size().to_dict()
    for name in ("points", "detector_params"):
        rows = spark.read.parquet(f"{base}/{name}.parquet")
        (rows.where("false") if name == "points" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert cluster_views.kmeans_fit_seeded(spark, str(tmp_path)).count() == 0


def test_many_small_groups_need_no_common_table_of_centres(spark, monkeypatch):
    rows = [(g, i, p.tolist()) for g, points in scattered(2).items() for i, p in enumerate(points)]
    points = spark.createDataFrame(rows, SCHEMA)

    def fitted() -> tuple[dict, dict]:
        centres, assigned = kmeans.lloyd(points, "g", "id", 20, init="parallel")
        model = {(r["g"], r["center_index"]): (*r["center"], r["n"]) for r in centres.collect()}
        return model, {(r["g"], r["id"]): (r["center_index"], r["sq_distance"]) for r in assigned.collect()}

    with monkeypatch.context() as large:
        large.setattr(kmeans, "GATHERED", 1)
        model, labels = fitted()
    monkeypatch.setattr(kmeans, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(kmeans, "_assign_by_join", None)
    again, relabelled = fitted()
    assert len(relabelled) == len(rows)
    for one, other in ((model, again), (labels, relabelled)):
        assert one.keys() == other.keys()
        assert np.allclose([one[key] for key in one], [other[key] for key in one], rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("dims", [1, 2, 5])
def test_nearest_centres_of_neighbouring_points(dims):
    chance = np.random.default_rng(dims)
    # Coarse positions make many ties, which go to the first centre.
    points = np.round(chance.normal(0.5, 0.2, (9000, dims)), 2)
    centres = points[chance.choice(len(points), 60)]
    points = points[kmeans._leaf_order(points)]
    squares = sum((points[:, j : j + 1] - centres[:, j]) ** 2 for j in range(dims))
    place, distance = kmeans._nearest(points, centres)
    assert (place == squares.argmin(1)).all() and (distance == squares.min(1)).all()
