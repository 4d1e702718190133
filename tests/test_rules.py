"""Hand-sized inputs for the exact rules: merging, thresholds, density,
percentiles, radius queries, corrections and k-means."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pointsieve.functions import quantiles
from pointsieve.functions.quantiles import group_quantile
from pointsieve.operators.components import density_labels
from pointsieve.operators.corrections import current_points, merge_corrections, stored_points
from pointsieve.operators.density import density_roles, radius_counts
from pointsieve.operators.kmeans import lloyd
from pointsieve.operators.merging import agglomerate
from pointsieve.operators.neighbourhood import nearest_other, neighbour_weights
from pointsieve.operators.reconstruction import flag_above_quantile, score_reconstruction
from pointsieve.operators.zscore import score_max_zscore, score_zscores


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------------ merging


def test_merge_uses_size_weighted_centres():
    ids = np.array([0, 1, 2, 3, 4])
    n = np.array([3, 1, 1, 1, 1])
    sums = np.array([[0.0, 0.0], [1.0, 0.0], [4.0, 0.0], [7.625, 0.0], [20.0, 0.0]])
    mapping, steps = agglomerate(ids, n, sums, target=2)
    assert [(a, b) for _, a, b, _, _ in steps] == [(0, 1), (2, 3), (0, 2)]
    assert [d for _, _, _, d, _ in steps] == pytest.approx([1.0, 3.625, 5.5625])
    assert sorted(set(mapping.values())) == [0, 4]


def test_merge_tie_goes_to_smallest_pair():
    mapping, steps = agglomerate(np.array([0, 1, 2]), np.ones(3), np.array([[0.0, 0], [1, 0], [2, 0]]), 2)
    assert (steps[0][1], steps[0][2]) == (0, 1)


def test_merge_distances_need_not_grow():
    _, steps = agglomerate(np.array([0, 1, 2]), np.ones(3), np.array([[0.0, 0], [2, 0], [1, 1.8]]), 1)
    assert [d for _, _, _, d, _ in steps] == pytest.approx([2.0, 1.8])


def test_merge_with_target_above_count_is_identity():
    mapping, steps = agglomerate(np.array([5, 9]), np.ones(2), np.array([[0.0, 0], [1, 1]]), 5)
    assert mapping == {5: 5, 9: 9} and steps == []


# ------------------------------------------------------------------ z-scores


def spike(n, y_high=1.0, last_x=1.0):
    # Made-up points: x is 0 except a final spike; y alternates.
    return [(i, 0, last_x if i == n - 1 else 0.0, y_high if i % 2 else 0.0) for i in range(n)]


@pytest.mark.parametrize(
    "n,y_high,flagged,z",
    [(7, 1.0, False, 2.267787), (8, 1.0, True, 2.474874), (10, 0.5, False, 2.846050), (11, 0.5, True, 3.015113)],
)
def test_shape_aware_threshold(spark, n, y_high, flagged, z):
    df = frame(spark, spike(n, y_high), "id long, g int, x double, y double")
    scored = score_zscores(df, ["g"], "x", "y").where(F.col("id") == n - 1).collect()[0]
    assert scored.abs_z_x == pytest.approx(z, abs=1e-6)
    assert scored.is_outlier is flagged
    assert scored.threshold == (3.0 if y_high == 0.5 else 2.28)


def test_ratio_exactly_at_cutoff_uses_default(spark):
    df = frame(spark, spike(8, 1.0, last_x=1.7), "id long, g int, x double, y double")
    assert {r.threshold for r in score_zscores(df, ["g"], "x", "y").collect()} == {2.28}


def test_population_rule_flags_seven_point_spike(spark):
    df = frame(spark, spike(7), "id long, g int, x double, y double")
    row = score_max_zscore(df, ["g"], "x", "y").where(F.col("id") == 6).collect()[0]
    assert row.score == pytest.approx(2.449490, abs=1e-6) and row.is_outlier


def test_degenerate_groups_give_null_scores(spark):
    rows = [(0, 0, 1.0, 1.0), (1, 1, 2.0, 2.0), (2, 1, 2.0, 2.0)]
    scored = score_zscores(frame(spark, rows, "id long, g int, x double, y double"), ["g"], "x", "y").collect()
    assert all(r.abs_z_x is None and r.abs_z_y is None and not r.is_outlier for r in scored)
    assert all(r.aspect is None for r in scored)


# ------------------------------------------------------------------ density

LINE = [0, 1, 2, 3, 4, 6, 10]


def line_points(spark, group_of=lambda x: 0):
    rows = [(i, group_of(x), float(x), 0.0, 1.0, 3) for i, x in enumerate(LINE)]
    return frame(spark, rows, "id long, g int, x double, y double, eps double, min_samples int")


def test_radius_counts_on_a_line(spark):
    got = {r.id: r.neighbours for r in radius_counts(line_points(spark), ["g"], "x", "y").collect()}
    assert [got[i] for i in range(7)] == [2, 3, 3, 3, 2, 1, 1]


def test_density_roles_on_a_line(spark):
    roles = {r.id: (r.is_core, r.is_noise) for r in density_roles(line_points(spark), ["g"], "x", "y").collect()}
    assert [roles[i][0] for i in range(7)] == [False, True, True, True, False, False, False]
    assert [roles[i][1] for i in range(7)] == [False, False, False, False, False, True, True]


def test_neighbours_in_other_groups_do_not_count(spark):
    split = line_points(spark, group_of=lambda x: 1 if x == 2 else 0)
    assert all(r.is_noise for r in density_roles(split, ["g"], "x", "y").collect())


def test_labels_on_a_line(spark):
    got = {r.id: (r.role, r.component) for r in density_labels(line_points(spark), ["g"], "x", "y", "id").collect()}
    assert got[1] == ("core", 1) and got[3] == ("core", 1)
    assert got[0] == ("border", 1) and got[4] == ("border", 1)
    assert got[5] == ("noise", -1)


def _random_cloud(seed, n=400):
    rng = np.random.default_rng(seed)
    blob = rng.normal(0.5, 0.05, (n, 2))
    spread = rng.uniform(0, 1, (n // 4, 2))
    dup = np.repeat(blob[:5], 20, axis=0)
    pts = np.clip(np.vstack([blob, spread, dup]), 0, 1)
    groups = rng.integers(0, 3, len(pts))
    return pd.DataFrame({"g": groups, "x": pts[:, 0], "y": pts[:, 1]})


@pytest.mark.parametrize("eps,leaf", [(0.05, 64), (0.02, 4), (0.1, 8)])
def test_neighbour_weights_match_brute_force(spark, eps, leaf):
    cloud = _random_cloud(7)
    pos = cloud.groupby(["g", "x", "y"]).size().reset_index(name="w")
    pos["eps"] = eps
    sdf = spark.createDataFrame(pos)
    q = sdf.select("g", F.col("x").alias("qx"), F.col("y").alias("qy"), "eps")
    got = neighbour_weights(q, sdf, ["g"], leaf_rows=leaf).toPandas()
    got = {(r.g, r.qx, r.qy): r.weight for r in got.itertuples()}
    for g, part in pos.groupby("g"):
        xy = part[["x", "y"]].to_numpy()
        d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2))
        want = (d <= eps) @ part["w"].to_numpy()
        for (x, y), w in zip(xy, want):
            assert got[(g, x, y)] == w


def test_slack_counts_lie_between_the_two_radii(spark):
    cloud = _random_cloud(3)
    pos = cloud.groupby(["g", "x", "y"]).size().reset_index(name="w")
    pos["eps"] = 0.05
    sdf = spark.createDataFrame(pos)
    q = sdf.select("g", F.col("x").alias("qx"), F.col("y").alias("qy"), "eps")
    got = {(r.g, r.qx, r.qy): r.weight for r in neighbour_weights(q, sdf, ["g"], slack=0.2, leaf_rows=4).collect()}
    for g, part in pos.groupby("g"):
        xy = part[["x", "y"]].to_numpy()
        d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2))
        lo = (d <= 0.05) @ part["w"].to_numpy()
        hi = (d <= 0.06) @ part["w"].to_numpy()
        for (x, y), a, b in zip(xy, lo, hi):
            assert a <= got[(g, x, y)] <= b


def test_nearest_other_matches_brute_force(spark):
    cloud = _random_cloud(11, n=300).drop_duplicates(["g", "x", "y"])
    sdf = spark.createDataFrame(cloud)
    got = {(r.g, r.x, r.y): r.distance for r in nearest_other(sdf, sdf, ["g"], leaf_rows=4).collect()}
    for g, part in cloud.groupby("g"):
        xy = part[["x", "y"]].to_numpy()
        d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2))
        np.fill_diagonal(d, np.inf)
        for (x, y), want in zip(xy, d.min(axis=1)):
            assert got[(g, x, y)] == pytest.approx(want, rel=1e-12)


# -------------------------------------------------------------- percentiles


@pytest.mark.parametrize("n,expected", [(1, 0), (2, 1), (1001, 1), (1002, 2), (10000, 10)])
def test_percentile_cut_sizes(spark, n, expected):
    df = spark.range(n).select(F.lit(0).alias("g"), F.col("id").cast("double").alias("error"))
    assert flag_above_quantile(df, ["g"]).where("is_outlier").count() == expected


def test_quantile_selection_over_several_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "FINAL_ROWS", 50)
    monkeypatch.setattr(quantiles, "BUCKETS", 8)
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.exponential(1.0, 3000), np.full(500, 2.0), [40.0]])
    pdf = pd.DataFrame({"g": rng.integers(0, 2, len(values)), "v": values})
    got = {r.g: r.threshold for r in group_quantile(spark.createDataFrame(pdf), ["g"], "v", 0.999).collect()}
    for g, part in pdf.groupby("g"):
        assert got[g] == pytest.approx(np.quantile(part["v"].to_numpy(), 0.999), rel=1e-12)


def test_collinear_cluster_errors_are_rounding_sized(spark):
    rows = [(0, float(i), 2.0 * i + 1.0) for i in range(50)]
    df = frame(spark, rows, "g int, x double, y double")
    errors = [r.error for r in score_reconstruction(df, ["g"], "x", "y").collect()]
    assert max(errors) < 1e-20


# -------------------------------------------------------------- numbering


# -------------------------------------------------------------- corrections


CORR = "correction_id long, point_id long, dataset_id long, op string, x double, y double, corrected_at timestamp"


def test_corrections_latest_wins_and_reapplying_changes_nothing(spark):
    pts = frame(spark, [(1, 10, 1.0, 1.0), (2, 10, 2.0, 2.0)], "point_id long, dataset_id long, x double, y double")
    t = pd.Timestamp("2026-01-01").to_pydatetime()
    corr = frame(
        spark,
        [
            (100, 1, 10, " UPSERT ", 5.0, None, t),
            (101, 1, 10, "delete", None, None, t - timedelta(hours=1)),
            (102, 2, 10, "Delete", None, None, t),
            (103, 3, 11, "upsert", 7.0, 8.0, t),
        ],
        CORR,
    )
    once = merge_corrections(stored_points(pts), corr).cache()
    twice = merge_corrections(once, corr)
    first = sorted(current_points(once).collect())
    assert first == sorted(current_points(twice).collect())
    assert [(r.point_id, r.x, r.y, r.last_correction_id) for r in first] == [(1, 5.0, None, 100), (3, 7.0, 8.0, 103)]


def test_late_older_correction_does_not_overwrite(spark):
    pts = frame(spark, [(1, 10, 1.0, 1.0)], "point_id long, dataset_id long, x double, y double")
    t = pd.Timestamp("2026-01-01").to_pydatetime()
    newer = frame(spark, [(200, 1, 10, "upsert", 9.0, 9.0, t)], CORR)
    older = frame(spark, [(150, 1, 10, "delete", None, None, t - timedelta(days=1))], CORR)
    after = merge_corrections(merge_corrections(stored_points(pts), newer), older)
    assert [(r.x, r.last_correction_id) for r in current_points(after).collect()] == [(9.0, 200)]


# ------------------------------------------------------------------ k-means


def test_lloyd_matches_numpy(spark):
    rng = np.random.default_rng(2)
    xy = np.round(rng.uniform(0, 1, (120, 2)), 6)
    rows = [(0, i, [float(v) for v in p]) for i, p in enumerate(xy)]
    k, rounds = 6, 5
    points = spark.createDataFrame(rows, "g long, id long, features array<double>")
    centers, _ = lloyd(points, "g", "id", k, rounds=rounds)
    got = np.array([r.center for r in centers.orderBy("center_index").collect()])
    c = xy[:k].copy()
    for _ in range(rounds):
        d = ((xy[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        for j in range(k):
            if (lab == j).any():
                c[j] = np.round(xy[lab == j].mean(axis=0), 12)
    assert np.allclose(got, c, atol=1e-12)
    assert math.isclose(sum(r.n for r in centers.collect()), 120)
