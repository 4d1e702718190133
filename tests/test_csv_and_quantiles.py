"""Outliers of a CSV file, group quantiles with heavy ties, and training."""

from __future__ import annotations

import numpy as np

from pointsieve.functions import quantiles
from pointsieve.operators import reconstruction
from pointsieve.plans.job_views import csv_zscore_outliers


def five_squares() -> list[str]:
    """Lines of five small square grids of points, far apart."""
    centres = [(0, 0), (10, 0), (0, 10), (10, 10), (5, 5)]
    steps = np.linspace(-0.1, 0.1, 12)
    return [f"{x + dx},{y + dy}" for x, y in centres for dx in steps for dy in steps]


def test_csv_file_without_outliers(spark, tmp_path):
    path = tmp_path / "clean.csv"
    path.write_text("\n".join(five_squares()))
    assert csv_zscore_outliers(spark, str(path)).count() == 0


def test_csv_file_with_one_outlier_and_bad_lines(spark, tmp_path):
    path = tmp_path / "dirty.csv"
    # Deliberately broken lines, made up for this test.
    path.write_text("\n".join(["x,y", "1,", "NaN,2", "oops", "", *five_squares(), "1.0,0.05,more"]))
    found = csv_zscore_outliers(spark, str(path)).collect()
    assert [(r["x"], r["y"]) for r in found] == [(1.0, 0.05)]


def test_quantile_between_two_heavy_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "FINAL_ROWS", 50)
    values = {1: [0.0] * 500 + [1.0] * 500, 2: list(np.random.default_rng(5).normal(size=3000)), 3: [4.0]}
    rows = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs], "g long, v double")
    exact = {r["g"]: r["threshold"] for r in quantiles.group_quantile(rows, ["g"], "v", 0.5).collect()}
    assert exact.keys() == values.keys()
    assert all(np.isclose(exact[g], np.quantile(vs, 0.5), rtol=1e-12) for g, vs in values.items())
    near = {r["g"]: r["threshold"] for r in quantiles.group_quantile(rows, ["g"], "v", 0.5, 0.1).collect()}
    assert np.quantile(values[2], 0.4) <= near[2] <= np.quantile(values[2], 0.6)


def test_training_settles_near_the_optimum_at_any_size(spark):
    schema = "g long, n long, mean_x double, mean_y double, var_x double, var_y double, cov double"
    rows = [(g, n, 0.4, 0.6, 0.05, 0.02, 0.01) for g, n in enumerate([40_000, 4_000_000_000])]
    small, large = reconstruction.train_layered(spark.createDataFrame(rows, schema), ["g"]).orderBy("g").collect()
    assert small["steps"] == large["steps"] or small["steps"] == 25 * 1250
    for r in (small, large):
        assert r["optimal_loss"] - 1e-12 <= r["loss"] <= 1.1 * r["optimal_loss"]
