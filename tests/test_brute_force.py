"""Queries without an SQL statement, checked against brute-force NumPy versions
or their laws on the smallest tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from table_checks import duck
from pointsieve.plans import cluster_views, density_views, point_views, reconstruction_views
from pointsieve.plans.common import SCALED_POINTS_CTE

SCALED_SQL = f"WITH {SCALED_POINTS_CTE} SELECT point_id, dataset_id, x, y, x_scaled, y_scaled FROM scaled"


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def scaled(base):
    return duck(base, SCALED_SQL)


def _distances(xy):
    return np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2))


def test_lloyd_first_k_matches_numpy(spark, base, scaled):
    got = cluster_views.kmeans_lloyd_first_k(spark, base).toPandas()
    for ds, g in scaled.groupby("dataset_id"):
        g = g.sort_values("point_id")
        xy = g[["x_scaled", "y_scaled"]].to_numpy()
        _, first = np.unique(xy, axis=0, return_index=True)
        centres = xy[np.sort(first)][:150].copy()
        for _ in range(20):
            d = ((xy[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
            lab = d.argmin(axis=1)
            for j in range(len(centres)):
                if (lab == j).any():
                    centres[j] = np.round(xy[lab == j].mean(axis=0), 12)
        mine = got[got.dataset_id == ds].sort_values("center_index")
        assert np.allclose(mine[["cx", "cy"]].to_numpy(), centres, atol=1e-11)
        assert mine.n.sum() == len(xy)


def test_dbscan_labels_match_union_find(spark, base, scaled):
    got = density_views.dbscan_labels(spark, base).toPandas().set_index("point_id")
    for _, g in scaled.groupby("dataset_id"):
        ids = g.point_id.to_numpy()
        nb = _distances(g[["x_scaled", "y_scaled"]].to_numpy()) <= 0.035
        core = nb.sum(axis=1) >= 57
        parent = np.arange(len(ids))

        def find(a):
            while parent[a] != a:
                parent[a] = parent[parent[a]]
                a = parent[a]
            return a

        for i in np.where(core)[0]:
            for j in np.where(nb[i] & core)[0]:
                ra, rb = find(i), find(j)
                parent[max(ra, rb)] = min(ra, rb)
        name = {}
        for i in np.where(core)[0]:
            name[find(i)] = min(name.get(find(i), ids[i]), ids[i])
        for k, pid in enumerate(ids):
            row = got.loc[pid]
            if core[k]:
                assert (row.role, row.component) == ("core", name[find(k)])
            else:
                adj = [name[find(j)] for j in np.where(nb[k] & core)[0]]
                want = ("border", min(adj)) if adj else ("noise", -1)
                assert (row.role, row.component) == want


def test_k_distance_curve_matches_numpy(spark, base, scaled):
    got = density_views.k_distance_curve(spark, base).toPandas()
    for ds, g in scaled.groupby("dataset_id"):
        if len(g) < 2:
            assert (got.dataset_id == ds).sum() == 0
            continue
        d = _distances(g[["x_scaled", "y_scaled"]].to_numpy())
        np.fill_diagonal(d, np.inf)
        mine = got[got.dataset_id == ds].sort_values("position")
        assert list(mine.position) == list(range(1, len(g) + 1))
        assert np.allclose(mine.distance.to_numpy(), np.sort(d.min(axis=1)), rtol=1e-12, atol=0)


def test_approximate_noise_lies_between_the_two_radii(spark, base):
    got = set(density_views.approx_dbscan_outliers(spark, base).toPandas().point_id)
    exact = set(duck(base, density_views.DBSCAN_OUTLIERS_SQL).point_id)
    wider = set(duck(base, density_views.DBSCAN_OUTLIERS_SQL.replace("0.035 AS eps", "0.035 * 1.01 AS eps")).point_id)
    assert wider <= got <= exact


def test_approximate_percentile_cut_lies_in_its_band(spark, base):
    errors = duck(base, reconstruction_views.RECONSTRUCTION_ERROR_SQL)
    got = set(reconstruction_views.approx_percentile_outliers(spark, base).toPandas().point_id)
    for _, g in errors.groupby("dataset_id"):
        e = g.error.to_numpy()
        lo, hi = np.quantile(e, 0.9985), np.quantile(e, 0.9995)
        flagged = g.point_id.isin(got).to_numpy()
        if flagged.any():
            assert e[flagged].min() > lo
        if (~flagged).any():
            assert e[~flagged].max() <= hi
        if flagged.any() and (~flagged).any():
            assert e[~flagged].max() < e[flagged].min()


def test_merge_laws(spark, base):
    mapping = cluster_views.merge_cells(spark, base).toPandas()
    steps = cluster_views.merge_sequence(spark, base).toPandas()
    for ds, g in mapping.groupby("dataset_id"):
        assert g.cluster.nunique() == min(5, len(g))
        for cluster, members in g.groupby("cluster"):
            assert cluster == members.cell.min()
        assert (steps.dataset_id == ds).sum() == max(len(g) - 5, 0)


def test_component_summary_adds_up(spark, base, scaled):
    summary = density_views.density_component_summary(spark, base).toPandas()
    noise = duck(base, density_views.DBSCAN_OUTLIERS_SQL)
    assert (summary.cores >= 1).all()
    for ds, g in scaled.groupby("dataset_id"):
        part = summary[summary.dataset_id == ds]
        assert part.cores.sum() + part.borders.sum() + (noise.dataset_id == ds).sum() == len(g)


def test_report_lists_every_cluster(spark, base):
    report = density_views.outlier_report(spark, base).toPandas()
    centres = cluster_views.merged_cluster_centres(spark, base).toPandas()
    assert set(zip(report.dataset_id, report.ordinal)) == set(zip(centres.dataset_id, centres.ordinal))
    empty = report[report.outliers == 0]
    assert empty.point_id.isna().all()


def test_export_marks_exactly_the_cluster_outliers(spark, base):
    export = cluster_views.labelled_points_export(spark, base).toPandas()
    flagged = set(cluster_views.cell_merged_zscore_outliers(spark, base).toPandas().point_id)
    assert set(export[export.is_outlier].point_id) == flagged
    assert export.groupby("dataset_id").cluster.nunique().max() <= 5


def test_preview_is_first_twenty_outliers(spark, base):
    preview = point_views.preview_outliers(spark, base).toPandas()
    all_ids = sorted(point_views.zscore_outliers(spark, base).toPandas().point_id)
    assert list(preview.point_id) == all_ids[:20]


def test_vector_outliers_match_numpy(spark, base):
    scaled = reconstruction_views.vector_minmax_scale(spark, base).toPandas()
    got = set(reconstruction_views.vector_reconstruction_outliers(spark, base).toPandas().vec_id)
    want = set()
    for _, g in scaled.groupby("dataset_id"):
        v = np.stack(g.scaled.to_numpy())
        mu = v.mean(axis=0)
        vals, vecs = np.linalg.eigh(np.cov(v.T, bias=True).reshape(v.shape[1], v.shape[1]))
        if len(vals) > 1 and np.isclose(vals[-1], vals[-2]):
            continue
        c = v - mu
        err = ((c * c).sum(axis=1) - (c @ vecs[:, -1]) ** 2) / v.shape[1]
        want |= set(g.vec_id[err > np.quantile(err, 0.999)])
    assert want <= got


def test_trained_loss_never_beats_the_optimum(spark, base):
    trained = reconstruction_views.autoencoder_fit_trained(spark, base).toPandas()
    assert (trained.loss >= trained.optimal_loss - 1e-12).all()
    assert isinstance(trained, pd.DataFrame) and len(trained) > 0


def test_cluster_density_labels_match_per_cluster_roles(spark, base):
    labels = density_views.cluster_density_labels(spark, base).toPandas()
    clusters = cluster_views.relabel_points(spark, base).toPandas()[["point_id", "cluster"]]
    pts = duck(base, SCALED_SQL).merge(clusters, on="point_id")
    got = labels.set_index("point_id")
    for _, g in pts.groupby(["dataset_id", "cluster"]):
        nb = _distances(g[["x_scaled", "y_scaled"]].to_numpy()) <= 0.035
        core = nb.sum(axis=1) >= 57
        for k, pid in enumerate(g.point_id):
            role = "core" if core[k] else ("border" if (nb[k] & core).any() else "noise")
            assert got.loc[pid].role == role


def test_reconstruction_report_counts_each_cluster(spark, base):
    report = reconstruction_views.reconstruction_outlier_report(spark, base).toPandas()
    flagged = reconstruction_views.merged_cluster_reconstruction_outliers(spark, base).toPandas()
    centres = cluster_views.merged_cluster_centres(spark, base).toPandas()
    assert set(zip(report.dataset_id, report.ordinal)) == set(zip(centres.dataset_id, centres.ordinal))
    assert report.point_id.notna().sum() == len(flagged)
    assert report[report.outliers == 0].point_id.isna().all()
