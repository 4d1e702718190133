"""Each query against its SQL statement on the smallest tables and on the
small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck
from pointsieve.plans import (
    cluster_views,
    correction_views,
    density_views,
    file_views,
    point_views,
    reconstruction_views,
    table_views,
)

CASES = [
    (point_views.distinct_points, point_views.DISTINCT_POINTS_SQL),
    (point_views.drop_incomplete_points, point_views.DROP_INCOMPLETE_POINTS_SQL),
    (point_views.quarantine_bad_points, point_views.QUARANTINE_BAD_POINTS_SQL),
    (point_views.dataset_column_ranges, point_views.DATASET_COLUMN_RANGES_SQL),
    (point_views.minmax_scale_points, point_views.MINMAX_SCALE_POINTS_SQL),
    (point_views.assemble_point_features, point_views.ASSEMBLE_POINT_FEATURES_SQL),
    (point_views.cluster_members, point_views.CLUSTER_MEMBERS_SQL),
    (point_views.quadrant_groups, point_views.QUADRANT_GROUPS_SQL),
    (point_views.cluster_moments, point_views.CLUSTER_MOMENTS_SQL),
    (point_views.point_zscores, point_views.POINT_ZSCORES_SQL),
    (point_views.cluster_aspect_ratio, point_views.CLUSTER_ASPECT_RATIO_SQL),
    (point_views.adaptive_threshold, point_views.ADAPTIVE_THRESHOLD_SQL),
    (point_views.zscore_outliers, point_views.ZSCORE_OUTLIERS_SQL),
    (point_views.max_zscore_outliers, point_views.MAX_ZSCORE_OUTLIERS_SQL),
    (point_views.preview_outliers, point_views.PREVIEW_OUTLIERS_SQL),
    (table_views.event_type_zscore_outliers, table_views.EVENT_TYPE_ZSCORE_OUTLIERS_SQL),
    (table_views.event_band_zscore_outliers, table_views.EVENT_BAND_ZSCORE_OUTLIERS_SQL),
    (table_views.embedding_label_zscore_outliers, table_views.EMBEDDING_LABEL_ZSCORE_OUTLIERS_SQL),
    (table_views.event_type_max_zscore_outliers, table_views.EVENT_TYPE_MAX_ZSCORE_OUTLIERS_SQL),
    (table_views.embedding_label_max_zscore_outliers, table_views.EMBEDDING_LABEL_MAX_ZSCORE_OUTLIERS_SQL),
    (cluster_views.cell_centroids, cluster_views.CELL_CENTROIDS_SQL),
    (cluster_views.cell_distances, cluster_views.CELL_DISTANCES_SQL),
    (cluster_views.closest_cell_pair, cluster_views.CLOSEST_CELL_PAIR_SQL),
    (cluster_views.cell_ordinals, cluster_views.CELL_ORDINALS_SQL),
    (cluster_views.minmax_unscale_centres, cluster_views.MINMAX_UNSCALE_CENTRES_SQL),
    (cluster_views.kmeans_assign_first_k, cluster_views.KMEANS_ASSIGN_FIRST_K_SQL),
    (density_views.radius_counts, density_views.RADIUS_COUNTS_SQL),
    (density_views.dbscan_outliers, density_views.DBSCAN_OUTLIERS_SQL),
    (density_views.dbscan_outliers_configured, density_views.DBSCAN_OUTLIERS_CONFIGURED_SQL),
    (density_views.event_dbscan_noise, density_views.EVENT_DBSCAN_NOISE_SQL),
    (density_views.event_neighbour_pairs, density_views.EVENT_NEIGHBOUR_PAIRS_SQL),
    (reconstruction_views.autoencoder_fit_exact, reconstruction_views.AUTOENCODER_FIT_EXACT_SQL),
    (reconstruction_views.reconstruction_error, reconstruction_views.RECONSTRUCTION_ERROR_SQL),
    (reconstruction_views.percentile_threshold, reconstruction_views.PERCENTILE_THRESHOLD_SQL),
    (reconstruction_views.percentile_outliers, reconstruction_views.PERCENTILE_OUTLIERS_SQL),
    (reconstruction_views.configured_percentile_outliers, reconstruction_views.CONFIGURED_PERCENTILE_OUTLIERS_SQL),
    (reconstruction_views.event_reconstruction_outliers, reconstruction_views.EVENT_RECONSTRUCTION_OUTLIERS_SQL),
    (reconstruction_views.vector_quarantine, reconstruction_views.VECTOR_QUARANTINE_SQL),
    (reconstruction_views.vector_minmax_scale, reconstruction_views.VECTOR_MINMAX_SCALE_SQL),
    (file_views.positional_csv_points, file_views.POSITIONAL_CSV_POINTS_SQL),
    (file_views.header_csv_points, file_views.HEADER_CSV_POINTS_SQL),
    (file_views.point_file_ingest, file_views.POINT_FILE_INGEST_SQL),
    (correction_views.corrections_upsert, correction_views.CORRECTIONS_UPSERT_SQL),
    (correction_views.rescore_after_corrections, correction_views.RESCORE_AFTER_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    actual = query(spark, base).toPandas()
    assert_same_rows(actual, duck(base, sql))
