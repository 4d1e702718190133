"""Reconstruction (linear autoencoder) queries: models, errors, percentile
cuts, per dataset, per merged cluster, per event type and for N-d vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.quantiles import group_quantile
from pointsieve.operators.clustering import cluster_ordinals
from pointsieve.operators.kmeans import lloyd
from pointsieve.operators.reconstruction import (
    QUANTILE,
    flag_above_approx_quantile,
    flag_above_quantile,
    leading_axes,
    line_models,
    score_reconstruction,
    score_vectors,
    train_layered,
    vector_moments,
)
from pointsieve.plans.cluster_views import clustered_cells
from pointsieve.plans.common import SCALED_POINTS_CTE, scaled_point_table
from pointsieve.plans.density_views import EVENT_KEYS, _event_groups
from pointsieve.plans.table_views import EVENT_POINTS_CTE, event_points
from pointsieve.session import bounded_broadcast, output_root, stored
from pointsieve.sources.settings import settings_for
from pointsieve.sources.store import publish
from pointsieve.sources.tables import read_table
from pointsieve.sources.vectors import checked_vectors, scale_vectors

DS = "dataset_id"

# DuckDB: per-dataset line models and errors of the scaled points.
RECONSTRUCTION_CTE = f"""
{SCALED_POINTS_CTE},
models AS (
    SELECT dataset_id, count(*) AS n, avg(x_scaled) AS mean_x, avg(y_scaled) AS mean_y,
           atan2(2 * covar_pop(x_scaled, y_scaled), var_pop(x_scaled) - var_pop(y_scaled)) / 2 AS theta
    FROM scaled GROUP BY dataset_id
),
errors AS (
    SELECT s.*, m.n, m.mean_x, m.mean_y, m.theta,
           ((s.y_scaled - m.mean_y) * cos(m.theta) - (s.x_scaled - m.mean_x) * sin(m.theta))
         * ((s.y_scaled - m.mean_y) * cos(m.theta) - (s.x_scaled - m.mean_x) * sin(m.theta)) / 2 AS error
    FROM scaled s JOIN models m USING (dataset_id)
)
"""


def dataset_errors(spark: SparkSession, base: str) -> DataFrame:
    return score_reconstruction(scaled_point_table(spark, base), [DS])


def autoencoder_fit_exact(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset, the best rank-one linear autoencoder of the scaled points:
    centre, angle of its line and mean squared reconstruction error."""
    pts = scaled_point_table(spark, base)
    models = line_models(pts, [DS])
    scored = score_reconstruction(pts, [DS], models=models)
    loss = scored.groupBy(DS).agg(F.avg("error").alias("loss"))
    return models.join(loss, DS).select(DS, "n", "mean_x", "mean_y", "theta", "loss")


AUTOENCODER_FIT_EXACT_SQL = f"""
WITH {RECONSTRUCTION_CTE}
SELECT dataset_id, any_value(n) AS n, any_value(mean_x) AS mean_x, any_value(mean_y) AS mean_y,
       any_value(theta) AS theta, avg(error) AS loss
FROM errors GROUP BY dataset_id
"""


def reconstruction_error(spark: SparkSession, base: str) -> DataFrame:
    """Every complete point's error under its dataset's optimal rank-one model."""
    return dataset_errors(spark, base).select("point_id", DS, "error")


RECONSTRUCTION_ERROR_SQL = f"WITH {RECONSTRUCTION_CTE} SELECT point_id, dataset_id, error FROM errors"


def percentile_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Exact interpolated 99.9th percentile of the error per dataset."""
    return group_quantile(dataset_errors(spark, base), [DS], "error", QUANTILE)


PERCENTILE_THRESHOLD_SQL = f"""
WITH {RECONSTRUCTION_CTE}
SELECT dataset_id, count(*) AS n, quantile_cont(error, 0.999) AS threshold FROM errors GROUP BY dataset_id
"""


def percentile_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Points whose error is strictly above their dataset's 99.9th percentile."""
    flagged = flag_above_quantile(dataset_errors(spark, base), [DS])
    return flagged.where("is_outlier").select("point_id", DS, "x", "y", "error")


PERCENTILE_OUTLIERS_SQL = f"""
WITH {RECONSTRUCTION_CTE},
cut AS (SELECT dataset_id, quantile_cont(error, 0.999) AS t FROM errors GROUP BY dataset_id)
SELECT point_id, dataset_id, x, y, error FROM errors JOIN cut USING (dataset_id) WHERE error > t
"""


def approx_percentile_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Top-tail reconstruction outliers with a sketch-based percentile for
    large datasets (rank error well inside +/- 0.05 percentage points)."""
    flagged = flag_above_approx_quantile(dataset_errors(spark, base), [DS])
    return flagged.where("is_outlier").select("point_id", DS, "error")


def configured_percentile_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Reconstruction outliers with each dataset's own percentile setting."""
    params = read_table(spark, base, "detector_params")
    scored = dataset_errors(spark, base)
    conf = settings_for(scored.select(DS).distinct(), params, "autoencoder").select(DS, "quantile")
    scored = scored.join(bounded_broadcast(conf), DS)
    flagged = flag_above_quantile(scored, [DS], "quantile")
    return flagged.where("is_outlier").select("point_id", DS, "error", "quantile")


CONFIGURED_PERCENTILE_OUTLIERS_SQL = f"""
WITH {RECONSTRUCTION_CTE},
q AS (
    SELECT d.dataset_id, coalesce(o.quantile, f.quantile) AS quantile
    FROM (SELECT DISTINCT dataset_id FROM errors) d
    CROSS JOIN (SELECT quantile FROM detector_params WHERE method = 'autoencoder' AND dataset_id IS NULL) f
    LEFT JOIN (SELECT * FROM detector_params WHERE method = 'autoencoder' AND dataset_id IS NOT NULL) o
      USING (dataset_id)
),
ranked AS (
    SELECT e.dataset_id, e.error, q.quantile,
           row_number() OVER (PARTITION BY e.dataset_id ORDER BY e.error) - 1 AS r,
           (count(*) OVER (PARTITION BY e.dataset_id) - 1) * q.quantile AS h
    FROM errors e JOIN q USING (dataset_id)
),
cut AS (
    SELECT dataset_id, any_value(quantile) AS quantile,
           max(CASE WHEN r = floor(h) THEN error END)
         + (any_value(h) - floor(any_value(h)))
         * (max(CASE WHEN r = ceil(h) THEN error END) - max(CASE WHEN r = floor(h) THEN error END)) AS t
    FROM ranked GROUP BY dataset_id
)
SELECT point_id, dataset_id, error, quantile FROM errors JOIN cut USING (dataset_id) WHERE error > t
"""


def merged_cluster_reconstruction_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Reconstruction outliers judged within each final merged cluster."""
    keys = [DS, "cluster"]
    flagged = flag_above_quantile(score_reconstruction(clustered_cells(spark, base), keys), keys)
    return flagged.where("is_outlier").select("point_id", DS, "cluster", "x_scaled", "y_scaled", "error")


def event_reconstruction_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Reconstruction outliers among events of each type."""
    pts = _event_groups(event_points(spark, base))
    flagged = flag_above_quantile(score_reconstruction(pts, EVENT_KEYS), EVENT_KEYS)
    return flagged.where("is_outlier").select("event_id", "event_type", "x", "y", "error")


EVENT_RECONSTRUCTION_OUTLIERS_SQL = f"""
WITH {EVENT_POINTS_CTE},
models AS (
    SELECT event_type AS g, avg(x_scaled) AS mean_x, avg(y_scaled) AS mean_y,
           atan2(2 * covar_pop(x_scaled, y_scaled), var_pop(x_scaled) - var_pop(y_scaled)) / 2 AS theta
    FROM pts GROUP BY event_type
),
errors AS (
    SELECT p.*,
           ((p.y_scaled - m.mean_y) * cos(m.theta) - (p.x_scaled - m.mean_x) * sin(m.theta))
         * ((p.y_scaled - m.mean_y) * cos(m.theta) - (p.x_scaled - m.mean_x) * sin(m.theta)) / 2 AS error
    FROM pts p JOIN models m ON p.event_type IS NOT DISTINCT FROM m.g
),
cut AS (SELECT event_type AS g, quantile_cont(error, 0.999) AS t FROM errors GROUP BY event_type)
SELECT event_id, event_type, x, y, error FROM errors e JOIN cut c ON e.event_type IS NOT DISTINCT FROM c.g
WHERE error > t
"""


def autoencoder_fit_trained(spark: SparkSession, base: str) -> DataFrame:
    """The layered linear autoencoder trained with Adam per final merged
    cluster, next to the optimal rank-one loss it approaches."""
    moments = line_models(clustered_cells(spark, base), [DS, "cluster"])
    return train_layered(moments, [DS, "cluster"])


# ------------------------------------------------------------- vectors


def vector_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Malformed feature vectors with their length and first failing reason,
    written to their own table."""
    checked = checked_vectors(read_table(spark, base, "vectors"), read_table(spark, base, "datasets"))
    bad = checked.where(F.col("reason").isNotNull()).select(
        "vec_id", DS, F.size("features").alias("length"), "reason"
    )
    bad = bad.withColumn("length", F.when(F.col("length") >= 0, F.col("length")))
    return publish(spark, f"{output_root(spark)}/quarantined_vectors", bad)


VECTOR_QUARANTINE_SQL = """
WITH v AS (SELECT v.*, d.feature_dims FROM vectors v LEFT JOIN datasets d USING (dataset_id)),
r AS (
    SELECT vec_id, dataset_id, CAST(len(features) AS INTEGER) AS length,
        CASE WHEN features IS NULL THEN 'null'
             WHEN len(features) <> feature_dims THEN 'length'
             WHEN list_count(features) < len(features) THEN 'null_element'
             WHEN len(list_filter(features, lambda e: isnan(e) OR isinf(e))) > 0 THEN 'not_finite'
        END AS reason
    FROM v
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def well_formed_vectors(spark: SparkSession, base: str) -> DataFrame:
    checked = checked_vectors(read_table(spark, base, "vectors"), read_table(spark, base, "datasets"))
    good = checked.where(F.col("reason").isNull()).select("vec_id", DS, "features")
    return scale_vectors(good, [DS])


def vector_minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed vectors scaled per position to the unit range of their dataset."""
    return well_formed_vectors(spark, base).select("vec_id", DS, "scaled")


VECTOR_MINMAX_SCALE_SQL = """
WITH v AS (SELECT v.* FROM vectors v JOIN datasets d USING (dataset_id)
           WHERE features IS NOT NULL AND len(features) = d.feature_dims
             AND list_count(features) = len(features)
             AND len(list_filter(features, lambda e: isnan(e) OR isinf(e))) = 0),
e AS (SELECT vec_id, dataset_id, unnest(features) AS val, generate_subscripts(features, 1) AS i FROM v),
x AS (SELECT dataset_id, i, min(val) AS lo, max(val) AS hi FROM e GROUP BY dataset_id, i)
SELECT e.vec_id, e.dataset_id,
       list(CASE WHEN x.hi > x.lo THEN (e.val - x.lo) / (x.hi - x.lo) ELSE 0.0 END ORDER BY e.i) AS scaled
FROM e JOIN x USING (dataset_id, i) GROUP BY e.vec_id, e.dataset_id
"""


def vector_kmeans_lloyd(spark: SparkSession, base: str) -> DataFrame:
    """Reproducible k-means (k = 100) on all positions of scaled well-formed vectors."""
    pts = well_formed_vectors(spark, base).select("vec_id", DS, F.col("scaled").alias("features"))
    centers, _ = lloyd(stored(pts, "vectors"), DS, "vec_id", 100)
    return centers.select(DS, "center_index", "center", "n")


def vector_reconstruction_outliers(spark: SparkSession, base: str) -> DataFrame:
    """N-d reconstruction outliers against each dataset's leading principal axis."""
    pts = well_formed_vectors(spark, base).select("vec_id", DS, F.col("scaled").alias("features"))
    dims = pts.agg(F.max(F.size("features"))).collect()[0][0] or 0
    axes = leading_axes(vector_moments(pts, [DS], "features", dims), [DS], dims)
    scored = score_vectors(pts, [DS], "features", axes)
    flagged = flag_above_quantile(scored, [DS])
    return flagged.where("is_outlier").select("vec_id", DS, "error")


def reconstruction_outlier_report(spark: SparkSession, base: str) -> DataFrame:
    """Reconstruction outliers per dataset and final cluster ordinal in
    original units; a cluster without outliers still appears once with null
    coordinates and a count of 0."""
    keys = [DS, "cluster"]
    clustered = clustered_cells(spark, base)
    flagged = flag_above_quantile(score_reconstruction(clustered, keys), keys)
    ords = cluster_ordinals(clustered, [DS], "cluster")
    hits = flagged.where("is_outlier").select(*keys, "point_id", "x", "y", "error")
    counts = hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("outliers"))
    per_cluster = ords.join(counts, keys, "left").withColumn("outliers", F.coalesce("outliers", F.lit(0)).cast("long"))
    return per_cluster.join(hits, keys, "left").select(DS, "ordinal", "outliers", "point_id", "x", "y", "error")
