"""Queries over the point table: cleaning, scaling, quadrant groups and the
z-score detectors judged per dataset quadrant.

Each query takes the session and the folder holding the input tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in DuckDB
SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.operators.zscore import score_max_zscore, score_zscores, shape_statistics
from pointsieve.plans.common import (
    SCALED_POINTS_CTE,
    complete_point_table,
    dataset_ranges,
    scaled_point_table,
    with_quadrants,
)
from pointsieve.session import bounded_broadcast, output_root
from pointsieve.sources.points import distinct_points as unique_points
from pointsieve.sources.points import quarantined_points, read_points
from pointsieve.sources.settings import settings_for
from pointsieve.sources.store import publish
from pointsieve.sources.tables import read_table

QUADRANT = ["dataset_id", "quadrant"]


def distinct_points(spark: SparkSession, base: str) -> DataFrame:
    """Redelivered rows collapsed: one row per point_id with all its columns."""
    return unique_points(read_points(spark, base))


DISTINCT_POINTS_SQL = """
SELECT point_id, any_value(dataset_id) AS dataset_id, any_value(x) AS x, any_value(y) AS y,
       any_value(recorded_at) AS recorded_at, any_value(ingested_at) AS ingested_at,
       any_value(source) AS source
FROM points GROUP BY point_id
"""


def drop_incomplete_points(spark: SparkSession, base: str) -> DataFrame:
    """Complete points only: both coordinates present and finite."""
    return complete_point_table(spark, base)


DROP_INCOMPLETE_POINTS_SQL = f"WITH {SCALED_POINTS_CTE} SELECT point_id, dataset_id, x, y FROM complete"


def quarantine_bad_points(spark: SparkSession, base: str) -> DataFrame:
    """Points that cannot be scored, kept aside in their own table with the
    state of each coordinate."""
    return publish(spark, f"{output_root(spark)}/quarantined_points", quarantined_points(read_points(spark, base)))


QUARANTINE_BAD_POINTS_SQL = """
SELECT DISTINCT point_id, dataset_id,
    CASE WHEN x IS NULL THEN 'null' WHEN isnan(x) THEN 'nan' WHEN isinf(x) THEN 'inf' ELSE 'ok' END AS x_state,
    CASE WHEN y IS NULL THEN 'null' WHEN isnan(y) THEN 'nan' WHEN isinf(y) THEN 'inf' ELSE 'ok' END AS y_state
FROM points
WHERE NOT coalesce(isfinite(x) AND isfinite(y), false)
"""


def dataset_column_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset, the count and extremes of its complete points."""
    r = dataset_ranges(complete_point_table(spark, base))
    return r.select("dataset_id", "n", "x_min", "x_max", "y_min", "y_max")


DATASET_COLUMN_RANGES_SQL = f"WITH {SCALED_POINTS_CTE} SELECT dataset_id, n, x_min, x_max, y_min, y_max FROM ranges"


def minmax_scale_points(spark: SparkSession, base: str) -> DataFrame:
    """Complete points scaled to the unit range of their own dataset."""
    return scaled_point_table(spark, base).select("point_id", "dataset_id", "x", "y", "x_scaled", "y_scaled")


MINMAX_SCALE_POINTS_SQL = f"WITH {SCALED_POINTS_CTE} SELECT point_id, dataset_id, x, y, x_scaled, y_scaled FROM scaled"


def assemble_point_features(spark: SparkSession, base: str) -> DataFrame:
    """Scaled coordinates packed as one feature array, the clustering input."""
    s = scaled_point_table(spark, base)
    return s.select("point_id", "dataset_id", F.array("x_scaled", "y_scaled").alias("features"))


ASSEMBLE_POINT_FEATURES_SQL = f"""
WITH {SCALED_POINTS_CTE} SELECT point_id, dataset_id, [x_scaled, y_scaled] AS features FROM scaled
"""


def cluster_members(spark: SparkSession, base: str) -> DataFrame:
    """Scaled coordinates of the points of a chosen set of groups: the datasets
    that carry their own density settings."""
    params = read_table(spark, base, "detector_params")
    chosen = (
        params.where((F.col("method") == "dbscan") & F.col("dataset_id").isNotNull())
        .select("dataset_id")
        .distinct()
    )
    s = scaled_point_table(spark, base)
    return s.join(bounded_broadcast(chosen), "dataset_id", "left_semi").select(
        "point_id", "dataset_id", "x_scaled", "y_scaled"
    )


CLUSTER_MEMBERS_SQL = f"""
WITH {SCALED_POINTS_CTE}
SELECT point_id, dataset_id, x_scaled, y_scaled FROM scaled
WHERE dataset_id IN (SELECT dataset_id FROM detector_params WHERE method = 'dbscan' AND dataset_id IS NOT NULL)
"""


def quadrant_point_table(spark: SparkSession, base: str) -> DataFrame:
    return with_quadrants(scaled_point_table(spark, base))


def quadrant_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each complete point's quadrant of its dataset's scaled plane."""
    return quadrant_point_table(spark, base).select("point_id", "dataset_id", "x_scaled", "y_scaled", "quadrant")


QUADRANT_GROUPS_SQL = f"WITH {SCALED_POINTS_CTE} SELECT point_id, dataset_id, x_scaled, y_scaled, quadrant FROM quadrants"


def cluster_moments(spark: SparkSession, base: str) -> DataFrame:
    """Mean and sample deviation of each scaled coordinate per dataset quadrant."""
    stats = shape_statistics(quadrant_point_table(spark, base), QUADRANT)
    return stats.select(*QUADRANT, "n", "mean_x", "sd_x", "mean_y", "sd_y")


CLUSTER_MOMENTS_SQL = f"""
WITH {SCALED_POINTS_CTE}
SELECT dataset_id, quadrant, count(*) AS n, avg(x_scaled) AS mean_x, stddev_samp(x_scaled) AS sd_x,
       avg(y_scaled) AS mean_y, stddev_samp(y_scaled) AS sd_y
FROM quadrants GROUP BY dataset_id, quadrant
"""


def point_zscores(spark: SparkSession, base: str) -> DataFrame:
    """Signed and absolute z-score of each point per axis within its quadrant."""
    scored = score_zscores(quadrant_point_table(spark, base), QUADRANT)
    return scored.select("point_id", *QUADRANT, "z_x", "abs_z_x", "z_y", "abs_z_y")


# Group statistics and z-scores per dataset quadrant, shared by several SQL
# statements below.
QUADRANT_SCORES_CTE = f"""
{SCALED_POINTS_CTE},
qstats AS (
    SELECT dataset_id, quadrant, count(*) AS n, avg(x_scaled) AS mean_x, avg(y_scaled) AS mean_y,
           stddev_samp(x_scaled) AS sd_x, stddev_samp(y_scaled) AS sd_y,
           stddev_pop(x_scaled) AS sdp_x, stddev_pop(y_scaled) AS sdp_y,
           max(x_scaled) - min(x_scaled) AS x_range, max(y_scaled) - min(y_scaled) AS y_range
    FROM quadrants GROUP BY dataset_id, quadrant
),
qscores AS (
    SELECT q.*, s.n, s.x_range, s.y_range,
        CASE WHEN s.x_range > 0 AND s.n > 1 THEN (q.x_scaled - s.mean_x) / s.sd_x END AS z_x,
        CASE WHEN s.y_range > 0 AND s.n > 1 THEN (q.y_scaled - s.mean_y) / s.sd_y END AS z_y,
        CASE WHEN s.y_range > 0 THEN s.x_range / s.y_range END AS aspect,
        CASE WHEN s.x_range > 0 THEN abs(q.x_scaled - s.mean_x) / s.sdp_x END AS pz_x,
        CASE WHEN s.y_range > 0 THEN abs(q.y_scaled - s.mean_y) / s.sdp_y END AS pz_y
    FROM quadrants q JOIN qstats s USING (dataset_id, quadrant)
)
"""

POINT_ZSCORES_SQL = f"""
WITH {QUADRANT_SCORES_CTE}
SELECT point_id, dataset_id, quadrant, z_x, abs(z_x) AS abs_z_x, z_y, abs(z_y) AS abs_z_y FROM qscores
"""


def cluster_aspect_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Width over height of each dataset quadrant in scaled units."""
    stats = shape_statistics(quadrant_point_table(spark, base), QUADRANT)
    return stats.select(*QUADRANT, "x_range", "y_range", "aspect")


CLUSTER_ASPECT_RATIO_SQL = f"""
WITH {QUADRANT_SCORES_CTE}
SELECT dataset_id, quadrant, x_range, y_range, CASE WHEN y_range > 0 THEN x_range / y_range END AS aspect
FROM qstats
"""


def adaptive_threshold(spark: SparkSession, base: str) -> DataFrame:
    """The z-score limit each dataset quadrant's shape selects, with per-dataset
    settings merged over the defaults."""
    params = read_table(spark, base, "detector_params")
    stats = shape_statistics(quadrant_point_table(spark, base), QUADRANT)
    configured = settings_for(stats, params, "zscore")
    limit = F.when(F.col("aspect") > F.col("aspect_cutoff"), F.col("wide_threshold")).otherwise(
        F.col("default_threshold")
    )
    return configured.select(*QUADRANT, "aspect", limit.cast("double").alias("threshold"))


ADAPTIVE_THRESHOLD_SQL = f"""
WITH {QUADRANT_SCORES_CTE},
dflt AS (SELECT * FROM detector_params WHERE method = 'zscore' AND dataset_id IS NULL),
eff AS (
    SELECT s.dataset_id, s.quadrant, CASE WHEN s.y_range > 0 THEN s.x_range / s.y_range END AS aspect,
           coalesce(o.aspect_cutoff, d.aspect_cutoff) AS cutoff,
           coalesce(o.wide_threshold, d.wide_threshold) AS wide,
           coalesce(o.default_threshold, d.default_threshold) AS dflt_t
    FROM qstats s CROSS JOIN dflt d
    LEFT JOIN (SELECT * FROM detector_params WHERE method = 'zscore' AND dataset_id IS NOT NULL) o
      ON o.dataset_id = s.dataset_id
)
SELECT dataset_id, quadrant, aspect, CAST(CASE WHEN aspect > cutoff THEN wide ELSE dflt_t END AS DOUBLE) AS threshold
FROM eff
"""


def quadrant_zscore_scores(spark: SparkSession, base: str) -> DataFrame:
    return score_zscores(quadrant_point_table(spark, base), QUADRANT)


def zscore_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Points beyond their quadrant's shape-chosen z-score limit on either axis."""
    scored = quadrant_zscore_scores(spark, base)
    return scored.where("is_outlier").select(
        "point_id", *QUADRANT, "x", "y", "abs_z_x", "abs_z_y", "threshold"
    )


ZSCORE_OUTLIERS_SQL = f"""
WITH {QUADRANT_SCORES_CTE},
flagged AS (
    SELECT *, CASE WHEN aspect > 1.7 THEN 3.0 ELSE 2.28 END::DOUBLE AS threshold FROM qscores
)
SELECT point_id, dataset_id, quadrant, x, y, abs(z_x) AS abs_z_x, abs(z_y) AS abs_z_y, threshold
FROM flagged WHERE abs(z_x) > threshold OR abs(z_y) > threshold
"""


def max_zscore_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Points whose largest population z-score across axes exceeds 2.288 in
    their dataset quadrant."""
    scored = score_max_zscore(quadrant_point_table(spark, base), QUADRANT)
    return scored.where("is_outlier").select("point_id", *QUADRANT, "x", "y", "score")


MAX_ZSCORE_OUTLIERS_SQL = f"""
WITH {QUADRANT_SCORES_CTE},
m AS (SELECT *, greatest(pz_x, pz_y) AS score FROM qscores)
SELECT point_id, dataset_id, quadrant, x, y, score FROM m WHERE score > 2.288
"""


def preview_outliers(spark: SparkSession, base: str) -> DataFrame:
    """The twenty z-score outliers with the smallest point ids, coordinates only."""
    return zscore_outliers(spark, base).select("point_id", "x", "y").orderBy("point_id").limit(20)


PREVIEW_OUTLIERS_SQL = f"""
WITH o AS ({ZSCORE_OUTLIERS_SQL})
SELECT point_id, x, y FROM o ORDER BY point_id LIMIT 20
"""


__all__ = [
    "distinct_points",
    "drop_incomplete_points",
    "quarantine_bad_points",
    "dataset_column_ranges",
    "minmax_scale_points",
    "assemble_point_features",
    "cluster_members",
    "quadrant_groups",
    "cluster_moments",
    "point_zscores",
    "cluster_aspect_ratio",
    "adaptive_threshold",
    "zscore_outliers",
    "max_zscore_outliers",
    "preview_outliers",
]
