"""Detectors over other tables seen as 2-D points.

* event points: each ``events`` row is a point (x = value, y = user_id),
  scaled over the whole table and grouped by event type as stored (a null
  type is a group of its own);
* embedding points: the first two components of each ``embeddings`` vector,
  scaled over the whole table and grouped by label.

Repeated rows stay separate points.  Global ranges are four numbers folded
into the plan; group statistics are joined back null-safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.numeric import is_finite
from pointsieve.functions.scaling import minmax_scale
from pointsieve.operators.zscore import score_max_zscore, score_zscores
from pointsieve.sources.points import drop_incomplete
from pointsieve.sources.tables import read_table


def event_points(spark: SparkSession, base: str) -> DataFrame:
    """event_id, event_type, x, y, x_scaled, y_scaled for every usable event."""
    ev = read_table(spark, base, "events").select(
        "event_id",
        "event_type",
        F.col("value").cast("double").alias("x"),
        F.col("user_id").cast("double").alias("y"),
    )
    return minmax_scale(drop_incomplete(ev, ["x", "y"]), [], ["x", "y"])


def event_band_points(spark: SparkSession, base: str) -> DataFrame:
    """Event points grouped into bands of scaled user_id: 'low' below 0.25."""
    ev = event_points(spark, base)
    return ev.withColumn("band", F.when(F.col("y_scaled") < 0.25, "low").otherwise("high"))


def embedding_points(spark: SparkSession, base: str) -> DataFrame:
    """vec_id, label, x, y (the first two components) and their scaled values."""
    emb = read_table(spark, base, "embeddings")
    first = F.try_element_at("embedding", F.lit(1)).cast("double")
    second = F.try_element_at("embedding", F.lit(2)).cast("double")
    usable = F.col("embedding").isNotNull() & (F.size("embedding") >= 2) & is_finite(first) & is_finite(second)
    pts = emb.where(usable).select("vec_id", "label", first.alias("x"), second.alias("y"))
    return minmax_scale(pts, [], ["x", "y"])


def event_type_zscore_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Events unusual for their type under the shape-aware z-score rule."""
    scored = score_zscores(event_points(spark, base), ["event_type"], null_safe=True)
    return scored.where("is_outlier").select(
        "event_id", "event_type", "x", "y", "abs_z_x", "abs_z_y", "threshold"
    )


def event_band_zscore_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Shape-aware z-score flags per band of scaled user_id."""
    scored = score_zscores(event_band_points(spark, base), ["band"])
    return scored.where("is_outlier").select("event_id", "band", "x", "y", "abs_z_x", "abs_z_y", "threshold")


def embedding_label_zscore_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Shape-aware z-score flags on the first two embedding components per label."""
    scored = score_zscores(embedding_points(spark, base), ["label"], null_safe=True)
    return scored.where("is_outlier").select("vec_id", "label", "x", "y", "abs_z_x", "abs_z_y", "threshold")


def event_type_max_zscore_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Events whose largest population z-score exceeds 2.288 within their type."""
    scored = score_max_zscore(event_points(spark, base), ["event_type"], null_safe=True)
    return scored.where("is_outlier").select("event_id", "event_type", "x", "y", "score")


def embedding_label_max_zscore_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings whose largest population z-score exceeds 2.288 within their label."""
    scored = score_max_zscore(embedding_points(spark, base), ["label"], null_safe=True)
    return scored.where("is_outlier").select("vec_id", "label", "x", "y", "score")


# DuckDB statement of the event and embedding points, scaled over the table.
EVENT_POINTS_CTE = """
ep AS (
    SELECT event_id, event_type, CAST(value AS DOUBLE) AS x, CAST(user_id AS DOUBLE) AS y
    FROM events WHERE value IS NOT NULL AND NOT isnan(value) AND user_id IS NOT NULL
),
er AS (SELECT min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max FROM ep),
pts AS (
    SELECT ep.*,
        CASE WHEN x_max > x_min THEN (x - x_min) / (x_max - x_min) ELSE 0.0 END AS x_scaled,
        CASE WHEN y_max > y_min THEN (y - y_min) / (y_max - y_min) ELSE 0.0 END AS y_scaled,
        CASE WHEN (CASE WHEN y_max > y_min THEN (y - y_min) / (y_max - y_min) ELSE 0.0 END) < 0.25
             THEN 'low' ELSE 'high' END AS band
    FROM ep, er
)
"""

EMBEDDING_POINTS_CTE = """
e0 AS (
    SELECT vec_id, label, CAST(embedding[1] AS DOUBLE) AS x, CAST(embedding[2] AS DOUBLE) AS y
    FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) >= 2
),
ep AS (SELECT * FROM e0 WHERE isfinite(x) AND isfinite(y)),
er AS (SELECT min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max FROM ep),
pts AS (
    SELECT ep.*,
        CASE WHEN x_max > x_min THEN (x - x_min) / (x_max - x_min) ELSE 0.0 END AS x_scaled,
        CASE WHEN y_max > y_min THEN (y - y_min) / (y_max - y_min) ELSE 0.0 END AS y_scaled
    FROM ep, er
)
"""


def _grouped_scores_sql(points_cte: str, group: str) -> str:
    """Per-group statistics and scores in DuckDB, a null group kept apart."""
    return f"""
WITH {points_cte},
st AS (
    SELECT {group} AS g, count(*) AS n, avg(x_scaled) AS mean_x, avg(y_scaled) AS mean_y,
           stddev_samp(x_scaled) AS sd_x, stddev_samp(y_scaled) AS sd_y,
           stddev_pop(x_scaled) AS sdp_x, stddev_pop(y_scaled) AS sdp_y,
           max(x_scaled) - min(x_scaled) AS x_range, max(y_scaled) - min(y_scaled) AS y_range
    FROM pts GROUP BY {group}
),
sc AS (
    SELECT p.*,
        CASE WHEN s.x_range > 0 AND s.n > 1 THEN abs(p.x_scaled - s.mean_x) / s.sd_x END AS abs_z_x,
        CASE WHEN s.y_range > 0 AND s.n > 1 THEN abs(p.y_scaled - s.mean_y) / s.sd_y END AS abs_z_y,
        CAST(CASE WHEN (CASE WHEN s.y_range > 0 THEN s.x_range / s.y_range END) > 1.7 THEN 3.0 ELSE 2.28 END
             AS DOUBLE) AS threshold,
        greatest(CASE WHEN s.x_range > 0 THEN abs(p.x_scaled - s.mean_x) / s.sdp_x END,
                 CASE WHEN s.y_range > 0 THEN abs(p.y_scaled - s.mean_y) / s.sdp_y END) AS score
    FROM pts p JOIN st s ON p.{group} IS NOT DISTINCT FROM s.g
)"""


EVENT_TYPE_ZSCORE_OUTLIERS_SQL = (
    _grouped_scores_sql(EVENT_POINTS_CTE, "event_type")
    + """
SELECT event_id, event_type, x, y, abs_z_x, abs_z_y, threshold FROM sc
WHERE abs_z_x > threshold OR abs_z_y > threshold
"""
)

EVENT_BAND_ZSCORE_OUTLIERS_SQL = (
    _grouped_scores_sql(EVENT_POINTS_CTE, "band")
    + """
SELECT event_id, band, x, y, abs_z_x, abs_z_y, threshold FROM sc
WHERE abs_z_x > threshold OR abs_z_y > threshold
"""
)

EMBEDDING_LABEL_ZSCORE_OUTLIERS_SQL = (
    _grouped_scores_sql(EMBEDDING_POINTS_CTE, "label")
    + """
SELECT vec_id, label, x, y, abs_z_x, abs_z_y, threshold FROM sc
WHERE abs_z_x > threshold OR abs_z_y > threshold
"""
)

EVENT_TYPE_MAX_ZSCORE_OUTLIERS_SQL = (
    _grouped_scores_sql(EVENT_POINTS_CTE, "event_type")
    + """
SELECT event_id, event_type, x, y, score FROM sc WHERE score > 2.288
"""
)

EMBEDDING_LABEL_MAX_ZSCORE_OUTLIERS_SQL = (
    _grouped_scores_sql(EMBEDDING_POINTS_CTE, "label")
    + """
SELECT vec_id, label, x, y, score FROM sc WHERE score > 2.288
"""
)
