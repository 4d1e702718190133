"""Corrections applied to the stored point table, and re-scoring after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointsieve.functions.numeric import is_finite
from pointsieve.operators.corrections import current_points, merge_corrections, stored_points
from pointsieve.operators.zscore import score_zscores
from pointsieve.plans.common import scale_points, with_quadrants
from pointsieve.plans.point_views import QUADRANT, QUADRANT_SCORES_CTE
from pointsieve.session import output_root, scratch_path
from pointsieve.sources.points import distinct_points, read_points
from pointsieve.sources.store import VersionedTable, publish
from pointsieve.sources.tables import read_table


def corrected_store(spark: SparkSession, base: str) -> VersionedTable:
    """A stored point table seeded from the points and merged with every
    correction; each step is a committed version."""
    store = VersionedTable(spark, scratch_path(spark, "point_table"))
    points = distinct_points(read_points(spark, base).select("point_id", "dataset_id", "x", "y"))
    store.write(stored_points(points))
    store.write(merge_corrections(store.read(), read_table(spark, base, "point_corrections")))
    return store


def corrections_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The current points after all corrections: upserts applied, deletes gone."""
    return current_points(corrected_store(spark, base).read())


CORRECTIONS_UPSERT_SQL = """
WITH p AS (SELECT DISTINCT point_id, dataset_id, x, y FROM points),
c AS (
    SELECT *, lower(trim(op)) AS o,
           row_number() OVER (PARTITION BY point_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
    FROM point_corrections
),
l AS (SELECT * FROM c WHERE rn = 1)
SELECT coalesce(p.point_id, l.point_id) AS point_id,
       CASE WHEN l.o = 'upsert' THEN l.dataset_id ELSE p.dataset_id END AS dataset_id,
       CASE WHEN l.o = 'upsert' THEN l.x ELSE p.x END AS x,
       CASE WHEN l.o = 'upsert' THEN l.y ELSE p.y END AS y,
       l.correction_id AS last_correction_id
FROM p FULL OUTER JOIN l ON p.point_id = l.point_id
WHERE l.o IS NULL OR l.o <> 'delete'
"""


def rescore_after_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Quadrant z-score outliers of the corrected points; the stored outlier
    table is replaced with the new result."""
    live = current_points(corrected_store(spark, base).read())
    complete = live.where(is_finite("x") & is_finite("y")).select("point_id", "dataset_id", "x", "y")
    scored = score_zscores(with_quadrants(scale_points(complete)), QUADRANT)
    outliers = scored.where("is_outlier").select(
        "point_id", *QUADRANT, "x", "y", "abs_z_x", "abs_z_y", "threshold"
    )
    return publish(spark, f"{output_root(spark)}/rescored_zscore_outliers", outliers)


RESCORE_AFTER_CORRECTIONS_SQL = (
    "WITH corrected AS ("
    + CORRECTIONS_UPSERT_SQL
    + "), "
    + QUADRANT_SCORES_CTE.replace("FROM points", "FROM corrected", 1).lstrip()
    + """,
flagged AS (SELECT *, CASE WHEN aspect > 1.7 THEN 3.0 ELSE 2.28 END::DOUBLE AS threshold FROM qscores)
SELECT point_id, dataset_id, quadrant, x, y, abs(z_x) AS abs_z_x, abs(z_y) AS abs_z_y, threshold
FROM flagged WHERE abs(z_x) > threshold OR abs(z_y) > threshold
"""
)
