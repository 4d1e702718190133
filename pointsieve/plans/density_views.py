"""Density (DBSCAN) queries: neighbour counts, core and noise points, per
dataset, per merged cluster and per event type.

Scaled coordinates are used throughout, so eps = 0.035 is in unit-square
units.  The ``*_SQL`` statements give each result as a plain distance self-join;
the Spark plans never form those pairs (see ``operators.neighbourhood``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.operators.clustering import cluster_ordinals
from pointsieve.operators.components import density_labels
from pointsieve.functions.numbering import expand_weighted, number_weighted
from pointsieve.operators.density import density_roles, position_counts, weighted_positions, radius_counts as count_within
from pointsieve.operators.neighbourhood import rank_distances
from pointsieve.session import bounded_broadcast, cut_lineage
from pointsieve.plans.cluster_views import clustered_cells
from pointsieve.plans.common import SCALED_POINTS_CTE, scaled_point_table
from pointsieve.plans.table_views import EVENT_POINTS_CTE, event_points
from pointsieve.sources.settings import settings_for
from pointsieve.sources.tables import read_table

DS = "dataset_id"
# Default density settings, in scaled units.
EPS = 0.035
MIN_SAMPLES = 57


def _with_defaults(df: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES) -> DataFrame:
    return df.withColumns({"eps": F.lit(eps), "min_samples": F.lit(min_samples)})


def radius_counts(spark: SparkSession, base: str) -> DataFrame:
    """Points of the same dataset within 0.035 (scaled) of each point, itself included."""
    pts = _with_defaults(scaled_point_table(spark, base))
    counted = count_within(pts, [DS], "x_scaled", "y_scaled")
    return counted.select("point_id", DS, "neighbours")


RADIUS_COUNTS_SQL = f"""
WITH {SCALED_POINTS_CTE}
SELECT a.point_id, a.dataset_id, count(*) AS neighbours
FROM scaled a JOIN scaled b ON a.dataset_id = b.dataset_id
 AND sqrt((a.x_scaled - b.x_scaled) * (a.x_scaled - b.x_scaled)
        + (a.y_scaled - b.y_scaled) * (a.y_scaled - b.y_scaled)) <= 0.035
GROUP BY a.point_id, a.dataset_id
"""


def dataset_roles(spark: SparkSession, base: str, slack: float = 0.0) -> DataFrame:
    pts = _with_defaults(scaled_point_table(spark, base))
    return density_roles(pts, [DS], "x_scaled", "y_scaled", slack=slack)


def dbscan_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Density noise of each dataset (eps 0.035, min_samples 57), raw units."""
    return dataset_roles(spark, base).where("is_noise").select("point_id", DS, "x", "y")


def _noise_sql(points_cte: str, table: str, group: str, eps: str, minpts: str, select: str) -> str:
    """Brute-force DuckDB statement of density noise over ``table``."""
    dist = "sqrt((a.x_scaled - b.x_scaled) * (a.x_scaled - b.x_scaled) + (a.y_scaled - b.y_scaled) * (a.y_scaled - b.y_scaled))"
    return f"""
WITH {points_cte},
nb AS (
    SELECT a.rid, count(*) AS neighbours
    FROM {table} a JOIN {table} b ON a.{group} IS NOT DISTINCT FROM b.{group} AND {dist} <= a.{eps}
    GROUP BY a.rid
),
roles AS (SELECT t.*, nb.neighbours >= t.{minpts} AS is_core FROM {table} t JOIN nb USING (rid)),
bordered AS (
    SELECT DISTINCT a.rid FROM roles a JOIN roles b
      ON a.{group} IS NOT DISTINCT FROM b.{group} AND b.is_core AND {dist} <= a.{eps}
    WHERE NOT a.is_core
)
SELECT {select} FROM roles WHERE NOT is_core AND rid NOT IN (SELECT rid FROM bordered)
"""


DBSCAN_OUTLIERS_SQL = _noise_sql(
    SCALED_POINTS_CTE + ", dp AS (SELECT *, point_id AS rid, 0.035 AS eps, 57 AS minpts FROM scaled)",
    "dp",
    "dataset_id",
    "eps",
    "minpts",
    "point_id, dataset_id, x, y",
)


def approx_dbscan_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Density noise with a 1% radius slack: every point that is noise even at
    eps * 1.01 is returned, and nothing that is not noise at eps."""
    return dataset_roles(spark, base, slack=0.01).where("is_noise").select("point_id", DS, "x", "y")


def dbscan_outliers_configured(spark: SparkSession, base: str) -> DataFrame:
    """Density noise with each dataset's own eps and min_samples."""
    params = read_table(spark, base, "detector_params")
    pts = scaled_point_table(spark, base)
    conf = settings_for(pts.select(DS).distinct(), params, "dbscan").select(DS, "eps", "min_samples")
    roles = density_roles(pts.join(bounded_broadcast(conf), DS), [DS], "x_scaled", "y_scaled")
    return roles.where("is_noise").select("point_id", DS, "x", "y", "eps", F.col("min_samples").cast("int"))


DBSCAN_OUTLIERS_CONFIGURED_SQL = _noise_sql(
    SCALED_POINTS_CTE
    + """,
dflt AS (SELECT eps, min_samples FROM detector_params WHERE method = 'dbscan' AND dataset_id IS NULL),
dp AS (
    SELECT s.*, s.point_id AS rid, coalesce(o.eps, d.eps) AS eps, coalesce(o.min_samples, d.min_samples) AS minpts
    FROM scaled s CROSS JOIN dflt d
    LEFT JOIN (SELECT * FROM detector_params WHERE method = 'dbscan' AND dataset_id IS NOT NULL) o USING (dataset_id)
)""",
    "dp",
    "dataset_id",
    "eps",
    "minpts",
    "point_id, dataset_id, x, y, eps, CAST(minpts AS INTEGER) AS min_samples",
)


def cluster_density_input(spark: SparkSession, base: str) -> DataFrame:
    """Points with final merged cluster, its ordinal, and the dataset's density
    settings resolved per ordinal."""
    params = read_table(spark, base, "detector_params")
    pts = clustered_cells(spark, base)
    ords = cluster_ordinals(pts, [DS], "cluster")
    conf = settings_for(ords, params, "dbscan")
    per_ordinal = F.when(
        F.col("eps_by_ordinal").isNotNull() & (F.size("eps_by_ordinal") > F.col("ordinal")),
        F.try_element_at("eps_by_ordinal", F.col("ordinal") + 1),
    )
    conf = conf.select(
        DS, "cluster", "ordinal", F.coalesce(per_ordinal, F.col("eps")).alias("eps"), "min_samples"
    )
    return pts.join(bounded_broadcast(conf), [DS, "cluster"])


def merged_cluster_dbscan_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Density noise within each final merged cluster, with the radius chosen
    per cluster ordinal where the settings give one."""
    roles = density_roles(cluster_density_input(spark, base), [DS, "cluster"], "x_scaled", "y_scaled")
    return roles.where("is_noise").select("point_id", DS, "ordinal", "x", "y", "eps")


def outlier_report(spark: SparkSession, base: str) -> DataFrame:
    """Density outliers per dataset and final cluster ordinal in raw units; a
    cluster without outliers still appears once with null coordinates."""
    pts = _with_defaults(clustered_cells(spark, base))
    roles = density_roles(pts, [DS, "cluster"], "x_scaled", "y_scaled")
    ords = cluster_ordinals(pts, [DS], "cluster")
    noise = roles.where("is_noise").select(DS, "cluster", "point_id", "x", "y")
    counts = noise.groupBy(DS, "cluster").agg(F.count(F.lit(1)).alias("outliers"))
    per_cluster = ords.join(counts, [DS, "cluster"], "left").withColumn(
        "outliers", F.coalesce(F.col("outliers"), F.lit(0)).cast("long")
    )
    return per_cluster.join(noise, [DS, "cluster"], "left").select(DS, "ordinal", "outliers", "point_id", "x", "y")


def _event_groups(df: DataFrame) -> DataFrame:
    """Event type as two non-null keys, so a null type is a group of its own
    under plain equi-joins."""
    return df.withColumns(
        {"type_missing": F.col("event_type").isNull(), "type_key": F.coalesce(F.col("event_type"), F.lit(""))}
    )


EVENT_KEYS = ["type_missing", "type_key"]


def event_dbscan_noise(spark: SparkSession, base: str) -> DataFrame:
    """Density noise among events of each type (eps 0.035, min_samples 57)."""
    pts = _with_defaults(_event_groups(event_points(spark, base)))
    roles = density_roles(pts, EVENT_KEYS, "x_scaled", "y_scaled")
    return roles.where("is_noise").select("event_id", "event_type", "x", "y")


EVENT_DBSCAN_NOISE_SQL = _noise_sql(
    EVENT_POINTS_CTE + ", dp AS (SELECT *, row_number() OVER () AS rid, 0.035 AS eps, 57 AS minpts FROM pts)",
    "dp",
    "event_type",
    "eps",
    "minpts",
    "event_id, event_type, x, y",
)


def event_neighbour_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Ordered same-type event pairs within 0.035 (scaled), self pairs included."""
    pts = _with_defaults(_event_groups(event_points(spark, base)))
    pos = cut_lineage(weighted_positions(pts, EVENT_KEYS, "x_scaled", "y_scaled", ["eps"]))
    pairs = F.sum(F.col("w") * F.col("neighbours")).cast("long")
    return position_counts(pos, EVENT_KEYS).agg(pairs.alias("pairs"))


EVENT_NEIGHBOUR_PAIRS_SQL = f"""
WITH {EVENT_POINTS_CTE}
SELECT count(*) AS pairs FROM pts a JOIN pts b ON a.event_type IS NOT DISTINCT FROM b.event_type
 AND sqrt((a.x_scaled - b.x_scaled) * (a.x_scaled - b.x_scaled)
        + (a.y_scaled - b.y_scaled) * (a.y_scaled - b.y_scaled)) <= 0.035
"""


def dbscan_labels(spark: SparkSession, base: str) -> DataFrame:
    """Density role (core, border, noise) and component of every point within
    its dataset (eps 0.035, min_samples 57); components are named by their
    smallest core point id, noise is -1."""
    pts = _with_defaults(scaled_point_table(spark, base))
    labelled = density_labels(pts, [DS], "x_scaled", "y_scaled", "point_id")
    return labelled.select("point_id", DS, "role", "component")


def density_component_summary(spark: SparkSession, base: str) -> DataFrame:
    """Core and border points of every density component per dataset."""
    labels = dbscan_labels(spark, base).where(F.col("component") != -1)
    return labels.groupBy(DS, "component").agg(
        F.sum((F.col("role") == "core").cast("long")).alias("cores"),
        F.sum((F.col("role") == "border").cast("long")).alias("borders"),
    )


def _sorted_curve(weighted: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Distances of weighted positions, ascending and numbered 1..n per dataset, one
    row per point.  Positions are numbered with a distributed weighted rank, and
    repeated ones are expanded to their points in bounded chunks."""
    rows = expand_weighted(number_weighted(weighted, [DS], ["distance", "x", "y"], "w"), "w", "start")
    return rows.select(DS, *extra, F.col("position").cast("long").alias("position"), "distance")


def k_distance_curve(spark: SparkSession, base: str, rank: int = 1) -> DataFrame:
    """Sorted distances from each point to its ``rank``-th nearest other point in its
    dataset, numbered 1..n per dataset: the curve used to choose eps.

    Other points at the same position count, each at distance 0.  Datasets with
    too few points are left out.
    """
    pts = scaled_point_table(spark, base)
    pos = cut_lineage(weighted_positions(pts, [DS], "x_scaled", "y_scaled"))
    return _sorted_curve(rank_distances(pos.withColumn("wanted", F.lit(rank + 1)), [DS], "wanted"))


def core_distance_curve(spark: SparkSession, base: str) -> DataFrame:
    """Sorted radii at which each point becomes a core point under its dataset's own
    ``min_samples``: the share of the curve below a radius is the share of core
    points that this radius gives."""
    pts = scaled_point_table(spark, base)
    conf = settings_for(pts.select(DS).distinct(), read_table(spark, base, "detector_params"), "dbscan")
    conf = bounded_broadcast(conf.select(DS, F.col("min_samples").cast("int").alias("min_samples")))
    pos = weighted_positions(pts, [DS], "x_scaled", "y_scaled").join(conf, DS)
    found = rank_distances(cut_lineage(pos), [DS], "min_samples").join(conf, DS)
    return _sorted_curve(found, ["min_samples"]).select(DS, "min_samples", "position", "distance")


def cluster_density_labels(spark: SparkSession, base: str) -> DataFrame:
    """Density role and component of every point within its final merged
    cluster (eps 0.035, min_samples 57), with the cluster's ordinal."""
    pts = _with_defaults(clustered_cells(spark, base))
    ords = cluster_ordinals(pts, [DS], "cluster")
    labelled = density_labels(pts, [DS, "cluster"], "x_scaled", "y_scaled", "point_id")
    return labelled.join(bounded_broadcast(ords), [DS, "cluster"]).select(
        "point_id", DS, "cluster", "ordinal", "role", "component"
    )
