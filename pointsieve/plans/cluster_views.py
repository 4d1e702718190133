"""Micro-clusters, their merging into final clusters, and reproducible k-means.

Two kinds of micro-clusters feed the same merge:

* stand-in cells, the 10 x 10 grid of each dataset's scaled plane, which make
  the merge deterministic and cheap;
* k-means clusters (k = 150 or 100), as the detector jobs use.

Only per-cluster summaries (n and coordinate sums) reach the merge, so its
cost depends on k, not on the number of points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.numeric import unit_unscale
from pointsieve.operators.clustering import (
    centroid_distances,
    closest_pair,
    cluster_centroids,
    cluster_ordinals,
    relabel,
)
from pointsieve.operators.kmeans import assign_nearest, initial_centers, lloyd
from pointsieve.operators.merging import merge_clusters, merge_steps
from pointsieve.operators.zscore import adaptive_threshold, score_zscores, shape_statistics
from pointsieve.plans.common import SCALED_POINTS_CTE, complete_point_table, dataset_ranges, scale_points, with_cells
from pointsieve.session import bounded_broadcast, cut_lineage, output_root
from pointsieve.sources.settings import settings_for
from pointsieve.sources.store import publish
from pointsieve.sources.tables import read_table

DS = "dataset_id"
TARGET_CLUSTERS = 5
ZSCORE_K = 150
DENSITY_K = 100


def cell_points(spark: SparkSession, base: str) -> DataFrame:
    """Scaled complete points with their stand-in cell."""
    return with_cells(scale_points(complete_point_table(spark, base)))


def cell_summaries(cells: DataFrame) -> DataFrame:
    return cluster_centroids(cells, [DS, "cell"])


def cell_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Size and mean scaled position of each non-empty cell per dataset."""
    return cell_summaries(cell_points(spark, base)).select(DS, "cell", "n", "sum_x", "sum_y", "mean_x", "mean_y")


CELL_CENTROIDS_SQL = f"""
WITH {SCALED_POINTS_CTE}
SELECT dataset_id, cell, count(*) AS n, sum(x_scaled) AS sum_x, sum(y_scaled) AS sum_y,
       avg(x_scaled) AS mean_x, avg(y_scaled) AS mean_y
FROM cells GROUP BY dataset_id, cell
"""


def cell_distances(spark: SparkSession, base: str) -> DataFrame:
    """Distance between the centres of every pair of non-empty cells of a dataset."""
    return centroid_distances(cell_summaries(cell_points(spark, base)), [DS], "cell")


CELL_DISTANCES_SQL = f"""
WITH {SCALED_POINTS_CTE},
cc AS (SELECT dataset_id, cell, avg(x_scaled) AS mx, avg(y_scaled) AS my FROM cells GROUP BY dataset_id, cell)
SELECT a.dataset_id, a.cell AS a, b.cell AS b, sqrt((a.mx - b.mx) ^ 2 + (a.my - b.my) ^ 2) AS distance
FROM cc a JOIN cc b ON a.dataset_id = b.dataset_id AND a.cell < b.cell
"""


def closest_cell_pair(spark: SparkSession, base: str) -> DataFrame:
    """The two nearest cells of each dataset, the pair merged first."""
    return closest_pair(cell_distances(spark, base), [DS])


CLOSEST_CELL_PAIR_SQL = f"""
WITH d AS ({CELL_DISTANCES_SQL})
SELECT dataset_id, a, b, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY distance, a, b) AS rn FROM d
) WHERE rn = 1
"""


def cell_ordinals(spark: SparkSession, base: str) -> DataFrame:
    """Each dataset's non-empty cells numbered from 0 in ascending order."""
    return cluster_ordinals(cell_points(spark, base), [DS], "cell")


CELL_ORDINALS_SQL = f"""
WITH {SCALED_POINTS_CTE}
SELECT dataset_id, cell, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY cell) - 1 AS INTEGER) AS ordinal
FROM (SELECT DISTINCT dataset_id, cell FROM cells)
"""


def minmax_unscale_centres(spark: SparkSession, base: str) -> DataFrame:
    """Cell centres computed in scaled units, brought back to original units."""
    complete = complete_point_table(spark, base)
    ranges = dataset_ranges(complete)
    cells = with_cells(scale_points(complete, ranges))
    cent = cell_summaries(cells)
    joined = cent.join(bounded_broadcast(ranges.drop("n")), DS)
    return joined.select(
        DS,
        "cell",
        "n",
        unit_unscale(F.col("mean_x"), F.col("x_min"), F.col("x_max")).alias("cx"),
        unit_unscale(F.col("mean_y"), F.col("y_min"), F.col("y_max")).alias("cy"),
    )


MINMAX_UNSCALE_CENTRES_SQL = f"""
WITH {SCALED_POINTS_CTE}
SELECT c.dataset_id, c.cell, count(*) AS n,
       avg(c.x_scaled) * (r.x_max - r.x_min) + r.x_min AS cx,
       avg(c.y_scaled) * (r.y_max - r.y_min) + r.y_min AS cy
FROM cells c JOIN ranges r USING (dataset_id)
GROUP BY c.dataset_id, c.cell, r.x_min, r.x_max, r.y_min, r.y_max
"""


def cell_mapping(cells: DataFrame, target: int | str = TARGET_CLUSTERS) -> DataFrame:
    """(dataset_id, cell, cluster): cells merged by centroid linkage."""
    summaries = cell_summaries(cells)
    if isinstance(target, str):
        summaries = summaries.join(cells.select(DS, target).distinct(), DS)
    return merge_clusters(summaries, DS, "cell", target)


def merge_cells(spark: SparkSession, base: str) -> DataFrame:
    """Each dataset's cells agglomerated down to five final clusters."""
    return cell_mapping(cell_points(spark, base))


def merge_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Every merge step per dataset: survivor, absorbed label, distance, size."""
    return merge_steps(cell_summaries(cell_points(spark, base)), DS, "cell", TARGET_CLUSTERS)


def clustered_cells(spark: SparkSession, base: str) -> DataFrame:
    """Scaled points with cell and final merged cluster."""
    cells = cell_points(spark, base)
    return relabel(cells, [DS, "cell"], cell_mapping(cells))


def relabel_points(spark: SparkSession, base: str) -> DataFrame:
    """Each point's cell replaced by the final cluster that cell merged into."""
    return clustered_cells(spark, base).select("point_id", DS, "cell", "cluster")


def cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    """Size, centre, spread, extent, aspect ratio and z-score limit of every
    final merged cluster."""
    stats = shape_statistics(clustered_cells(spark, base), [DS, "cluster"])
    return stats.select(
        DS,
        "cluster",
        "n",
        "mean_x",
        "mean_y",
        "sd_x",
        "sd_y",
        "x_range",
        "y_range",
        "aspect",
        adaptive_threshold(F.col("aspect")).alias("threshold"),
    )


def cell_merged_scores(spark: SparkSession, base: str) -> DataFrame:
    return score_zscores(clustered_cells(spark, base), [DS, "cluster"])


def cell_merged_zscore_outliers(spark: SparkSession, base: str) -> DataFrame:
    """End-to-end deterministic z-score detection over merged cell clusters."""
    scored = cell_merged_scores(spark, base)
    return scored.where("is_outlier").select(
        "point_id", DS, "cluster", "x", "y", "abs_z_x", "abs_z_y", "threshold"
    )


def merged_cluster_centres(spark: SparkSession, base: str) -> DataFrame:
    """Centre and size of every final cluster, in scaled and original units,
    numbered by ordinal."""
    complete = complete_point_table(spark, base)
    ranges = dataset_ranges(complete)
    cells = with_cells(scale_points(complete, ranges))
    clustered = relabel(cells, [DS, "cell"], cell_mapping(cells))
    cent = cluster_centroids(clustered, [DS, "cluster"])
    ords = cluster_ordinals(cent, [DS], "cluster")
    out = cent.join(ords, [DS, "cluster"]).join(bounded_broadcast(ranges.drop("n")), DS)
    return out.select(
        DS,
        "cluster",
        "ordinal",
        "n",
        F.col("mean_x").alias("cx_scaled"),
        F.col("mean_y").alias("cy_scaled"),
        unit_unscale(F.col("mean_x"), F.col("x_min"), F.col("x_max")).alias("cx"),
        unit_unscale(F.col("mean_y"), F.col("y_min"), F.col("y_max")).alias("cy"),
    )


def labelled_points_export(spark: SparkSession, base: str) -> DataFrame:
    """Every point with its final cluster and z-score outlier mark, written as
    a table partitioned by dataset; each run commits a new version that
    replaces every dataset's partition for readers."""
    scored = cell_merged_scores(spark, base).select(
        "point_id", DS, "x", "y", "x_scaled", "y_scaled", "cluster", "is_outlier"
    )
    return publish(spark, f"{output_root(spark)}/labelled_points", scored, partition_by=DS)


# ---------------------------------------------------------------- k-means


def feature_points(spark: SparkSession, base: str) -> DataFrame:
    """Scaled complete points with ``features = [x_scaled, y_scaled]``."""
    s = scale_points(complete_point_table(spark, base))
    return s.withColumn("features", F.array("x_scaled", "y_scaled"))


def kmeans_lloyd_first_k(spark: SparkSession, base: str) -> DataFrame:
    """Reproducible k-means (k = 150) per dataset from the first k distinct
    positions, twenty rounds."""
    centers, _ = lloyd(feature_points(spark, base), DS, "point_id", ZSCORE_K)
    return centers.select(
        DS, "center_index", F.col("center")[0].alias("cx"), F.col("center")[1].alias("cy"), "n"
    )


def kmeans_assign_first_k(spark: SparkSession, base: str) -> DataFrame:
    """Every point labelled with its nearest of the first 100 distinct positions."""
    pts = feature_points(spark, base)
    centers = initial_centers(pts, DS, "point_id", DENSITY_K)
    assigned = assign_nearest(pts.select(DS, "point_id", "features"), centers, DS)
    return assigned.select("point_id", DS, "center_index", F.sqrt("sq_distance").alias("distance"))


KMEANS_ASSIGN_FIRST_K_SQL = f"""
WITH {SCALED_POINTS_CTE},
pos AS (SELECT dataset_id, x_scaled, y_scaled, min(point_id) AS first_id FROM scaled GROUP BY ALL),
ctr AS (
    SELECT dataset_id, x_scaled AS cx, y_scaled AS cy,
           CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY first_id) - 1 AS INTEGER) AS center_index
    FROM pos QUALIFY center_index < 100
),
d AS (
    SELECT s.point_id, s.dataset_id, c.center_index,
           (s.x_scaled - c.cx) * (s.x_scaled - c.cx) + (s.y_scaled - c.cy) * (s.y_scaled - c.cy) AS d2
    FROM scaled s JOIN ctr c USING (dataset_id)
)
SELECT point_id, dataset_id, arg_min(center_index, (d2, center_index)) AS center_index, sqrt(min(d2)) AS distance
FROM d GROUP BY point_id, dataset_id
"""


def micro_clusters(
    points: DataFrame,
    k: int | str,
    init: str = "first_k",
    seed: int = 42,
    group: str = DS,
    id_col: str = "point_id",
) -> tuple[DataFrame, DataFrame]:
    """k-means micro-clusters of scaled points per group (dataset or file).

    Returns ``(labelled, summaries)``: every point with ``micro_cluster``,
    ``micro_cx`` and ``micro_cy`` (its model centre), and per non-empty
    micro-cluster its n, member coordinate sums and model centre.
    """
    pts = points.withColumn("features", F.array("x_scaled", "y_scaled"))
    centers, assigned = lloyd(pts, group, id_col, k, init=init, seed=seed)
    model = centers.select(
        group, "center_index", F.col("center")[0].alias("micro_cx"), F.col("center")[1].alias("micro_cy")
    )
    labelled = assigned.drop("features", "sq_distance").join(bounded_broadcast(model), [group, "center_index"])
    # Merging, relabelling and scoring all read the labels.
    labelled = cut_lineage(labelled.withColumnRenamed("center_index", "micro_cluster"))
    summaries = cluster_centroids(labelled, [group, "micro_cluster", "micro_cx", "micro_cy"]).select(
        group, "micro_cluster", "micro_cx", "micro_cy", "n", "sum_x", "sum_y"
    )
    return labelled, summaries


def merge_micro_clusters(summaries: DataFrame, target: int | str = TARGET_CLUSTERS, group: str = DS) -> DataFrame:
    """Mapping (group, micro_cluster, cluster), starting from model-centre
    distances."""
    return merge_clusters(summaries, group, "micro_cluster", target, centers=("micro_cx", "micro_cy"))


def kmeans_merge_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Reproducible k-means clusters merged down to five per dataset."""
    s = scale_points(complete_point_table(spark, base))
    _, summaries = micro_clusters(s, ZSCORE_K)
    mapping = merge_micro_clusters(summaries)
    return mapping.select(DS, F.col("micro_cluster").alias("center_index"), "cluster")


def kmeans_fit_seeded(spark: SparkSession, base: str) -> DataFrame:
    """Seeded k-means per dataset with the k and random state of its z-score
    settings (150 and 42 by default), from centres spread by scalable k-means++."""
    params = read_table(spark, base, "detector_params")
    s = scale_points(complete_point_table(spark, base))
    groups = settings_for(s.select(DS).distinct(), params, "zscore").select(DS, "k", "random_state")
    seeds = [r[0] for r in groups.select("random_state").distinct().collect()]
    out = None
    for seed in seeds or [0]:  # without datasets one fit gives the empty table
        part = s.join(groups.where(F.col("random_state") == seed), DS, "left_semi").join(groups.select(DS, "k"), DS)
        pts = part.withColumn("features", F.array("x_scaled", "y_scaled"))
        centers, _ = lloyd(pts, DS, "point_id", "k", init="parallel", seed=int(seed))
        out = centers if out is None else out.unionByName(centers)
    return out.select(DS, "center_index", F.col("center")[0].alias("cx"), F.col("center")[1].alias("cy"), "n")


def kmeans_parallel_init(spark: SparkSession, base: str) -> DataFrame:
    """How much the choice of initial centres matters: per dataset, k-means from
    centres spread by scalable k-means++, from random and from the first distinct
    positions, with the summed squared distances before and after its rounds."""
    pts = cut_lineage(feature_points(spark, base).select(DS, "point_id", "features"))
    inits = ["parallel", "random", "first_k"]

    def named(rows: DataFrame, init: str) -> DataFrame:
        return rows.withColumns({"start": F.lit(init), "run": F.concat_ws(":", F.lit(init), DS)})

    starts = [named(initial_centers(pts, DS, "point_id", ZSCORE_K, init), init) for init in inits]
    starts = cut_lineage(reduce(DataFrame.unionByName, starts))
    # The three starts of a dataset are groups of their own, fitted in the same passes.
    runs = reduce(DataFrame.unionByName, [named(pts, init) for init in inits]).select("run", "point_id", "features")
    first = starts.select("run", "center_index", "center")
    before = assign_nearest(runs, first, "run").groupBy("run").agg(F.sum("sq_distance").alias("start_cost"))
    centers, assigned = lloyd(runs, "run", "point_id", ZSCORE_K, start=first)
    after = assigned.groupBy("run").agg(F.sum("sq_distance").alias("cost"))
    moved = centers.select("run", "center_index", F.col("center").alias("moved"))
    listed = F.array_sort(F.collect_list(F.struct("center_index", "center", "moved")))
    fits = starts.join(moved, ["run", "center_index"]).groupBy(DS, "start", "run").agg(listed.alias("c"))
    return fits.join(before, "run").join(after, "run").select(
        DS, "start", F.size("c").alias("k"), F.col("c.center").alias("start_centres"), F.col("c.moved").alias("centres"), "start_cost", "cost"
    )
