"""The end-to-end outlier jobs, one per detector, run for all datasets at once.

Each job reads typed points with an explicit schema, drops incomplete and
redelivered rows, scales every dataset to the unit square, over-clusters it
with k-means (seeded), merges the micro-clusters down to five by centroid
linkage, judges every point within its final cluster, and writes its tables
under the output folder:

* z-score job: ranges, micro-to-final mapping, every scored point
  (partitioned by dataset) and the outliers in original units;
* density job: every point with its cluster ordinal and noise mark
  (partitioned by dataset) and the per-cluster outlier report;
* reconstruction job: one model per cluster (centre and direction) and every
  scored point (partitioned by dataset).

Partitioned writes sort within the existing partitions instead of shuffling
by dataset, so the hot dataset is written by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.scaling import column_ranges, minmax_scale
from pointsieve.operators.clustering import cluster_ordinals, relabel
from pointsieve.operators.density import density_roles
from pointsieve.operators.reconstruction import flag_above_quantile, line_models, score_reconstruction
from pointsieve.operators.zscore import score_zscores
from pointsieve.plans.cluster_views import DENSITY_K, ZSCORE_K, merge_micro_clusters, micro_clusters
from pointsieve.plans.common import complete_point_table, dataset_ranges, scale_points
from pointsieve.plans.density_views import EPS, MIN_SAMPLES
from pointsieve.session import bounded_broadcast, cut_lineage, output_root, stored
from pointsieve.sources.lines import parsed_lines, read_csv_positional
from pointsieve.sources.store import publish
from pointsieve.sources.tables import read_table

DS = "dataset_id"
SEED = 42
MICRO = ["micro_cluster", "micro_cx", "micro_cy"]


def _write_partitioned(df: DataFrame, path: str, key: str) -> DataFrame:
    return publish(df.sparkSession, path, df, partition_by=key)


def clustered_points(spark: SparkSession, base: str, k: int, seed: int = SEED):
    """``(ranges, mapping, points)``: per-dataset ranges, the micro-to-final
    cluster mapping, and every complete scaled point with its micro-cluster,
    model centre and final cluster."""
    complete = complete_point_table(spark, base)
    ranges = dataset_ranges(complete)
    scaled = scale_points(complete, ranges)
    labelled, summaries = micro_clusters(scaled, k, init="parallel", seed=seed)
    mapping = merge_micro_clusters(summaries)
    return ranges, mapping, relabel(labelled, [DS, "micro_cluster"], mapping)


def zscore_outlier_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean, scale, k-means (k = 150), merge to five, shape-aware z-scores."""
    root = f"{output_root(spark)}/zscore_job"
    ranges, mapping, clustered = clustered_points(spark, base, ZSCORE_K)
    publish(spark, f"{root}/ranges", ranges)
    publish(spark, f"{root}/cluster_mapping", mapping)
    scored = score_zscores(clustered, [DS, "cluster"]).select(
        "point_id", DS, "x", "y", "x_scaled", "y_scaled", *MICRO, "cluster", "abs_z_x", "abs_z_y", "threshold", "is_outlier"
    )
    written = _write_partitioned(scored, f"{root}/points", DS)
    publish(spark, f"{root}/outliers", written.where("is_outlier").select("point_id", DS, "cluster", "x", "y"))
    return written


def dbscan_outlier_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean, scale, k-means (k = 100), merge to five, density noise per cluster."""
    root = f"{output_root(spark)}/dbscan_job"
    _, _, clustered = clustered_points(spark, base, DENSITY_K)
    ords = cluster_ordinals(clustered, [DS], "cluster")
    pts = clustered.join(bounded_broadcast(ords), [DS, "cluster"]).withColumns(
        {"eps": F.lit(EPS), "min_samples": F.lit(MIN_SAMPLES)}
    )
    roles = density_roles(pts, [DS, "cluster"], "x_scaled", "y_scaled")
    marked = roles.select("point_id", DS, "x", "y", *MICRO, "cluster", "ordinal", F.col("is_noise").alias("is_outlier"))
    written = _write_partitioned(marked, f"{root}/points", DS)
    noise = written.where("is_outlier").select(DS, "ordinal", "point_id", "x", "y")
    counts = noise.groupBy(DS, "ordinal").agg(F.count(F.lit(1)).alias("outliers"))
    report = (
        written.select(DS, "ordinal")
        .distinct()
        .join(counts, [DS, "ordinal"], "left")
        .withColumn("outliers", F.coalesce("outliers", F.lit(0)).cast("long"))
        .join(noise, [DS, "ordinal"], "left")
        .select(DS, "ordinal", "outliers", "point_id", "x", "y")
    )
    publish(spark, f"{root}/outlier_report", report)
    return written


def autoencoder_outlier_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean, scale, k-means (k = 100), merge to five, one rank-one linear
    autoencoder per cluster, top 0.1% of error flagged."""
    root = f"{output_root(spark)}/autoencoder_job"
    keys = [DS, "cluster"]
    _, _, clustered = clustered_points(spark, base, DENSITY_K)
    models = line_models(clustered, keys)
    models = publish(
        spark,
        f"{root}/models",
        models.select(*keys, "n", "mean_x", "mean_y", "theta", F.cos("theta").alias("dx"), F.sin("theta").alias("dy")),
    )
    scored = flag_above_quantile(score_reconstruction(clustered, keys, models=models), keys)
    out = scored.select(
        "point_id", DS, "x_scaled", "y_scaled", *MICRO, "cluster", "error", "threshold", "is_outlier"
    )
    return _write_partitioned(out, f"{root}/points", DS)


def file_zscore_outlier_job(spark: SparkSession, base: str) -> DataFrame:
    """The command-line run on raw files: every file alone, headerless, rows
    with both numbers kept, scaled per file, k-means (k = 150), merged to
    five, z-score outliers written to a folder per file."""
    root = f"{output_root(spark)}/file_zscore_job"
    lines = read_table(spark, base, "point_lines").where(F.col("line") != "")
    rows = parsed_lines(lines).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    flagged = file_outliers(stored(rows.select("line_id", "file_id", "x", "y"), "file-rows"))
    return _write_partitioned(flagged, f"{root}/outliers", "file_id")


def csv_zscore_outliers(spark: SparkSession, path: str) -> DataFrame:
    """Z-score outliers of a headerless CSV file, or of a folder of them taken as
    one dataset: ``x``, ``y`` and the cluster that each was judged in.

    The first two columns are x and y; lines without two finite numbers are left
    out.
    """
    finite = [F.abs(c) < F.lit(float("inf")) for c in ("x", "y")]
    rows = read_csv_positional(spark, path).where(finite[0] & finite[1])
    rows = cut_lineage(rows.select(F.monotonically_increasing_id().alias("line_id"), F.lit(0).cast("long").alias("file_id"), "x", "y"))
    return file_outliers(rows).select("x", "y", "cluster")


def file_outliers(rows: DataFrame) -> DataFrame:
    """Z-score outliers of each file's complete rows (``line_id``, ``file_id``,
    ``x``, ``y``)."""
    ranges = column_ranges(rows, ["file_id"], ["x", "y"])
    scaled = minmax_scale(rows, ["file_id"], ["x", "y"], ranges=ranges)
    labelled, summaries = micro_clusters(scaled, ZSCORE_K, init="parallel", seed=SEED, group="file_id", id_col="line_id")
    mapping = merge_micro_clusters(summaries, group="file_id")
    clustered = relabel(labelled, ["file_id", "micro_cluster"], mapping)
    scored = score_zscores(clustered, ["file_id", "cluster"])
    return scored.where("is_outlier").select("line_id", "file_id", "x", "y", *MICRO, "cluster")
