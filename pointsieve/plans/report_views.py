"""Cross-detector reports: agreement per point, counts per dataset, and the
configured run of each dataset's own detector settings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.operators.clustering import cluster_ordinals, relabel
from pointsieve.operators.density import density_roles
from pointsieve.operators.reconstruction import flag_above_quantile, score_reconstruction
from pointsieve.operators.zscore import score_zscores, shape_statistics
from pointsieve.plans import density_views, point_views, reconstruction_views
from pointsieve.plans.cluster_views import cell_mapping, cell_points
from pointsieve.session import bounded_broadcast
from pointsieve.sources.points import complete_points, distinct_points, read_points
from pointsieve.sources.settings import dataset_settings
from pointsieve.sources.tables import read_table

DS = "dataset_id"


def detector_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Per point flagged by any detector: which detectors flag it, and how many."""
    sets = {
        "by_zscore": point_views.zscore_outliers(spark, base),
        "by_density": density_views.dbscan_outliers(spark, base),
        "by_reconstruction": reconstruction_views.percentile_outliers(spark, base),
    }
    tagged = [df.select("point_id", DS, F.lit(name).alias("detector")) for name, df in sets.items()]
    union = reduce(DataFrame.unionByName, tagged)
    per_point = union.groupBy("point_id", DS).agg(
        *[F.max(F.col("detector") == name).alias(name) for name in sets]
    )
    votes = sum(F.col(name).cast("int") for name in sets)
    return per_point.select("point_id", DS, *sets, votes.alias("votes"))


def dataset_outlier_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogued dataset: rows delivered, distinct and complete points,
    quarantined points, and the outlier count of each detector."""
    datasets = read_table(spark, base, "datasets").select(DS, "name")
    points = read_points(spark, base).select("point_id", DS, "x", "y")
    rows = points.groupBy(DS).agg(F.count(F.lit(1)).alias("rows"))
    distinct = distinct_points(points).groupBy(DS).agg(F.count(F.lit(1)).alias("distinct_points"))
    complete = complete_points(points).groupBy(DS).agg(F.count(F.lit(1)).alias("complete"))
    counts = {
        "zscore": point_views.zscore_outliers(spark, base),
        "density": density_views.dbscan_outliers(spark, base),
        "reconstruction": reconstruction_views.percentile_outliers(spark, base),
    }
    out = datasets
    for part in [rows, distinct, complete] + [
        df.groupBy(DS).agg(F.count(F.lit(1)).alias(name)) for name, df in counts.items()
    ]:
        out = out.join(bounded_broadcast(part), DS, "left")
    filled = ["rows", "distinct_points", "complete", *counts]
    out = out.fillna(0, subset=filled)
    return out.select(
        DS,
        "name",
        *[F.col(c).cast("long").alias(c) for c in ["rows", "distinct_points", "complete"]],
        (F.col("distinct_points") - F.col("complete")).cast("long").alias("quarantined"),
        *[F.col(c).cast("long").alias(c) for c in counts],
    )


def configured_detector_job(spark: SparkSession, base: str) -> DataFrame:
    """For every dataset with its own detector settings, the configured method
    with those settings merged over the defaults, on cells merged down to the
    configured target; one row per flagged point and method."""
    params = read_table(spark, base, "detector_params")
    cells = cell_points(spark, base)
    flagged = []
    for method in ("zscore", "dbscan", "autoencoder"):
        conf = bounded_broadcast(dataset_settings(params, method))
        mine = cells.join(conf.select(DS, "target"), DS)
        clustered = relabel(mine, [DS, "cell"], cell_mapping(mine, "target"))
        keys = [DS, "cluster"]
        if method == "zscore":
            stats = shape_statistics(clustered, keys).join(
                conf.select(DS, "aspect_cutoff", "wide_threshold", "default_threshold"), DS
            )
            scored = score_zscores(
                clustered,
                keys,
                stats=stats,
                cutoff=F.col("aspect_cutoff"),
                wide=F.col("wide_threshold"),
                default=F.col("default_threshold"),
            )
            hits = scored.where("is_outlier")
        elif method == "dbscan":
            ords = cluster_ordinals(clustered, [DS], "cluster").join(conf, DS)
            per_ordinal = F.when(
                F.col("eps_by_ordinal").isNotNull() & (F.size("eps_by_ordinal") > F.col("ordinal")),
                F.try_element_at("eps_by_ordinal", F.col("ordinal") + 1),
            )
            ords = ords.select(DS, "cluster", F.coalesce(per_ordinal, F.col("eps")).alias("eps"), "min_samples")
            roles = density_roles(clustered.join(bounded_broadcast(ords), keys), keys, "x_scaled", "y_scaled")
            hits = roles.where("is_noise")
        else:
            scored = score_reconstruction(clustered, keys).join(conf.select(DS, "quantile"), DS)
            hits = flag_above_quantile(scored, keys, "quantile").where("is_outlier")
        flagged.append(hits.select("point_id", DS, F.lit(method).alias("method"), "cluster"))
    return reduce(DataFrame.unionByName, flagged)
