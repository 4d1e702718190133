"""Cluster summaries, centre distances, ordinals and relabelling.

A cluster is summarised by its size and coordinate sums, a partial aggregate
that combines map-side, so summarising is one pass with a shuffle of at most
(partitions x clusters) rows.  Everything after that works on the summaries,
whose size is bounded by the number of clusters, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.session import bounded_broadcast


def cluster_centroids(df: DataFrame, by: list[str], x: str = "x_scaled", y: str = "y_scaled") -> DataFrame:
    """Per cluster: n, sum_x, sum_y and the member means mean_x, mean_y."""
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sum_x"),
        F.sum(y).alias("sum_y"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
    )
    return agg


def centroid_distances(centroids: DataFrame, group: list[str], key: str) -> DataFrame:
    """Distance between the centres of every pair (a < b) of clusters of a group.

    The pairs are those of the cluster summaries, at most k(k-1)/2 per group.
    """
    left = centroids.select(*group, F.col(key).alias("a"), F.col("mean_x").alias("ax"), F.col("mean_y").alias("ay"))
    right = centroids.select(*group, F.col(key).alias("b"), F.col("mean_x").alias("bx"), F.col("mean_y").alias("by"))
    pairs = left.join(right, on=group).where(F.col("a") < F.col("b"))
    dist = F.sqrt((F.col("ax") - F.col("bx")) ** 2 + (F.col("ay") - F.col("by")) ** 2)
    return pairs.select(*group, "a", "b", dist.alias("distance"))


def closest_pair(distances: DataFrame, group: list[str]) -> DataFrame:
    """The nearest pair per group; a tie goes to the smallest a, then b."""
    best = distances.groupBy(*group).agg(F.min(F.struct("distance", "a", "b")).alias("best"))
    return best.select(*group, "best.a", "best.b", "best.distance")


def cluster_ordinals(labels: DataFrame, group: list[str], key: str, name: str = "ordinal") -> DataFrame:
    """Distinct cluster ids numbered from 0 in ascending order within each group.

    The window runs over the distinct ids only (a handful per group).
    """
    distinct = labels.select(*group, key).distinct()
    w = Window.partitionBy(*group).orderBy(key)
    return distinct.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def relabel(df: DataFrame, keys: list[str], mapping: DataFrame) -> DataFrame:
    """Attach the final cluster of each micro-cluster through a broadcast of the
    mapping, which has one row per micro-cluster."""
    return df.join(bounded_broadcast(mapping), on=keys, how="left")
