"""Validation and per-position scaling of N-d feature vectors.

A vector row is well formed when its array is present, as long as its
dataset's declared width, and holds only finite numbers.  Malformed rows are
kept aside with the first failing reason, checked in this order: null,
length, null_element, not_finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.session import bounded_broadcast

REASONS_IN_ORDER = ("null", "length", "null_element", "not_finite")


def vector_reason(features: str = "features", width: str = "feature_dims"):
    """The first reason a vector is malformed, or null when it is well formed."""
    arr = F.col(features)
    has_null = F.exists(arr, lambda v: v.isNull())
    not_finite = F.exists(arr, lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return (
        F.when(arr.isNull(), F.lit("null"))
        .when(F.size(arr) != F.col(width), F.lit("length"))
        .when(has_null, F.lit("null_element"))
        .when(not_finite, F.lit("not_finite"))
    )


def checked_vectors(vectors: DataFrame, datasets: DataFrame) -> DataFrame:
    """Vectors with their dataset's declared width and ``reason`` (null if fine).

    The dataset catalogue is one row per dataset and is broadcast.
    """
    widths = bounded_broadcast(datasets.select("dataset_id", "feature_dims"))
    return vectors.join(widths, "dataset_id", "left").withColumn("reason", vector_reason())


def scale_vectors(good: DataFrame, keys: list[str], features: str = "features", out: str = "scaled") -> DataFrame:
    """Scales every position of well-formed vectors to the unit range of its
    group: ``(v[i] - min_i) / (max_i - min_i)``, 0.0 where max_i = min_i.

    Per-position extremes come from one aggregate over exploded positions and
    are joined back as one array row per group.
    """
    pos = good.select(*keys, F.posexplode(features).alias("i", "v"))
    ext = pos.groupBy(*keys, "i").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    packed = ext.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("i", "lo", "hi"))).alias("ext"))
    joined = good.join(bounded_broadcast(packed), keys)
    scaled = F.zip_with(
        features,
        "ext",
        lambda v, e: F.when(e["hi"] > e["lo"], (v - e["lo"]) / (e["hi"] - e["lo"])).otherwise(F.lit(0.0)),
    )
    return joined.withColumn(out, scaled).drop("ext")
