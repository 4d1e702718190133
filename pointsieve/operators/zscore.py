"""Per-cluster z-score detectors.

The statistics of a cluster (size, means, deviations, extent) are one
``groupBy`` with map-side partial aggregation; the per-cluster rows are joined
back to the points with a checked broadcast.  No window over the point table
is used, so a hot cluster never lands in a single task.

Two rules are offered:

* shape-aware: sample deviations, a limit chosen from the cluster's aspect
  ratio (x extent over y extent), and a point flagged when either axis
  exceeds it strictly;
* fixed: the largest population z-score across axes against one limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.session import bounded_broadcast, join_on

# Limits of the shape-aware rule: clusters wider than tall by more than the
# cutoff get the wide limit, all others the default limit.
ASPECT_CUTOFF = 1.7
WIDE_THRESHOLD = 3.0
DEFAULT_THRESHOLD = 2.28
# Limit of the fixed rule on the largest population z-score.
MAX_Z_THRESHOLD = 2.288


def _num(v: float | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def shape_statistics(df: DataFrame, by: list[str], x: str = "x_scaled", y: str = "y_scaled") -> DataFrame:
    """One row per group: n, means, sample and population deviations, extents
    and aspect ratio (x extent over y extent, null when the y extent is 0)."""
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.stddev_samp(x).alias("sd_x"),
        F.stddev_samp(y).alias("sd_y"),
        F.stddev_pop(x).alias("sdp_x"),
        F.stddev_pop(y).alias("sdp_y"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        F.min(y).alias("min_y"),
        F.max(y).alias("max_y"),
    )
    return stats.withColumns(
        {
            "x_range": F.col("max_x") - F.col("min_x"),
            "y_range": F.col("max_y") - F.col("min_y"),
        }
    ).withColumn(
        "aspect",
        F.when(F.col("y_range") > 0, F.try_divide(F.col("x_range"), F.col("y_range"))),
    )


def adaptive_threshold(
    aspect: Column,
    cutoff: float | Column = ASPECT_CUTOFF,
    wide: float | Column = WIDE_THRESHOLD,
    default: float | Column = DEFAULT_THRESHOLD,
) -> Column:
    """The wide limit when aspect > cutoff (strict), else the default limit,
    also for a null aspect."""
    return F.when(aspect > _num(cutoff), _num(wide)).otherwise(_num(default))


def score_zscores(
    df: DataFrame,
    by: list[str],
    x: str = "x_scaled",
    y: str = "y_scaled",
    stats: DataFrame | None = None,
    cutoff: float | Column = ASPECT_CUTOFF,
    wide: float | Column = WIDE_THRESHOLD,
    default: float | Column = DEFAULT_THRESHOLD,
    null_safe: bool = False,
) -> DataFrame:
    """Every row with its cluster statistics, signed and absolute z-scores per
    axis, the cluster's limit and ``is_outlier``.

    ``stats`` may carry extra per-group columns (such as per-dataset settings)
    that ``cutoff``, ``wide`` and ``default`` refer to.
    """
    if stats is None:
        stats = shape_statistics(df, by, x, y)
    stats = stats.withColumn("threshold", adaptive_threshold(F.col("aspect"), cutoff, wide, default))
    joined = join_on(df, bounded_broadcast(stats), by, null_safe=null_safe)
    flat_x = (F.col("max_x") > F.col("min_x")) & (F.col("n") > 1)
    flat_y = (F.col("max_y") > F.col("min_y")) & (F.col("n") > 1)
    scored = joined.withColumns(
        {
            "z_x": F.when(flat_x, F.try_divide(F.col(x) - F.col("mean_x"), F.col("sd_x"))),
            "z_y": F.when(flat_y, F.try_divide(F.col(y) - F.col("mean_y"), F.col("sd_y"))),
        }
    ).withColumns({"abs_z_x": F.abs(F.col("z_x")), "abs_z_y": F.abs(F.col("z_y"))})
    flag = (F.col("abs_z_x") > F.col("threshold")) | (F.col("abs_z_y") > F.col("threshold"))
    return scored.withColumn("is_outlier", F.coalesce(flag, F.lit(False)))


def score_max_zscore(
    df: DataFrame,
    by: list[str],
    x: str = "x_scaled",
    y: str = "y_scaled",
    threshold: float = MAX_Z_THRESHOLD,
    null_safe: bool = False,
) -> DataFrame:
    """Every row with ``score``, the larger absolute population z-score of its
    two axes (an axis with zero deviation is ignored; null when both are), and
    ``is_outlier`` when score > threshold strictly."""
    stats = shape_statistics(df, by, x, y).select(
        *by, "n", "mean_x", "mean_y", "sdp_x", "sdp_y", "min_x", "max_x", "min_y", "max_y"
    )
    joined = join_on(df, bounded_broadcast(stats), by, null_safe=null_safe)
    zx = F.when(F.col("max_x") > F.col("min_x"), F.abs(F.try_divide(F.col(x) - F.col("mean_x"), F.col("sdp_x"))))
    zy = F.when(F.col("max_y") > F.col("min_y"), F.abs(F.try_divide(F.col(y) - F.col("mean_y"), F.col("sdp_y"))))
    scored = joined.withColumn("score", F.greatest(zx, zy))
    return scored.withColumn("is_outlier", F.coalesce(F.col("score") > F.lit(threshold), F.lit(False)))
