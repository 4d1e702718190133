"""DBSCAN density roles on Spark: neighbour counts, core points and noise.

Within each group (a dataset, a merged cluster, an event type), a point is
core when at least ``min_samples`` points of its group, itself included, lie
within distance ``<= eps``; noise when it is not core and no core point lies
within eps; border otherwise.  Noise is all the detectors need, and it needs
no connected components.

Most points of dense data need no search:

1. cells of side eps / 1.5 have a diameter below eps, so every point in a cell
   holding at least ``min_samples`` points is core;
2. only positions in sparser cells (repeated points are one weighted row) get an
   exact neighbour count, from the cells around them;
3. those of them that aren't core then count core weight within eps; zero means noise.

``eps`` and ``min_samples`` are per-row columns, so groups may use their own
settings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.operators.neighbourhood import neighbour_weights
from pointsieve.session import bounded_broadcast, cut_lineage

# Cells of side eps / CELL_DIVISOR have diameter eps * sqrt(2) / CELL_DIVISOR,
# safely below eps.
CELL_DIVISOR = 1.5
# Points within eps of each other are at most so many cells apart.
CELL_REACH = 2


def weighted_positions(points: DataFrame, keys: list[str], x: str, y: str, extra: list[str] = ()) -> DataFrame:
    """Distinct positions per group with their multiplicity ``w``."""
    return points.groupBy(*keys, F.col(x).alias("x"), F.col(y).alias("y"), *extra).agg(
        F.count(F.lit(1)).alias("w")
    )


def _as_queries(pos: DataFrame, keys: list[str]) -> DataFrame:
    return pos.select(*keys, F.col("x").alias("qx"), F.col("y").alias("qy"), "eps")


def position_counts(pos: DataFrame, keys: list[str]) -> DataFrame:
    """``pos`` (keys, x, y, w, eps) with ``neighbours``, the weight within eps."""
    counts = neighbour_weights(_as_queries(pos, keys), pos, keys)
    counts = counts.select(*keys, F.col("qx").alias("x"), F.col("qy").alias("y"), F.col("weight").alias("neighbours"))
    return pos.join(counts, [*keys, "x", "y"], "left").withColumn(
        "neighbours", F.coalesce(F.col("neighbours"), F.lit(0)).cast("long")
    )


def radius_counts(points: DataFrame, keys: list[str], x: str, y: str, eps: str = "eps") -> DataFrame:
    """Every row of ``points`` with ``neighbours``: rows of its group within eps,
    itself included."""
    pos = cut_lineage(weighted_positions(points.withColumn("eps", F.col(eps)), keys, x, y, ["eps"]))
    counted = position_counts(pos, keys).select(*keys, F.col("x").alias(x), F.col("y").alias(y), "neighbours")
    return points.join(counted, [*keys, x, y])


def with_cells(points: DataFrame, x: str, y: str) -> DataFrame:
    """Adds the cell of each point, ``cx`` and ``cy``."""
    side = F.col("eps") / F.lit(CELL_DIVISOR)
    return points.withColumns({"cx": F.floor(F.col(x) / side), "cy": F.floor(F.col(y) / side)})


def cells_around(cells: DataFrame) -> DataFrame:
    """A row of ``cells`` for each cell within reach, with that one's ``cx`` and ``cy``."""
    steps = F.sequence(F.lit(-CELL_REACH), F.lit(CELL_REACH))
    for axis in ("cx", "cy"):
        cells = cells.withColumn("__step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("__step"))
    return cells.drop("__step")


def sparse_positions(points: DataFrame, keys: list[str], x: str, y: str, slack: float = 0.0) -> DataFrame:
    """Distinct positions ``(keys, x, y, eps, cx, cy)`` in cells with fewer than
    ``min_samples`` points, with ``is_core`` and ``core_weight`` (weight of core
    positions within eps, null where there is none or the position is core).  Points
    at all other positions are core.

    ``points`` have their cells and settings.
    """
    cell = [*keys, "cx", "cy"]
    cells = points.groupBy(*cell).agg((F.count(F.lit(1)) >= F.first("min_samples")).alias("dense"))
    cells = bounded_broadcast(cells)
    near = bounded_broadcast(cells_around(cells.where(~F.col("dense")).select(*cell)).distinct())
    pos = weighted_positions(points.join(near, cell, "left_semi"), keys, x, y, ["eps", "min_samples", "cx", "cy"])
    pos = cut_lineage(pos.join(cells, cell))
    sparse = pos.where(~F.col("dense"))

    def weight(queries: DataFrame, data: DataFrame, name: str) -> DataFrame:
        found = neighbour_weights(_as_queries(queries, keys), data, keys, slack=slack)
        return found.withColumnsRenamed({"qx": "x", "qy": "y", "weight": name})

    counted = sparse.join(weight(sparse, pos, "neighbours"), [*keys, "x", "y"], "left")
    is_core = F.coalesce(F.col("neighbours"), F.lit(0)) >= F.col("min_samples")
    roles = cut_lineage(counted.select(*keys, "x", "y", "w", "eps", "cx", "cy", is_core.alias("is_core")))
    columns = [*keys, "x", "y", "w", "eps"]
    cores = pos.where("dense").select(*columns).unionByName(roles.where("is_core").select(*columns))
    near_core = weight(roles.where(~F.col("is_core")), cores, "core_weight")
    return cut_lineage(roles.drop("w").join(near_core, [*keys, "x", "y"], "left"))


def split_by_sparseness(placed: DataFrame, sparse: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The points in the cells of ``sparse`` positions, and all others, which are core.

    Sparse cells hold few points each, so only few rows have to be shuffled to find
    theirs among the positions."""
    cell = [*keys, "cx", "cy"]
    cells = bounded_broadcast(sparse.select(*cell).distinct())
    return placed.join(cells, cell, "left_semi"), placed.join(cells, cell, "left_anti")


def density_points(
    points: DataFrame, keys: list[str], x: str, y: str, eps: str = "eps", min_samples: str = "min_samples"
) -> DataFrame:
    """The points that have a group and a position, with ``eps`` and ``min_samples`` as
    typed columns."""
    placed = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (*keys, x, y)])
    return points.where(placed).withColumns({"eps": F.col(eps).cast("double"), "min_samples": F.col(min_samples).cast("long")})


def density_roles(
    points: DataFrame,
    keys: list[str],
    x: str,
    y: str,
    eps: str = "eps",
    min_samples: str = "min_samples",
    slack: float = 0.0,
) -> DataFrame:
    """Every row of ``points`` with ``is_core`` and ``is_noise``."""
    pts = density_points(points, keys, x, y, eps, min_samples)
    placed = with_cells(pts, x, y)
    sparse = sparse_positions(placed, keys, x, y, slack)
    noise = ~F.col("is_core") & F.col("core_weight").isNull()
    roles = sparse.select(*keys, F.col("x").alias(x), F.col("y").alias(y), "is_core", noise.alias("is_noise"))
    searched, dense = split_by_sparseness(placed, sparse, keys)
    found = searched.join(roles, [*keys, x, y])
    dense = dense.withColumns({"is_core": F.lit(True), "is_noise": F.lit(False)})
    columns = [*keys, x, y, *[c for c in pts.columns if c not in (*keys, x, y)], "is_core", "is_noise"]
    return found.select(*columns).unionByName(dense.select(*columns))
