"""Exact radius queries over a weighted point set, without all-pairs joins.

For every query position q and radius eps we need the total weight of data
positions p of the same group with ``sqrt((qx-px)^2 + (qy-py)^2) <= eps``.

A brute-force distance join emits every pair of nearby points, which grows
with the square of the local density; one dense blob or one repeated
position would put a quadratic number of pairs in a few tasks.  Instead:

* identical data positions are first collapsed into one weighted row;
* the plane is cut into tiles of about equal numbers of rows, from blocks of
  ``BLOCK`` radii upwards; a small table of row counts tells which;
* each query goes to its tile, each data position to the tiles that its disk
  touches: mostly one, never more than a few;
* a tile is worked on as arrays (see ``operators.disks``): a query costs about the
  square root of the number of points inside its disk.

A block with more rows than a tile may hold is dealt out: its queries and its
data are split into parts by a hash, each pair of parts is a task of its own, and the
weights are added up.

With ``slack`` > 0 what lies within ``eps * (1 + slack)`` may count, so the result
lies between the exact weights at eps and at ``eps * (1 + slack)``, for faster
approximate density.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.operators.disks import PointGrid, ranked_distances
from pointsieve.session import bounded_broadcast, cut_lineage, stored

# Side of the smallest tiles in radii, doublings up to the largest, rows of a tile.
BLOCK = 4
DOUBLINGS = 12
TILE_ROWS = 1 << 18

# The tile kernel ships to Python workers with its code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _block(v: Column) -> Column:
    return F.floor(v / (F.col("eps") * BLOCK)).cast("long")


def _tiles(rows: DataFrame, keys: list[str], tile_rows: int) -> DataFrame:
    """``(*keys, level, tx, ty, parts)``: the largest tiles with at most ``tile_rows``
    rows, and single blocks with more in several parts.  Tiles without queries are
    left out."""
    blocks = rows.groupBy(*keys, _block(F.col("x")).alias("bx"), _block(F.col("y")).alias("by")).agg(
        F.count(F.lit(1)).alias("n"), F.bool_or("asks").alias("asks")
    )
    tiles = (
        blocks.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(DOUBLINGS))))
        .groupBy(*keys, "level", F.expr("shiftright(bx, level)").alias("tx"), F.expr("shiftright(by, level)").alias("ty"))
        .agg(F.sum("n").alias("n"), F.bool_or("asks").alias("asks"))
    )
    tiles = cut_lineage(tiles.where((F.col("n") <= tile_rows) | (F.col("level") == 0)))
    larger = tiles.where((F.col("n") <= tile_rows) & (F.col("level") > 0))
    larger = larger.select(*keys, (F.col("level") - 1).alias("level"), F.col("tx").alias("ux"), F.col("ty").alias("uy"))
    own = tiles.where("asks").withColumns({"ux": F.shiftright("tx", 1), "uy": F.shiftright("ty", 1)})
    parts = F.ceil(F.col("n") / tile_rows).cast("int").alias("parts")
    return own.join(larger, [*keys, "level", "ux", "uy"], "left_anti").select(*keys, "level", "tx", "ty", parts)


def _placed(rows: DataFrame, tiles: DataFrame, keys: list[str], reach: float) -> DataFrame:
    """``rows`` in each tile that they touch with a radius of ``reach`` times eps."""
    levels = tiles.groupBy(*keys).agg(F.collect_set("level").alias("levels"))
    span = F.col("eps") * reach
    rows = rows.join(F.broadcast(levels), keys).withColumn("level", F.explode("levels")).drop("levels")
    for axis in "xy":
        ends = [F.call_function("shiftright", _block(F.col(axis) + sign * span), F.col("level")) for sign in (-1, 1)]
        rows = rows.withColumn(f"t{axis}", F.explode(F.sequence(*ends)))
    return rows.join(tiles, [*keys, "level", "tx", "ty"])


def neighbour_weights(
    queries: DataFrame,
    data: DataFrame,
    keys: list[str],
    slack: float = 0.0,
    leaf_rows: int = TILE_ROWS,
) -> DataFrame:
    """Weight of data within eps of each query.

    ``queries``: ``(*keys, qx, qy, eps)``, one row per query position.
    ``data``: ``(*keys, x, y, w, eps)``, weighted positions; ``eps`` is the same per
    group on both sides.  Both are read twice and should be materialised.
    ``leaf_rows``: rows that one task works on at once, but for its margins.
    Returns ``(*keys, qx, qy, weight)`` for queries with weight > 0.
    """
    asking = queries.select(*keys, F.col("qx").alias("x"), F.col("qy").alias("y"), F.lit(0).cast("long").alias("w"), "eps", F.lit(True).alias("asks"))
    held = data.select(*keys, "x", "y", F.col("w").cast("long").alias("w"), "eps", F.lit(False).alias("asks"))
    tiles = bounded_broadcast(_tiles(asking.unionByName(held), keys, leaf_rows))
    own = F.pmod(F.xxhash64("x", "y"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    asking = _placed(asking, tiles, keys, 0.0).withColumn("query_part", own).withColumn("data_part", every)
    # The margin outweighs the rounding of a distance.
    held = _placed(held, tiles, keys, 1 + 1e-9).withColumn("data_part", own).withColumn("query_part", every)

    def weigh(tile: pa.Table) -> pa.Table:
        asks = tile["asks"].to_numpy()
        x, y, w = (tile[c].to_numpy() for c in ("x", "y", "w"))
        found = np.zeros(0, np.int64)
        if not asks.all():
            grid = PointGrid(x[~asks], y[~asks], w[~asks], tile["eps"][0].as_py())
            found = grid.weights(x[asks], y[asks], slack)
        near = np.flatnonzero(asks)[: len(found)][found > 0]
        rows = tile.select([*keys, "x", "y"]).take(near)
        return rows.rename_columns([*keys, "qx", "qy"]).append_column("weight", pa.array(found[found > 0]))

    place = [*keys, "level", "tx", "ty", "query_part", "data_part"]
    schema = queries.select(*keys, "qx", "qy", F.lit(0).cast("long").alias("weight")).schema
    weights = asking.unionByName(held).groupBy(*place).applyInArrow(weigh, schema)
    if tiles.where("parts > 1").isEmpty():
        return weights
    return weights.groupBy(*keys, "qx", "qy").agg(F.sum("weight").alias("weight"))


def nearest_other(queries: DataFrame, positions: DataFrame, keys: list[str], leaf_rows: int = TILE_ROWS) -> DataFrame:
    """Distance from each query position (one of ``positions``) to the nearest
    other distinct position of its group: ``(*keys, x, y, distance)``; null
    when the group has no other position."""
    alone = positions.select(*keys, "x", "y").distinct().withColumns({"w": F.lit(1), "wanted": F.lit(2)})
    found = rank_distances(alone, keys, "wanted", leaf_rows).drop("w")
    return queries.select(*keys, "x", "y").join(found, [*keys, "x", "y"], "left")


# The first radius is this share of the one that would hold the wanted points if
# they were spread evenly; each next one is so many times as large.
FIRST_RADIUS = 0.5
GROWTH = 4.0


def rank_distances(positions: DataFrame, keys: list[str], wanted: str, leaf_rows: int = TILE_ROWS) -> DataFrame:
    """The smallest radius around each position that holds ``wanted`` points of its
    group, the position's own included: ``(*keys, x, y, w, distance)``.

    ``positions`` are distinct, with a weight ``w`` each; ``wanted`` names a column
    that is the same throughout a group.  Groups with fewer points are left out.

    A group of up to ``leaf_rows`` positions is searched whole in one task.  Larger ones
    are searched in tiles up to a radius that suits their density.  Positions that hold too
    few points within it are searched again in a larger one, so only the outlying ones
    need wide margins.
    """
    spans = [F.max(c) - F.min(c) for c in "xy"]
    groups = positions.groupBy(*keys).agg(
        F.sum("w").alias("total"), F.count(F.lit(1)).alias("n"), F.first(wanted).cast("long").alias("need"), F.greatest(*spans).alias("span")
    )
    even = F.greatest("span", F.lit(1e-9)) * F.sqrt(F.least(F.col("need") / F.col("n"), F.lit(1.0)))
    groups = groups.where((F.col("total") >= F.col("need")) & (F.col("need") > 0))
    groups = bounded_broadcast(groups.select(*keys, "n", "need", (even * FIRST_RADIUS).alias("eps")))
    placed = positions.select(*keys, "x", "y", F.col("w").cast("long").alias("w"))
    result = [*keys, "x", "y", "w", "distance"]

    def rank_group(own: pa.Table) -> pa.Table:
        x, y, w = (own[c].to_numpy() for c in ("x", "y", "w"))
        found = ranked_distances(x, y, x, y, w, own["need"][0].as_py(), np.inf)
        return own.select([*keys, "x", "y", "w"]).append_column("distance", pa.array(found))

    small = groups.where(F.col("n") <= leaf_rows)
    rows = small.agg(F.sum("n")).first()[0] or 0
    # The search takes far longer than its few bytes suggest, so every core gets a share.
    tasks = max(positions.sparkSession.sparkContext.defaultParallelism, 2 * rows // leaf_rows)
    whole = placed.join(F.broadcast(small.select(*keys, "need")), keys).repartition(tasks, *keys)
    schema = placed.withColumn("distance", F.lit(None).cast("double")).schema
    # Sorting by range reads its rows twice.
    found = [stored(whole.groupBy(*keys).applyInArrow(rank_group, schema), "distances")]

    def rank(tile: pa.Table) -> pa.Table:
        asks = tile["asks"].to_numpy()
        x, y, w = (tile[c].to_numpy() for c in ("x", "y", "w"))
        own = tile.filter(tile["asks"]).select([*keys, "x", "y", "w", "need", "eps"])
        found = ranked_distances(x[asks], y[asks], x[~asks], y[~asks], w[~asks], tile["need"][0].as_py(), tile["eps"][0].as_py())
        return own.append_column("distance", pa.array(found, from_pandas=True))

    large = groups.where(F.col("n") > leaf_rows)
    if large.isEmpty():
        return found[0]
    queries = data = cut_lineage(placed.join(F.broadcast(large.drop("n")), keys))
    schema = data.withColumn("distance", F.lit(None).cast("double")).schema
    while not queries.isEmpty():
        asking, held = queries.withColumn("asks", F.lit(True)), data.withColumn("asks", F.lit(False))
        tiles = bounded_broadcast(_tiles(asking.unionByName(held), keys, leaf_rows))
        every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        asking = _placed(asking, tiles, keys, 0.0).withColumn("part", F.pmod(F.xxhash64("x", "y"), F.col("parts")).cast("int"))
        held = _placed(held, tiles, keys, 1 + 1e-9).withColumn("part", every)
        asking, held = (rows.select(*keys, "level", "tx", "ty", "part", "x", "y", "w", "need", "eps", "asks") for rows in (asking, held))
        ranked = asking.unionByName(held).groupBy(*keys, "level", "tx", "ty", "part").applyInArrow(rank, schema)
        ranked = cut_lineage(ranked)
        found.append(ranked.where("distance is not null").select(*result))
        wider = F.col("eps") * GROWTH
        queries = ranked.where("distance is null").drop("distance").withColumn("eps", wider)
        data = data.withColumn("eps", wider)
    return reduce(DataFrame.unionByName, found)
