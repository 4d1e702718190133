"""DBSCAN density components without forming all core pairs.

Core points of one cell of side eps / 1.5 (diameter below eps) are always
linked, so the components are found on the graph of core cells:

1. up to four core points of each cell, one from each quarter, are measured
   against those of the cells around it; a pair within eps is an edge;
2. connected components of the cell graph come from graph contraction: each
   task joins the nodes that its own edges connect, nodes that lead no such
   group leave the graph, and what connects the leaders is the next, smaller
   graph; it has at most one node per cell to begin with, a number bounded by
   the area, not by the points;
3. only cells that are still apart, though near each other, are searched for a
   pair of core points within eps (:func:`neighbour_weights`);
4. a component is named by its smallest core point id; a border position
   takes the smallest name among the components of cores within eps.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.lookup import look_up
from pointsieve.operators.density import CELL_DIVISOR, cells_around, density_points, sparse_positions, split_by_sparseness, with_cells
from pointsieve.operators.neighbourhood import neighbour_weights
from pointsieve.session import bounded_broadcast, cut_lineage

# Cell ids pack the two cell indices of non-negative scaled coordinates.
CELL_STRIDE = 1 << 24
# Edges that one task joins, 16 bytes each.
TASK_EDGES = 1 << 20

# The batch kernel ships to Python workers with its code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _cell_id() -> Column:
    return F.col("cx") * F.lit(CELL_STRIDE) + F.col("cy")


def _leaders(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes that edges connect to a smaller one, and the smallest such node."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(places, 2)
    lead = np.arange(len(nodes))
    while len(a):
        low = np.minimum(lead[a], lead[b])
        np.minimum.at(lead, lead[a], low)
        np.minimum.at(lead, lead[b], low)
        while (lead[lead] != lead).any():
            lead = lead[lead]
        apart = lead[a] != lead[b]
        a, b = a[apart], b[apart]
    led = np.flatnonzero(lead != np.arange(len(nodes)))
    return nodes[led], nodes[lead[led]]


def _led_in_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the edges of a task by one from each node to its leader."""
    node = lead = np.zeros(0, np.int64)
    for batch in batches:
        a, b = (batch.column(i).to_numpy() for i in (0, 1))
        node, lead = _leaders(np.concatenate([node, a]), np.concatenate([lead, b]))
    yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(lead)], ["node", "lead"])


def connected_nodes(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that edges (two long columns) connect to
    others, but for the root of each component.

    In each round every node names its leaders, one for each task that holds edges
    of it.  One that leads nobody hangs itself below one of its leaders and is left
    out; its other leaders are connected with that one instead.  Node numbers should
    be random: then a fixed share of the nodes leaves in each round.
    """
    levels = []
    graph = cut_lineage(edges.toDF("a", "b").where("a <> b"))
    while left := graph.count():
        # The fewer tasks share the edges, the more each of them settles.
        led = cut_lineage(graph.coalesce(-(-left // TASK_EDGES)).mapInArrow(_led_in_tasks, "node long, lead long"))
        leading = led.select(F.col("lead").alias("node")).distinct().withColumn("leads", F.lit(True))
        below = led.groupBy("node").agg(F.min("lead").alias("parent")).join(leading, "node", "left")
        below = cut_lineage(below.select("node", "parent", F.col("leads").isNull().alias("leaves")))
        levels.append(below.where("leaves").select("node", F.col("parent").alias("root")))
        source = F.when(F.col("leaves"), F.col("parent")).otherwise(F.col("node"))
        graph = led.join(below, "node").select(source.alias("a"), F.col("lead").alias("b")).where("a <> b").distinct()
        graph = cut_lineage(graph)
    if not levels:
        return edges.toDF("node", "root").where("false")
    found = levels.pop()
    while levels:
        # A parent may have left in a later round: its root is theirs.
        later = found.select(F.col("node").alias("root"), F.col("root").alias("upper"))
        own = look_up(levels.pop(), later, ["root"]).select("node", F.coalesce("upper", "root").alias("root"))
        found = cut_lineage(found.unionByName(own))
    return found


def _node_numbers(nodes: DataFrame, keys: list[str]) -> Callable[[str], Column]:
    """A random number for each node, as an expression of the column with its cell;
    no two nodes share one."""
    for seed in itertools.count():
        number = partial(lambda seed, cell: F.xxhash64(F.lit(seed), *keys, cell), seed)
        if nodes.groupBy(number("cell")).count().where("count > 1").isEmpty():
            return number


def cell_components(edges: DataFrame, nodes: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys, cell, comp)``: the smallest cell id reachable from each cell."""
    nodes = cut_lineage(nodes.select(*keys, "cell").distinct())
    number = _node_numbers(nodes, keys)
    roots = connected_nodes(edges.select(number("src"), number("dst")))
    rooted = nodes.withColumn("node", number("cell")).join(roots, "node", "left")
    rooted = cut_lineage(rooted.select(*keys, "cell", F.coalesce("root", "node").alias("root")))
    names = rooted.groupBy("root").agg(F.min("cell").alias("comp"))
    return cut_lineage(look_up(rooted, names, ["root"]).select(*keys, "cell", "comp"))


def _core_cells(cores: DataFrame, keys: list[str], x: str, y: str, id_col: str) -> DataFrame:
    """``(keys, cx, cy, cell, eps, first_id, seen)``: cells with core points, their
    smallest id and up to four of their positions, one from each quarter."""
    side = F.col("eps") / F.lit(CELL_DIVISOR)
    half = [(F.col(v) / side - F.col(c) >= 0.5).alias(f"upper_{c}") for v, c in ((x, "cx"), (y, "cy"))]
    # Both coordinates must come from one point: equal hashes mean equal positions.
    by = F.xxhash64(x, y)
    quarters = cores.groupBy(*keys, "cx", "cy", *half).agg(
        F.first("eps").alias("eps"), F.min(id_col).alias("first_id"), F.min_by(x, by).alias("x"), F.min_by(y, by).alias("y")
    )
    cells = quarters.groupBy(*keys, "cx", "cy").agg(
        F.first("eps").alias("eps"), F.min("first_id").alias("first_id"), F.collect_list(F.struct("x", "y")).alias("seen")
    )
    return cut_lineage(cells.withColumn("cell", _cell_id()))


def _linked_cells(cores: DataFrame, cells: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """``(keys, cell, comp)``: core cells and the smallest cell of their component."""

    def close(p: Column, q: Column) -> Column:
        dx, dy = p["x"] - q["x"], p["y"] - q["y"]
        return F.sqrt(dx * dx + dy * dy) <= F.col("eps")

    others = cells.select(*keys, "cx", "cy", F.col("cell").alias("dst"), F.col("seen").alias("others"))
    pairs = cells_around(cells.select(*keys, "cx", "cy", "eps", "seen", F.col("cell").alias("src"))).join(others, [*keys, "cx", "cy"])
    linked = F.exists("seen", lambda p: F.exists("others", lambda q: close(p, q)))
    pairs = cut_lineage(pairs.where("src < dst").select(*keys, "src", "dst", linked.alias("linked")))
    edges = pairs.where("linked").select(*keys, "src", "dst")
    comps = cell_components(edges, cells, keys)
    apart = pairs.where("not linked")
    for end in ("src", "dst"):
        apart = apart.join(comps.select(*keys, F.col("cell").alias(end), F.col("comp").alias(f"{end}_comp")), [*keys, end])
    apart = bounded_broadcast(apart.where("src_comp <> dst_comp").select(*keys, "src", "dst"))
    if apart.isEmpty():
        return comps

    def positions(end: str) -> DataFrame:
        own = cores.withColumn(end, _cell_id()).join(apart, [*keys, end])
        return own.select(*keys, "src", "dst", F.col(x).alias("x"), F.col(y).alias("y"), "eps").distinct()

    queries = cut_lineage(positions("src").withColumnsRenamed({"x": "qx", "y": "qy"}))
    data = cut_lineage(positions("dst").withColumn("w", F.lit(1)))
    found = neighbour_weights(queries, data, [*keys, "src", "dst"]).select(*keys, "src", "dst").distinct()
    return cell_components(edges.unionByName(found), cells, keys)


def _border_components(border: DataFrame, cores: DataFrame, names: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """``(keys, x, y, border_component)``: the smallest component with a core point
    within eps of each border position."""
    position = [*keys, "x", "y"]
    near = cut_lineage(cells_around(border.select(*position, "eps", "cx", "cy")).join(names, [*keys, "cx", "cy"]))
    counted = near.groupBy(*position).agg(F.min("component").alias("border_component"), F.max("component").alias("last"))
    counted = cut_lineage(counted)
    single = counted.where("border_component = last").drop("last")
    several = near.join(counted.where("border_component <> last").select(*position), position)
    queries = cut_lineage(several.select(*keys, "component", F.col("x").alias("qx"), F.col("y").alias("qy"), "eps").distinct())
    if queries.isEmpty():
        return single
    cells = bounded_broadcast(several.select(*keys, "cx", "cy", "component").distinct())
    data = cores.join(cells, [*keys, "cx", "cy"]).select(*keys, "component", F.col(x).alias("x"), F.col(y).alias("y"), "eps").distinct()
    found = neighbour_weights(queries, cut_lineage(data.withColumn("w", F.lit(1))), [*keys, "component"])
    found = found.groupBy(*keys, F.col("qx").alias("x"), F.col("qy").alias("y")).agg(F.min("component").alias("border_component"))
    return single.unionByName(found)


def density_labels(
    points: DataFrame, keys: list[str], x: str, y: str, id_col: str, eps: str = "eps", min_samples: str = "min_samples"
) -> DataFrame:
    """Every row of ``points`` with ``role`` ('core', 'border', 'noise') and
    ``component`` (smallest core id of its component; -1 for noise).

    ``points`` are read several times and should be materialised."""
    pts = density_points(points, keys, x, y, eps, min_samples)
    placed = with_cells(pts, x, y)
    sparse = sparse_positions(placed, keys, x, y)
    role = F.when(F.col("is_core"), "core").when(F.col("core_weight").isNotNull(), "border").otherwise("noise")
    sparse = sparse.withColumn("role", role)
    at = [*keys, x, y]
    roles = sparse.select(*keys, F.col("x").alias(x), F.col("y").alias(y), "role")
    searched, dense = split_by_sparseness(placed, sparse, keys)
    cores = dense.unionByName(searched.join(roles.where("role <> 'core'"), at, "left_anti").select(*placed.columns))
    cells = _core_cells(cores, keys, x, y, id_col)
    comps = _linked_cells(cores, cells, keys, x, y)
    own = comps.join(cells.select(*keys, "cell", "cx", "cy", "first_id"), [*keys, "cell"])
    names = own.groupBy(*keys, "comp").agg(F.min("first_id").alias("component"))
    names = cut_lineage(look_up(cut_lineage(own), names, [*keys, "comp"]).select(*keys, "cx", "cy", "component"))
    border = _border_components(sparse.where("role = 'border'"), cores, names, keys, x, y)
    border = border.withColumnsRenamed({"x": x, "y": y})
    others = cut_lineage(roles.where("role <> 'core'").join(border, at, "left"))
    found = searched.join(others, at, "left").unionByName(dense, allowMissingColumns=True)
    labelled = found.join(bounded_broadcast(names), [*keys, "cx", "cy"], "left")
    component = F.when(F.col("role").isNull(), F.col("component")).otherwise(F.coalesce("border_component", F.lit(-1)))
    labelled = labelled.withColumns({"role": F.coalesce("role", F.lit("core")), "component": component.cast("long")})
    return labelled.select(*pts.columns, "role", "component")
