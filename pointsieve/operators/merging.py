"""Centroid-linkage agglomeration of micro-clusters down to a target count.

The points were already reduced on Spark to one ``(n, sum_x, sum_y)`` row per
micro-cluster, so each group (dataset) hands at most k rows to one pandas
call; groups are merged in parallel, one task per group.

Rules, per group:

1. Take the nearest live pair (a < b); a tie goes to the smallest a, then b.
2. b joins a: the survivor keeps the smaller label, so a final cluster is
   named by its smallest micro-cluster id.
3. The merged centre is the mean of all member points (size weighted).
4. Only distances to the merged cluster are refreshed, from member means on
   both sides; other pairs keep their earlier distance, which starts from the
   model centres when those are given.

Merging stops on the count, never on a distance; distances need not grow.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-group functions below ship to Python workers with their code, so
# workers need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest micro-cluster count merged in one group: the distance matrix is k x k.
MAX_MICRO_CLUSTERS = 5000

MAPPING_SCHEMA = "{group} long, member int, cluster int"
STEPS_SCHEMA = "{group} long, step int, a int, b int, distance double, n long"


def agglomerate(
    ids: np.ndarray,
    n: np.ndarray,
    sums: np.ndarray,
    target: int,
    centers: np.ndarray | None = None,
) -> tuple[dict[int, int], list[tuple[int, int, int, float, int]]]:
    """Runs the merge rules on one group.

    Returns the final label of every id and the list of steps
    ``(step, a, b, distance, merged size)``.
    """
    order = np.argsort(ids, kind="stable")
    ids = ids[order].astype(np.int64)
    n = n[order].astype(np.float64)
    sums = sums[order].astype(np.float64)
    m = len(ids)
    if m > MAX_MICRO_CLUSTERS:
        raise ValueError(f"{m} micro-clusters is too many to merge; lower k")
    means = sums / n[:, None]
    start = means if centers is None else centers[order].astype(np.float64)
    diff = start[:, None, :] - start[None, :, :]
    dist = np.sqrt((diff**2).sum(axis=2))
    upper = np.triu(np.ones((m, m), dtype=bool), k=1)
    dist = np.where(upper, dist, np.inf)
    live = np.ones(m, dtype=bool)
    label = np.arange(m)
    counts = n.copy()
    steps = []
    remaining = m
    step = 0
    while remaining > target:
        flat = int(np.argmin(dist))
        i, j = divmod(flat, m)
        d = float(dist[i, j])
        step += 1
        counts[i] += counts[j]
        sums[i] += sums[j]
        means[i] = sums[i] / counts[i]
        live[j] = False
        label[label == j] = i
        remaining -= 1
        dist[j, :] = np.inf
        dist[:, j] = np.inf
        fresh = np.sqrt(((means - means[i]) ** 2).sum(axis=1))
        others = live.copy()
        others[i] = False
        rows = np.arange(m)
        lower_idx = others & (rows < i)
        higher_idx = others & (rows > i)
        dist[rows[lower_idx], i] = fresh[lower_idx]
        dist[i, rows[higher_idx]] = fresh[higher_idx]
        steps.append((step, int(ids[i]), int(ids[j]), d, int(counts[i])))
    mapping = {int(ids[k]): int(ids[label[k]]) for k in range(m)}
    return mapping, steps


def _group_inputs(pdf: pd.DataFrame, with_centers: bool):
    ids = pdf["member"].to_numpy()
    n = pdf["n"].to_numpy()
    sums = pdf[["sum_x", "sum_y"]].to_numpy()
    centers = pdf[["cx", "cy"]].to_numpy() if with_centers else None
    target = int(pdf["target"].iloc[0])
    return ids, n, sums, target, centers


def merge_clusters(
    summaries: DataFrame,
    group: str,
    member: str,
    target: int | str = 5,
    centers: tuple[str, str] | None = None,
) -> DataFrame:
    """Label mapping ``(group, member, cluster)`` of the agglomeration.

    ``summaries`` has one row per micro-cluster with n, sum_x and sum_y, and,
    when ``centers`` names them, the model centre coordinates.  ``target`` is
    a number or the name of a per-group column.
    """
    prepared = _prepare(summaries, group, member, target, centers)
    with_centers = centers is not None

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, n, sums, tgt, ctr = _group_inputs(pdf, with_centers)
        mapping, _ = agglomerate(ids, n, sums, tgt, ctr)
        return pd.DataFrame(
            {
                group: np.full(len(mapping), pdf[group].iloc[0], dtype=np.int64),
                "member": np.array(list(mapping.keys()), dtype=np.int32),
                "cluster": np.array(list(mapping.values()), dtype=np.int32),
            }
        )

    out = prepared.groupBy(group).applyInPandas(run, MAPPING_SCHEMA.format(group=group))
    return out.withColumnRenamed("member", member)


def merge_steps(
    summaries: DataFrame,
    group: str,
    member: str,
    target: int | str = 5,
    centers: tuple[str, str] | None = None,
) -> DataFrame:
    """Every merge step ``(group, step, a, b, distance, n)`` in order."""
    prepared = _prepare(summaries, group, member, target, centers)
    with_centers = centers is not None

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, n, sums, tgt, ctr = _group_inputs(pdf, with_centers)
        _, steps = agglomerate(ids, n, sums, tgt, ctr)
        frame = pd.DataFrame(steps, columns=["step", "a", "b", "distance", "n"])
        frame.insert(0, group, pdf[group].iloc[0])
        return frame.astype({group: "int64", "step": "int32", "a": "int32", "b": "int32", "n": "int64"})

    return prepared.groupBy(group).applyInPandas(run, STEPS_SCHEMA.format(group=group))


def _prepare(summaries, group, member, target, centers):
    cols = [
        F.col(group).cast("long").alias(group),
        F.col(member).cast("int").alias("member"),
        F.col("n").cast("long").alias("n"),
        F.col("sum_x").cast("double").alias("sum_x"),
        F.col("sum_y").cast("double").alias("sum_y"),
        (F.col(target) if isinstance(target, str) else F.lit(target)).cast("int").alias("target"),
    ]
    if centers is not None:
        cols += [F.col(centers[0]).alias("cx"), F.col(centers[1]).alias("cy")]
    return summaries.select(*cols)
