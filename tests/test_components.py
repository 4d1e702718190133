"""Connected components and lookups with heavy keys, on graphs made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pointsieve.functions import lookup
from pointsieve.operators import components
from pointsieve.operators.components import cell_components


def plain_components(edges: list[tuple], nodes: set[tuple]) -> dict[tuple, int]:
    """Smallest cell that each (group, cell) is connected with, by union-find."""
    parent = {n: n for n in nodes}

    def find(n: tuple) -> tuple:
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for g, a, b in edges:
        low, high = sorted((find((g, a)), find((g, b))))
        parent[high] = low
    return {n: find(n)[1] for n in nodes}


def graphs() -> dict[str, list[tuple]]:
    chance = random.Random(4)
    return {
        "path in order": [(1, i, i + 1) for i in range(3000)],
        "star and loops": [(1, 7, i) for i in range(2000)] + [(1, 9, 9)],
        "random, repeated, both ways": [(g, chance.randrange(900), chance.randrange(900)) for g in (1, 2) for _ in range(420)] * 2,
        "no edges": [],
    }


@pytest.mark.parametrize("size", [100, 1 << 20], ids=["many tasks", "one task"])
@pytest.mark.parametrize("name", graphs())
def test_components_equal_union_find(spark, monkeypatch, name, size):
    monkeypatch.setattr(components, "TASK_EDGES", size)
    monkeypatch.setattr(lookup, "FEW", 5)
    edges = graphs()[name]
    nodes = {(g, c) for g, a, b in edges for c in (a, b)} | {(2, 5000), (3, 7)}
    rows = spark.createDataFrame(edges, "g long, src long, dst long").repartition(7)
    found = cell_components(rows, spark.createDataFrame(list(nodes), "g long, cell long"), ["g"]).collect()
    assert len(found) == len(nodes)
    assert {(r["g"], r["cell"]): r["comp"] for r in found} == plain_components(edges, nodes)


@pytest.mark.parametrize("heavy", [1, 1000])
def test_lookup_keeps_every_row(spark, monkeypatch, heavy):
    monkeypatch.setattr(lookup, "HEAVY", heavy)
    monkeypatch.setattr(lookup, "FEW", 5)
    rows = spark.range(3000).withColumn("k", F.when(F.col("id") % 3 > 0, F.col("id") % 3).when(F.col("id") > 9, F.col("id")))
    table = spark.createDataFrame([(1, "often"), (30, "once"), (4000, "never")], "k long, name string")
    found = {r["id"]: r["name"] for r in lookup.look_up(rows, table, ["k"]).collect()}
    assert found == {i: "often" if i % 3 == 1 else "once" if i == 30 else None for i in range(3000)}
