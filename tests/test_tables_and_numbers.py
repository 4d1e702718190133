"""Numbering of large groups, versioned result tables and seeded k-means."""

from __future__ import annotations
from pointsieve.operators.kmeans import lloyd
from pointsieve.sources.store import publish


def test_result_tables_survive_aborted_writes_and_keep_types(spark, tmp_path):
    path = f"{tmp_path}/results"
    (tmp_path / "results" / "version=0").mkdir(parents=True)  # a write that died
    rows = spark.createDataFrame([(1, 2.0)], "dataset_id long, x double")
    assert publish(spark, path, rows, "dataset_id").schema == rows.schema
    assert publish(spark, path, rows.limit(0), "dataset_id").count() == 0


def test_kmeans_takes_k_from_a_column(spark):
    rows = [(g, g * 100 + i, [float(i), float(g)], k) for g, k in ((1, 2), (2, 3)) for i in range(20)]
    points = spark.createDataFrame(rows, "g long, id long, features array<double>, k int")
    first, again = (lloyd(points, "g", "id", "k", init="random")[0].orderBy("g", "center_index").collect() for _ in range(2))
    assert [r["g"] for r in first] == [1, 1, 2, 2, 2]
    assert first == again
