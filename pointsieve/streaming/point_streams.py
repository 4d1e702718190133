"""Structured Streaming jobs over arriving point and correction files.

Every job reads its landing folder as a file stream with an explicit schema
and runs with ``trigger(availableNow=True)``: it processes what has arrived,
commits its progress to its checkpoint, and stops; the next run resumes
where the last one stopped.

Point streams drop redelivered ``point_id`` values with streaming
deduplication, whose state lives in the checkpoint, so copies arriving in
different batches or runs are dropped.  Jobs that maintain a derived result
(arrival counts, outlier sets) use one pattern per micro-batch:

1. the batch's new points are written to a point store, partitioned by
   batch id and dataset; a retried batch overwrites its own folder, so the
   store is idempotent;
2. the result is recomputed only for the keys the batch touched (datasets, or
   dataset-hours), reading just those partitions of the store;
3. the new result table is committed as a version that keeps the untouched
   keys' rows.

A result therefore always equals the batch computation over everything that
has arrived, however the input was split into batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.numeric import is_finite
from pointsieve.operators.corrections import merge_corrections, stored_points
from pointsieve.operators.density import density_roles
from pointsieve.operators.zscore import score_zscores
from pointsieve.plans.common import scale_points, with_quadrants
from pointsieve.session import bounded_broadcast
from pointsieve.sources.points import distinct_points
from pointsieve.sources.store import VersionedTable, committed_folders
from pointsieve.sources.tables import POINT_CORRECTIONS_SCHEMA, POINTS_SCHEMA

DS = "dataset_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_state(spark: SparkSession) -> None:
    """Deduplication state grows with the number of points; keep it in
    RocksDB on local disk rather than executor memory, unless the session
    chose a provider."""
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB)


def point_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving point files, read with the point schema, redeliveries dropped."""
    _use_disk_state(spark)
    reader = spark.readStream.schema(POINTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).dropDuplicates(["point_id"])


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_points(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Appends arriving points to a Parquet point table, each point_id once.

    The file sink commits every batch through the checkpoint's log, so a
    restart neither loses nor repeats rows.
    """
    stream = point_stream(spark, source, max_files_per_trigger)
    _run(stream.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return spark.read.schema(POINTS_SCHEMA).parquet(table)


class PointStore:
    """Points that have arrived, one folder per micro-batch, partitioned by
    dataset.

    A batch is written to a fresh attempt folder and counts once committed; a
    replayed batch that is already committed is skipped, so nothing is ever
    overwritten and every batch is stored exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _committed(self) -> dict[int, str]:
        batches = {}
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return batches
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("batch_id="):
                continue
            attempts = committed_folders(self.spark, status.getPath().toString(), "attempt=")
            if attempts:
                batches[int(name.split("=", 1)[1])] = attempts[min(attempts)]
        return batches

    def add(self, batch: DataFrame, batch_id: int) -> bool:
        """Stores a batch; False when it holds no points."""
        if batch_id in self._committed():
            return True
        if batch.isEmpty():
            return False
        target = f"{self.path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").partitionBy(DS).parquet(target)
        return True

    def _load(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path).schema(POINTS_SCHEMA)
        return reader.parquet(*paths).select(*POINTS_SCHEMA.fieldNames())

    def batch(self, batch_id: int) -> DataFrame:
        return self._load([self._committed()[batch_id]])

    def read(self, datasets: DataFrame | None = None) -> DataFrame:
        stored = self._load(list(self._committed().values()))
        if datasets is None:
            return stored
        return stored.join(bounded_broadcast(datasets), DS, "left_semi")


def _maintain(
    spark: SparkSession,
    source: str,
    work: str,
    recompute: Callable[[DataFrame], DataFrame],
    keys: list[str],
    touched: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None,
) -> VersionedTable:
    store = PointStore(spark, f"{work}/points")
    result = VersionedTable(spark, f"{work}/result")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if not store.add(batch, batch_id):
            return
        hit = bounded_broadcast(touched(store.batch(batch_id)).distinct())
        if hit.isEmpty():
            return
        datasets = hit.select(DS).distinct()
        computed = recompute(store.read(datasets))
        columns = computed.columns
        fresh = computed.join(hit, keys, "left_semi")
        previous = result.read()
        if previous is not None:
            kept = previous.join(hit, keys, "left_anti")
            fresh = kept.unionByName(fresh)
        result.write(fresh.select(*columns))

    stream = point_stream(spark, source, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(on_batch), f"{work}/checkpoint")
    return result


def count_arrivals(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct and complete points per dataset and hourly window of reading
    time, kept up to date as points arrive; late readings update their window."""
    hour = F.window("recorded_at", "1 hour").start.alias("window_start")

    def recompute(points: DataFrame) -> DataFrame:
        return points.groupBy(DS, hour).agg(
            F.count(F.lit(1)).alias("points"),
            F.sum((is_finite("x") & is_finite("y")).cast("long")).alias("complete"),
        )

    def touched(batch: DataFrame) -> DataFrame:
        return batch.select(DS, hour)

    result = _maintain(spark, source, work, recompute, [DS, "window_start"], touched, max_files_per_trigger)
    return result.read()


def _by_dataset(batch: DataFrame) -> DataFrame:
    return batch.select(DS)


def maintain_zscore_outliers(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Quadrant z-score outliers per dataset, re-judged for every dataset a
    batch adds points to, since its ranges and statistics move."""

    def recompute(points: DataFrame) -> DataFrame:
        complete = points.where(is_finite("x") & is_finite("y")).select("point_id", DS, "x", "y")
        scored = score_zscores(with_quadrants(scale_points(complete)), [DS, "quadrant"])
        return scored.where("is_outlier").select(
            "point_id", DS, "quadrant", "x", "y", "abs_z_x", "abs_z_y", "threshold"
        )

    result = _maintain(spark, source, work, recompute, [DS], _by_dataset, max_files_per_trigger)
    return result.read()


def maintain_dbscan_outliers(
    spark: SparkSession,
    source: str,
    work: str,
    eps: float = 0.035,
    min_samples: int = 57,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Density noise per dataset, re-judged for every dataset a batch adds
    points to: new neighbours can turn noise into border or core points."""

    def recompute(points: DataFrame) -> DataFrame:
        complete = points.where(is_finite("x") & is_finite("y")).select("point_id", DS, "x", "y")
        pts = scale_points(complete).withColumns({"eps": F.lit(eps), "min_samples": F.lit(min_samples)})
        roles = density_roles(pts, [DS], "x_scaled", "y_scaled")
        return roles.where("is_noise").select("point_id", DS, "x", "y")

    result = _maintain(spark, source, work, recompute, [DS], _by_dataset, max_files_per_trigger)
    return result.read()


def merge_correction_stream(
    spark: SparkSession,
    points: DataFrame,
    source: str,
    work: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Applies arriving corrections to the stored point table batch by batch.

    The table starts as one row per point.  The merge keeps each point's
    latest correction key, so a late older correction never overwrites a
    newer one and a retried batch changes nothing.
    """
    table = VersionedTable(spark, f"{work}/point_table")
    if table.latest() is None:
        table.write(stored_points(distinct_points(points.select("point_id", DS, "x", "y"))))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(merge_corrections(table.read(), batch))

    stream = spark.readStream.schema(POINT_CORRECTIONS_SCHEMA)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    _run(stream.parquet(source).writeStream.foreachBatch(on_batch), f"{work}/checkpoint")
    return table.read()
