"""A versioned Parquet table: every write is a new, complete version.

Versions live in ``<path>/version=<n>`` and count once their ``_SUCCESS``
marker exists, so a job that dies mid-write leaves the previous version in
force.  Readers always take the highest committed version.  This gives
MERGE-style updates (insert, update, delete) on plain Parquet with atomic
switch-over, on any Hadoop-compatible file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def committed_folders(spark: SparkSession, path: str, prefix: str) -> dict[str, str]:
    """Sub-folders of ``path`` named ``<prefix>...`` that hold a ``_SUCCESS``
    marker, by name."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return {}
    found = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found[name] = status.getPath().toString()
    return found


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root, root.getFileSystem(conf)

    def versions(self, committed: bool = True) -> list[int]:
        """Committed versions, ascending; all that were begun on request."""
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("version="):
                continue
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not committed or fs.exists(marker):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path}/version={v}")

    def write(self, df: DataFrame, partition_by: str | None = None) -> int:
        """Writes ``df`` as the next version and returns its number.

        A partitioned version sorts within the existing partitions rather than
        shuffling by the partition key, so a hot key is written by many tasks.
        """
        # A write that died leaves its folder, whose number stays unused.
        nxt = max(self.versions(committed=False), default=-1) + 1
        target = f"{self.path}/version={nxt}"
        if partition_by is None:
            df.write.mode("errorifexists").parquet(target)
        else:
            df.sortWithinPartitions(partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(target)
        return nxt


def publish(spark: SparkSession, path: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Commits ``df`` as the newest version of the result table at ``path`` and
    returns that version as written.  Earlier versions are left in place."""
    table = VersionedTable(spark, path)
    version = table.write(df, partition_by)
    # The declared schema keeps the type of the partition key and holds for no rows too.
    written = spark.read.schema(df.schema).parquet(f"{table.path}/version={version}")
    return written.select(*df.columns)
