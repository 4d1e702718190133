"""Session-level helpers: durable scratch space and checked broadcasts.

Jobs that iterate (k-means rounds, component propagation, quantile
refinement) cut their lineage with reliable checkpoints written under the
folder the session names in ``spark.checkpoint.dir``.  Small per-group tables
are broadcast only after their row count has been checked.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A per-group summary row is a handful of numbers; this many stay well below
# the executor memory a broadcast may take.
MAX_BROADCAST_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a shared folder for checkpoints"
            )
        # A single-machine session: its own disk is the shared folder.
        root = tempfile.mkdtemp(prefix="pointsieve-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder for one intermediate table."""
    return f"{checkpoint_root(spark)}/pointsieve/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Where jobs write their result tables: ``spark.pointsieve.output.dir`` or
    a folder beside the checkpoints."""
    out = spark.conf.get("spark.pointsieve.output.dir", None)
    if out:
        return out.rstrip("/")
    return f"{checkpoint_root(spark)}/pointsieve-output"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: the result survives the loss of any executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a fresh folder of the scratch space: for large
    tables that are read several times, as it is smaller than a checkpoint and
    each reader takes only the columns it needs."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise a small summary table and mark it for broadcast when its
    row count is within ``max_rows``; otherwise return it for a shuffle join."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on same-named key columns, keeping one copy of each key.

    With ``null_safe`` a null key matches a null key, so a null group is a
    group of its own, as in a window partition.
    """
    if not null_safe:
        return left.join(right, on=keys, how=how)
    renamed = right.select(
        *[F.col(k).alias(f"__rk_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = [left[k].eqNullSafe(renamed[f"__rk_{k}"]) for k in keys]
    joined = left.join(renamed, on=cond, how=how)
    return joined.drop(*[f"__rk_{k}" for k in keys])
