"""Tables written once under the shared folder and read back.

A written table cuts the lineage of what follows, survives lost executors and
keeps row ids and partition numbers fixed for every later read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointsieve.session import scratch_path

# Bytes of a row group, which is written from memory and read by one task: with many
# groups in a file, wide rows spread over as many tasks as the file's size asks for.
ROW_GROUP = 8 << 20


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named c0, c1, ..., which clash with no helper column,
    and the new name of each old one."""
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a fresh folder of the shared scratch space."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("parquet.block.size", ROW_GROUP).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
