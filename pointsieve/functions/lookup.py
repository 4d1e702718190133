"""Lookups by keys of which some hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many of the most frequent keys are looked up by broadcast; all others together
# hold too few rows each to burden a task.
HEAVY = 1000
# Keys with fewer rows never count as frequent.
FEW = 1000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row for each key at
    most; null where it has none.

    Rows of frequent keys stay where they are and find theirs in a broadcast table
    of bounded size.  Only the others are shuffled, so no task gets all rows of a
    frequent key.  ``rows`` are read several times and should be materialised.
    """
    often = rows.groupBy(*keys).agg(F.count("*").alias("__n")).where(F.col("__n") > FEW)
    often = often.orderBy(F.desc("__n"), *keys).limit(HEAVY)
    own = often.join(table, keys, "left")
    marked = rows.join(F.broadcast(own), keys, "left")
    rest = marked.where(F.col("__n").isNull()).select(*rows.columns).join(table, keys, "left")
    return marked.where(F.col("__n").isNotNull()).drop("__n").unionByName(rest)
