"""Linearly interpolated group quantiles without holding a group in memory.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a group holding a third of the data would have to fit
in one task.  Here the two order statistics the interpolation needs are found
by distributed selection:

1. per group, n gives the ranks ``floor(h)`` and ``ceil(h)`` with
   ``h = (n - 1) * q``;
2. while a group's candidate interval still holds more than ``FINAL_ROWS``
   values, one pass buckets the values inside it into ``BUCKETS`` equal-width
   buckets, counts them (a partial aggregate), and narrows the interval to
   the buckets holding the two ranks;
3. the distinct values left per group, with their counts, give the two order
   statistics.

Every pass is an aggregate over (group, bucket); each pass divides the
candidate count by about ``BUCKETS``.  A group is also done once the buckets
that hold its ranks have one value each, however often it occurs, or once the
interval is as narrow as an allowed rank error.  The per-group interval table is
small and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.session import MAX_BROADCAST_ROWS, cut_lineage

BUCKETS = 4096
FINAL_ROWS = 20_000
MAX_PASSES = 64


def _small_or_checkpointed(df: DataFrame) -> DataFrame:
    rows = df.limit(MAX_BROADCAST_ROWS + 1).collect()
    if len(rows) <= MAX_BROADCAST_ROWS:
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    return cut_lineage(df)


def group_quantile(df: DataFrame, keys: list[str], value: str, q: float | str, rank_error: float = 0.0) -> DataFrame:
    """``(*keys, n, threshold)``: the interpolated q-quantile of ``value`` per
    group (numpy's 'linear' rule).  ``q`` is a number or a per-group column.

    With a ``rank_error`` the threshold may be a value whose rank is off by up to
    that share of the group, which saves passes.
    """
    qcol: Column = F.col(q) if isinstance(q, str) else F.lit(float(q))
    extra = [q] if isinstance(q, str) else []
    vals = df.select(*keys, F.col(value).cast("double").alias("v"), *extra)
    state = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("a"),
        F.max("v").alias("b"),
        *[F.first(c).alias(c) for c in extra],
    )
    h = (F.col("n") - 1).cast("double") * qcol
    state = state.withColumns(
        {
            "h": h,
            "r1": F.floor(h).cast("long"),
            "r2": F.ceil(h).cast("long"),
            "below": F.lit(0).cast("long"),
            "inside": F.col("n"),
            "single": F.lit(False),
        }
    )
    state = _small_or_checkpointed(state.select(*keys, "n", "h", "r1", "r2", "a", "b", "below", "inside", "single"))
    near = (F.col("a") == F.col("b")) | (F.col("inside") <= F.col("n") * F.lit(rank_error))
    data = vals.select(*keys, "v")
    for _ in range(MAX_PASSES):
        open_groups = state.where((F.col("inside") > FINAL_ROWS) & ~near & ~F.col("single"))
        if open_groups.isEmpty():
            break
        cand = data.join(open_groups.select(*keys, "a", "b"), keys).where(
            (F.col("v") >= F.col("a")) & (F.col("v") <= F.col("b"))
        )
        bucket = F.least(
            F.floor((F.col("v") - F.col("a")) / (F.col("b") - F.col("a")) * F.lit(float(BUCKETS))).cast("long"),
            F.lit(BUCKETS - 1),
        )
        hist = cand.withColumn("k", bucket).groupBy(*keys, "k").agg(
            F.count(F.lit(1)).alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi")
        )
        w = Window.partitionBy(*keys).orderBy("k")
        hist = hist.withColumn("upto", F.sum("c").over(w)).withColumn("before", F.col("upto") - F.col("c"))
        hist = hist.join(open_groups.select(*keys, "below", "r1", "r2"), keys)
        # Buckets holding rank r1 or r2 (ranks counted from the interval's start).
        holds1 = (F.col("r1") - F.col("below") >= F.col("before")) & (F.col("r1") - F.col("below") < F.col("upto"))
        holds2 = (F.col("r2") - F.col("below") >= F.col("before")) & (F.col("r2") - F.col("below") < F.col("upto"))
        chosen = hist.where(holds1 | holds2).groupBy(*keys).agg(
            F.min("lo").alias("na"),
            F.max("hi").alias("nb"),
            F.min("before").alias("skip"),
            (F.max("upto") - F.min("before")).alias("ninside"),
            F.bool_and(F.col("lo") == F.col("hi")).alias("nsingle"),
        )
        state = state.join(chosen, keys, "left").select(
            *keys,
            "n",
            "h",
            "r1",
            "r2",
            F.coalesce("na", "a").alias("a"),
            F.coalesce("nb", "b").alias("b"),
            (F.col("below") + F.coalesce("skip", F.lit(0))).alias("below"),
            F.coalesce("ninside", "inside").alias("inside"),
            F.coalesce("nsingle", "single").alias("single"),
        )
        state = _small_or_checkpointed(state)
    # An interval holding one repeated value, or no more rows than the allowed
    # error, is its own answer; of the others the distinct values are ranked.
    flat = state.where(near).select(*keys, "n", F.col("a").alias("threshold"))
    spread = state.where(~near)
    final = data.join(spread.select(*keys, "a", "b", "below", "r1", "r2"), keys).where(
        (F.col("v") >= F.col("a")) & (F.col("v") <= F.col("b"))
    )
    distinct = final.groupBy(*keys, "v", "below", "r1", "r2").agg(F.count(F.lit(1)).alias("c"))
    upto = F.col("below") + F.sum("c").over(Window.partitionBy(*keys).orderBy("v"))
    ranked = distinct.withColumn("upto", upto)
    # The order statistic of a rank is the first value that reaches beyond it.
    stats = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("upto") > F.col("r1"), F.col("v"))).alias("v1"),
        F.min(F.when(F.col("upto") > F.col("r2"), F.col("v"))).alias("v2"),
    )
    interpolated = spread.join(stats, keys).withColumn(
        "threshold", F.col("v1") + (F.col("h") - F.floor("h")) * (F.col("v2") - F.col("v1"))
    )
    return interpolated.select(*keys, "n", "threshold").unionByName(flat)
