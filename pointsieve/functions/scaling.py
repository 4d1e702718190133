"""Min-max scaling to the unit range, per group or over a whole table.

Ranges are one aggregate pass.  Grouped ranges are one row per group and are
joined back with a checked broadcast, so the points themselves never shuffle.
Global ranges are four numbers, folded into the plan as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.numeric import unit_scale, unit_unscale
from pointsieve.session import bounded_broadcast, join_on


def column_ranges(df: DataFrame, by: list[str], cols: list[str]) -> DataFrame:
    """Row count and minimum and maximum of each column, per group of ``by``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return df.groupBy(*by).agg(*aggs)


def minmax_scale(
    df: DataFrame,
    by: list[str],
    cols: list[str],
    ranges: DataFrame | None = None,
    suffix: str = "_scaled",
    null_safe: bool = False,
) -> DataFrame:
    """Adds ``<c><suffix> = (c - min) / (max - min)`` per group, 0.0 on a flat axis.

    With an empty ``by`` the ranges are global and embedded as literals.
    """
    if ranges is None:
        ranges = column_ranges(df, by, cols)
    if not by:
        row = ranges.collect()[0]
        return df.withColumns(
            {
                f"{c}{suffix}": unit_scale(
                    F.col(c).cast("double"),
                    F.lit(row[f"{c}_min"]).cast("double"),
                    F.lit(row[f"{c}_max"]).cast("double"),
                )
                for c in cols
            }
        )
    bounds = ranges.select(*by, *[f"{c}_{e}" for c in cols for e in ("min", "max")])
    joined = join_on(df, bounded_broadcast(bounds), by, null_safe=null_safe)
    scaled = joined.withColumns(
        {
            f"{c}{suffix}": unit_scale(F.col(c).cast("double"), F.col(f"{c}_min"), F.col(f"{c}_max"))
            for c in cols
        }
    )
    return scaled.drop(*[f"{c}_{e}" for c in cols for e in ("min", "max")])


def minmax_unscale(
    df: DataFrame,
    by: list[str],
    scaled_cols: dict[str, str],
    ranges: DataFrame,
) -> DataFrame:
    """Maps scaled columns back to original units: ``s * (max - min) + min``.

    ``scaled_cols`` maps each output column to ``(scaled column, range column)``
    as ``{"cx": "cx_scaled:x"}``.
    """
    pairs = {out: spec.split(":") for out, spec in scaled_cols.items()}
    needed = sorted({rc for _, rc in pairs.values()})
    bounds = ranges.select(*by, *[f"{c}_{e}" for c in needed for e in ("min", "max")])
    joined = join_on(df, bounded_broadcast(bounds), by)
    out = joined.withColumns(
        {
            name: unit_unscale(F.col(sc), F.col(f"{rc}_min"), F.col(f"{rc}_max"))
            for name, (sc, rc) in pairs.items()
        }
    )
    return out.drop(*[f"{c}_{e}" for c in needed for e in ("min", "max")])
