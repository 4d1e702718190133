"""Column expressions for numeric hygiene."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-null, non-NaN, finite value; false otherwise (never null)."""
    c = as_col(c)
    return F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(INF)), F.lit(False))


def value_state(c: str | Column) -> Column:
    """'null', 'nan', 'inf' or 'ok' for one coordinate."""
    c = as_col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("nan"))
        .when(F.abs(c) == F.lit(INF), F.lit("inf"))
        .otherwise(F.lit("ok"))
    )


def unit_scale(value: Column, lo: Column, hi: Column) -> Column:
    """(v - lo) / (hi - lo), and 0.0 on a flat axis (hi = lo)."""
    return F.when(hi > lo, (value - lo) / (hi - lo)).otherwise(F.lit(0.0))


def unit_unscale(scaled: Column, lo: Column, hi: Column) -> Column:
    """Inverse of :func:`unit_scale`: s * (hi - lo) + lo."""
    return scaled * (hi - lo) + lo
