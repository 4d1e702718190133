"""Linear-autoencoder reconstruction error and percentile cuts.

A stack of linear layers with a width-1 bottleneck is one affine map of rank
at most one, and its mean squared error depends on the data only through the
mean and covariance.  The optimum projects onto the first principal axis
(Baldi and Hornik, 1989).  So a model per group is one ``groupBy`` of
population moments, and scoring is column arithmetic after a broadcast join
of the per-group model rows:

* 2-D: ``theta = atan2(2 cov, var_x - var_y) / 2`` and
  ``error = ((y - mean_y) cos theta - (x - mean_x) sin theta)^2 / 2``;
* N-d: the leading eigenvector u of the covariance, found per group from its
  moment row, and ``error = (|v - mu|^2 - ((v - mu) . u)^2) / d``.

The layered network itself can also be trained with Adam from the same
moments (:func:`train_layered`), since its loss is a quadratic form in them.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.quantiles import group_quantile
from pointsieve.session import bounded_broadcast, join_on

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Share of largest errors flagged by default: the 99.9th percentile.
QUANTILE = 0.999


def line_models(df: DataFrame, keys: list[str], x: str = "x_scaled", y: str = "y_scaled") -> DataFrame:
    """Per group: n, means, population variances and covariance, and the angle
    theta of the best rank-one line."""
    m = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.var_pop(x).alias("var_x"),
        F.var_pop(y).alias("var_y"),
        F.covar_pop(x, y).alias("cov"),
    )
    return m.withColumn("theta", F.atan2(F.col("cov") * 2, F.col("var_x") - F.col("var_y")) / 2)


def line_error(x: Column, y: Column) -> Column:
    """Mean squared reconstruction error of a point against its group's line."""
    r = (y - F.col("mean_y")) * F.cos("theta") - (x - F.col("mean_x")) * F.sin("theta")
    return r * r / 2


def score_reconstruction(
    df: DataFrame, keys: list[str], x: str = "x_scaled", y: str = "y_scaled", models: DataFrame | None = None
) -> DataFrame:
    """Every row with its group's model and ``error``."""
    if models is None:
        models = line_models(df, keys, x, y)
    joined = join_on(df, bounded_broadcast(models.select(*keys, "mean_x", "mean_y", "theta")), keys)
    return joined.withColumn("error", line_error(F.col(x), F.col(y)))


def flag_above_quantile(scored: DataFrame, keys: list[str], q: float | str = QUANTILE, score: str = "error") -> DataFrame:
    """Adds the group's exact interpolated q-quantile ``threshold`` and
    ``is_outlier`` (score strictly above it)."""
    cuts = group_quantile(scored, keys, score, q)
    out = join_on(scored, bounded_broadcast(cuts.select(*keys, "threshold")), keys)
    return out.withColumn("is_outlier", F.col(score) > F.col("threshold"))


def flag_above_approx_quantile(
    scored: DataFrame,
    keys: list[str],
    q: float = QUANTILE,
    score: str = "error",
    rank_error: float = 0.0004,
) -> DataFrame:
    """Like :func:`flag_above_quantile`, but the threshold's rank may be off by
    ``rank_error`` of the group's rows, so the selection ends sooner."""
    cuts = group_quantile(scored, keys, score, q, rank_error)
    out = join_on(scored, bounded_broadcast(cuts.select(*keys, "threshold")), keys)
    return out.withColumn("is_outlier", F.col(score) > F.col("threshold"))


# ------------------------------------------------------------------ N-d


def vector_moments(df: DataFrame, keys: list[str], features: str, dims: int) -> DataFrame:
    """Per group: n, the mean vector and the population covariance matrix
    (flattened, row-major), from sums of products in one aggregate."""
    e = [F.try_element_at(features, F.lit(i + 1)) for i in range(dims)]
    aggs = [F.count(F.lit(1)).alias("n"), F.max(F.size(features)).alias("d")]
    aggs += [F.avg(e[i]).alias(f"m{i}") for i in range(dims)]
    aggs += [F.covar_pop(e[i], e[j]).alias(f"c{i}_{j}") for i in range(dims) for j in range(i, dims)]
    return df.groupBy(*keys).agg(*aggs)


def leading_axes(moments: DataFrame, keys: list[str], dims: int) -> DataFrame:
    """Per group: ``mu`` and ``u``, a unit leading eigenvector of the
    covariance, computed on the moment rows (one small matrix per group)."""
    key_types = dict(moments.dtypes)
    schema = ", ".join(f"{k} {key_types[k]}" for k in keys) + ", mu array<double>, u array<double>"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            d = int(row["d"])
            cov = np.zeros((d, d))
            for i in range(d):
                for j in range(i, d):
                    cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
            vals, vecs = np.linalg.eigh(cov)
            u = vecs[:, int(np.argmax(vals))]
            out.append([row[k] for k in keys] + [[float(row[f"m{i}"]) for i in range(d)], [float(v) for v in u]])
        return pd.DataFrame(out, columns=[*keys, "mu", "u"])

    return moments.groupBy(*keys).applyInPandas(solve, schema)


def score_vectors(df: DataFrame, keys: list[str], features: str, axes: DataFrame) -> DataFrame:
    """Every row with ``error = (|v - mu|^2 - ((v - mu) . u)^2) / d``."""
    joined = join_on(df, bounded_broadcast(axes), keys)
    centred = F.zip_with(features, "mu", lambda a, b: a - b)
    sq = F.aggregate(F.transform(centred, lambda t: t * t), F.lit(0.0), lambda acc, t: acc + t)
    proj = F.aggregate(F.zip_with(centred, "u", lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t)
    return joined.withColumn("error", (sq - proj * proj) / F.size(features))


# ------------------------------------------------------- trained network

# Layer widths of the layered autoencoder: 2 -> 2 -> 3 -> 2 -> 1 -> 2 -> 3 -> 2.
LAYER_WIDTHS = (2, 2, 3, 2, 1, 2, 3, 2)


# Training has settled when the best loss fell by less than this share (or is
# this small) over so many steps.
SETTLED_SHARE = 1e-3
SETTLED_LOSS = 1e-12
SETTLED_STEPS = 1000


def _adam_fit(mu, cov, n, widths, lr, epochs, batch, seed):
    """Adam on the population mean squared error of a linear layer stack.

    The loss is quadratic in the data, so its value and exact gradient over
    the whole group follow from 2d sigma points that share its mean and
    covariance.  One step per mini-batch of the training schedule
    (epochs x ceil(n / batch)); whatever the group's size, training ends once the
    loss has settled.
    """
    d = len(mu)
    rng = np.random.default_rng(seed)
    layers = []
    for fan_in, fan_out in zip(widths[:-1], widths[1:]):
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        layers.append([rng.uniform(-limit, limit, (fan_out, fan_in)), np.zeros(fan_out)])
    vals, vecs = np.linalg.eigh(cov)
    root = vecs * np.sqrt(np.clip(vals, 0.0, None))
    pts = np.concatenate([mu + np.sqrt(d) * root.T, mu - np.sqrt(d) * root.T])
    wts = np.full(len(pts), 1.0 / len(pts))
    m1 = [[np.zeros_like(w), np.zeros_like(b)] for w, b in layers]
    m2 = [[np.zeros_like(w), np.zeros_like(b)] for w, b in layers]
    b1, b2, tiny = 0.9, 0.999, 1e-7
    scheduled = int(epochs * np.ceil(n / batch))
    loss = best = before = np.inf
    t = 0
    while t < scheduled:
        if t % SETTLED_STEPS == 0 and t:
            if best <= SETTLED_LOSS or best > before * (1 - SETTLED_SHARE):
                break
            before = best
        t += 1
        acts = [pts]
        for w, b in layers:
            acts.append(acts[-1] @ w.T + b)
        diff = acts[-1] - pts
        loss = float((wts[:, None] * diff * diff).sum() / d)
        best = min(best, loss)
        grad = 2.0 * wts[:, None] * diff / d
        for li in range(len(layers) - 1, -1, -1):
            w, b = layers[li]
            gw = grad.T @ acts[li]
            gb = grad.sum(axis=0)
            grad = grad @ w
            for slot, g in ((0, gw), (1, gb)):
                m1[li][slot] = b1 * m1[li][slot] + (1 - b1) * g
                m2[li][slot] = b2 * m2[li][slot] + (1 - b2) * g * g
                mh = m1[li][slot] / (1 - b1**t)
                vh = m2[li][slot] / (1 - b2**t)
                layers[li][slot] = layers[li][slot] - lr * mh / (np.sqrt(vh) + tiny)
    a = np.eye(d)
    c = np.zeros(d)
    for w, b in layers:
        a = w @ a
        c = w @ c + b
    return a, c, loss, t


def train_layered(
    moments: DataFrame,
    keys: list[str],
    widths: tuple[int, ...] = LAYER_WIDTHS,
    lr: float = 0.001,
    epochs: int = 25,
    batch: int = 32,
    seed: int = 42,
) -> DataFrame:
    """Per group: the trained map ``x -> A x + c`` (``matrix`` row-major,
    ``offset``), its final loss, the optimal rank-one loss and the steps taken.

    ``moments`` holds n, mean_x, mean_y, var_x, var_y and cov per group.
    """
    key_types = dict(moments.dtypes)
    schema = (
        ", ".join(f"{k} {key_types[k]}" for k in keys)
        + ", n long, steps long, loss double, optimal_loss double, matrix array<double>, offset array<double>"
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            mu = np.array([row["mean_x"], row["mean_y"]], dtype=float)
            cov = np.array([[row["var_x"], row["cov"]], [row["cov"], row["var_y"]]], dtype=float)
            a, c, loss, steps = _adam_fit(mu, cov, int(row["n"]), widths, lr, epochs, batch, seed)
            optimal = float(np.linalg.eigvalsh(cov)[0] / 2)
            out.append([row[k] for k in keys] + [int(row["n"]), steps, loss, optimal, a.ravel().tolist(), c.tolist()])
        return pd.DataFrame(out, columns=[*keys, "n", "steps", "loss", "optimal_loss", "matrix", "offset"])

    return moments.groupBy(*keys).applyInPandas(fit, schema)
