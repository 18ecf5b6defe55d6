"""Linear regression from sufficient statistics gathered in one distributed pass.

For a design ``X`` (p named numeric columns) and label ``y``, one Spark aggregate per group
(a fold, a split, or everything) yields ``n``, the sums and the cross-product sums of
``[X, y]``; partial aggregation happens map-side, so the pass costs one scan and a shuffle of
p^2 numbers per partition, whatever the row count.  Everything else happens on these p x p
matrices on the driver:

* ordinary least squares (minimum-norm when the design is rank-deficient),
* ridge ``SSE + alpha * |w|^2``,
* lasso ``SSE / 2n + alpha * |w|_1`` and elastic net
  ``SSE / 2n + alpha * (r * |w|_1 + (1 - r) / 2 * |w|^2``, by coordinate descent on the
  covariance matrix followed by an exact solve on the active set,

all with a free intercept, optionally on standardised features.  Because group statistics
merge exactly, k-fold cross-validation of any number of penalties needs the same single
pass: the training statistics of fold k are "all groups but k", and the fold's squared error
follows from its own statistics in closed form.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


@dataclass
class Moments:
    """Centred sufficient statistics of ``[X, y]`` over a set of rows."""

    n: float
    mean_x: np.ndarray
    mean_y: float
    sxx: np.ndarray  # sum (x - mean_x)(x - mean_x)'
    sxy: np.ndarray  # sum (x - mean_x)(y - mean_y)
    syy: float

    def merge(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        if n == 0:
            return self
        dx = other.mean_x - self.mean_x
        dy = other.mean_y - self.mean_y
        f = self.n * other.n / n
        return Moments(
            n=n,
            mean_x=self.mean_x + dx * other.n / n,
            mean_y=self.mean_y + dy * other.n / n,
            sxx=self.sxx + other.sxx + f * np.outer(dx, dx),
            sxy=self.sxy + other.sxy + f * dx * dy,
            syy=self.syy + other.syy + f * dy * dy,
        )


def merge_all(parts: list[Moments]) -> Moments:
    out = parts[0]
    for m in parts[1:]:
        out = out.merge(m)
    return out


def _partial_cross_products(q: int, has_group: bool):
    """Per-partition sums of ``[1, X, y]`` outer products, emitted in long form.

    Runs on Arrow batches with NumPy; each partition emits one row per group and matrix
    cell, so the rows that leave a task are bounded by groups x (q + 1)^2.
    """
    def run(batches):
        import numpy as np
        import pandas as pd

        acc: dict = {}
        for pdf in batches:
            keys = pdf["_g"].to_numpy() if has_group else np.zeros(len(pdf), dtype=np.int64)
            z = pdf.drop(columns=["_g"]).to_numpy(dtype=np.float64) if has_group else \
                pdf.to_numpy(dtype=np.float64)
            if np.isnan(z).any():
                raise ValueError("a feature or the label is missing (null or NaN)")
            z = np.hstack([np.ones((len(z), 1)), z])
            for key in np.unique(keys):
                block = z[keys == key]
                acc[key] = acc.get(key, 0.0) + block.T @ block
        for key, mat in acc.items():
            iu = np.triu_indices(q + 1)
            yield pd.DataFrame({"_g": [str(key)] * len(iu[0]), "i": iu[0].astype(np.int32),
                                "j": iu[1].astype(np.int32), "v": mat[iu]})
    return run


def gram_moments(df: DataFrame, features: list[str], label: str,
                 by: str | None = None) -> dict:
    """Per value of ``by`` (or ``None`` for all rows): the ``Moments`` of features and label.

    One scan: every partition multiplies its Arrow batches out with NumPy and emits partial
    sums; a grouped Spark sum combines them.  Rows with a missing feature or label would bias
    the statistics, so they are rejected.
    """
    cols = features + [label]
    q = len(cols)
    x = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]
    sel = ([F.col(by).cast("string").alias("_g")] if by else []) + x
    schema = "_g string, i int, j int, v double"
    partial = df.select(*sel).mapInPandas(_partial_cross_products(q, bool(by)), schema)
    cells = partial.groupBy("_g", "i", "j").agg(F.sum("v").alias("v")).collect()
    mats: dict = {}
    for r in cells:
        m = mats.setdefault(r["_g"], np.zeros((q + 1, q + 1)))
        m[r["i"], r["j"]] = m[r["j"], r["i"]] = r["v"]
    out = {}
    integral = by is not None and isinstance(df.schema[by].dataType, IntegralType)
    for key, pm in mats.items():
        n = pm[0, 0]
        mean = pm[0, 1:] / n
        cen = pm[1:, 1:] - n * np.outer(mean, mean)
        constant = np.diag(cen) <= 1e-12 * np.diag(pm)[1:]  # only rounding is left of its spread
        cen[constant, :] = cen[:, constant] = 0.0
        mkey = (int(key) if integral else key) if by else None
        out[mkey] = Moments(n=float(n), mean_x=mean[:-1], mean_y=float(mean[-1]),
                            sxx=cen[:-1, :-1], sxy=cen[:-1, -1], syy=float(cen[-1, -1]))
    return out


@dataclass
class LinearFit:
    """Intercept and weights on the original feature scale."""

    features: list[str]
    intercept: float
    weights: np.ndarray

    def prediction(self) -> Column:
        """The prediction as one column expression (stays in whole-stage codegen)."""
        expr = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.weights):
            if w != 0.0:
                expr = expr + F.lit(float(w)) * F.col(f).cast("double")
        return expr

    def coefficient_rows(self) -> list[tuple[str, float]]:
        return [(f, float(w)) for f, w in zip(self.features, self.weights)] + [
            ("intercept", float(self.intercept))]


def _scales(m: Moments, standardize: bool) -> np.ndarray:
    if not standardize:
        return np.ones(len(m.mean_x))
    s = np.sqrt(np.maximum(np.diag(m.sxx), 0.0) / m.n)
    return np.where(s > 0, s, 1.0)


def _finish(features, m: Moments, w_scaled: np.ndarray, scale: np.ndarray) -> LinearFit:
    w = w_scaled / scale
    return LinearFit(features, float(m.mean_y - m.mean_x @ w), w)


def ridge(features: list[str], m: Moments, alpha: float,
          standardize: bool = False) -> LinearFit:
    """Minimise ``SSE + alpha * |w|^2`` (intercept free) on raw or standardised features."""
    d = _scales(m, standardize)
    a = m.sxx / np.outer(d, d) + alpha * np.eye(len(d))
    c = m.sxy / d
    if alpha > 0:
        w = np.linalg.solve(a, c)
    else:
        w = _min_norm(a, c)
    return _finish(features, m, w, d)


def _min_norm(a: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of ``a w = c`` for a symmetric PSD ``a``.

    The rank is decided on the unit-diagonal rescaling (so feature units do not matter); the
    solution is the pseudo-inverse restricted to that many leading eigenvectors of ``a``.
    """
    p = len(c)
    diag = np.diag(a)
    live = diag > 0
    w = np.zeros(p)
    if not live.any():
        return w
    sub = a[np.ix_(live, live)]
    dl = np.sqrt(np.diag(sub))
    ev = np.linalg.eigvalsh(sub / np.outer(dl, dl))
    rank = int((ev > ev.max() * 1e-11).sum())
    if rank == sub.shape[0]:
        w[live] = np.linalg.solve(sub, c[live])
        return w
    vals, vecs = np.linalg.eigh(sub)
    order = np.argsort(vals)[::-1][:rank]
    v = vecs[:, order]
    w[live] = v @ ((v.T @ c[live]) / vals[order])
    return w


def ols(features: list[str], m: Moments) -> LinearFit:
    """Least squares with intercept; minimum-norm weights if the design is rank-deficient."""
    return _finish(features, m, _min_norm(m.sxx, m.sxy), np.ones(len(features)))


def _coordinate_descent(s: np.ndarray, c: np.ndarray, n: float, l1: float, l2: float,
                        tol: float = 1e-12) -> np.ndarray:
    """Minimise ``(w'Sw - 2c'w) / 2n + l1 |w|_1 + l2 / 2 |w|^2`` and polish on the active set."""
    p = len(c)
    w = np.zeros(p)
    g = c.copy()  # c - S w
    diag = np.diag(s).copy()
    thr = n * l1
    den = diag + n * l2
    scale = np.maximum(np.sqrt(np.maximum(diag, 0.0)), 1e-300)
    for sweep in count():
        biggest = 0.0
        for j in range(p):
            if den[j] <= 0:
                continue
            rho = g[j] + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - thr, 0.0) / den[j]
            delta = new - w[j]
            if delta != 0.0:
                g -= s[:, j] * delta
                w[j] = new
                biggest = max(biggest, abs(delta) * scale[j])
        if sweep % 50 == 49 or biggest < tol:
            polished = _polish(s, c, n, l1, l2, w)
            if polished is not None:
                return polished
            if biggest < tol * 1e-3:
                return w


def _polish(s, c, n, l1, l2, w) -> np.ndarray | None:
    """Exact solution on the current active set and signs, if it satisfies the KKT rules."""
    active = np.flatnonzero(w != 0.0)
    p = len(c)
    out = np.zeros(p)
    if len(active):
        sign = np.sign(w[active])
        a = s[np.ix_(active, active)] + n * l2 * np.eye(len(active))
        try:
            out[active] = np.linalg.solve(a, c[active] - n * l1 * sign)
        except np.linalg.LinAlgError:
            return None
        if np.any(np.sign(out[active]) != sign):
            return None
    grad = c - s @ out - n * l2 * out
    inactive = np.setdiff1d(np.arange(p), active)
    if len(inactive) and np.any(np.abs(grad[inactive]) > n * l1 * (1 + 1e-9) + 1e-12):
        return None
    return out


def lasso(features: list[str], m: Moments, alpha: float,
          standardize: bool = False) -> LinearFit:
    """Minimise ``SSE / 2n + alpha * |w|_1`` with a free intercept."""
    return elastic_net(features, m, alpha, 1.0, standardize)


def elastic_net(features: list[str], m: Moments, alpha: float, l1_ratio: float,
                standardize: bool = False) -> LinearFit:
    """Minimise ``SSE / 2n + alpha * (r |w|_1 + (1 - r) / 2 |w|^2)`` with a free intercept."""
    d = _scales(m, standardize)
    s = m.sxx / np.outer(d, d)
    c = m.sxy / d
    w = _coordinate_descent(s, c, m.n, alpha * l1_ratio, alpha * (1.0 - l1_ratio))
    return _finish(features, m, w, d)


def sse(fit: LinearFit, m: Moments) -> float:
    """Sum of squared errors of ``fit`` on the rows summarised by ``m`` (closed form)."""
    w = fit.weights
    bias = m.mean_y - fit.intercept - m.mean_x @ w
    return float(m.syy - 2.0 * w @ m.sxy + w @ m.sxx @ w + m.n * bias * bias)


def mse_r2(fit: LinearFit, m: Moments) -> tuple[float, float]:
    e = sse(fit, m)
    r2 = 1.0 - e / m.syy if m.syy > 0 else float("nan")
    return e / m.n, r2


def lasso_objective(fit: LinearFit, m: Moments, alpha: float) -> float:
    return sse(fit, m) / (2 * m.n) + alpha * float(np.abs(fit.weights).sum())
