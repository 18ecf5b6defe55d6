"""Linear models on degree-two monomials, from one pass over the rows.

The pass gathers the products of all monomials of the standardised features.  A monomial of features that are
scaled in another way (or not at all) is a sum of these, so the statistics of any order of scaling and
expanding follow from small matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cargolens.operators.task_state import fold_rows

ROWS = 4096  # rows expanded at once


@dataclass
class Scales:
    """Per feature: what is subtracted and what it is divided by, in standard, raw and min-max form."""

    mean: np.ndarray
    std: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def affine(self, form: str) -> tuple[np.ndarray, np.ndarray]:
        """(a, b) with feature = a + b * standardised feature."""
        if form == "scale":
            return np.zeros_like(self.mean), np.ones_like(self.mean)
        if form == "raw":
            return self.mean, self.std
        spread = self.high - self.low
        inverse = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)
        return (self.mean - self.low) * inverse, self.std * inverse


@dataclass
class Monomials:
    """Centred products of all standardised monomials and the label, over one side."""

    n: float
    mean: np.ndarray
    products: np.ndarray


@dataclass
class Expansion:
    """Statistics of both sides, and which monomials are constant on the training side, by form."""

    scales: Scales
    sides: dict[str, Monomials]
    constant: dict[str, np.ndarray]

    def terms(self, form: str) -> np.ndarray:
        """Each monomial of features in ``form`` as a sum of standardised monomials, one per column."""
        a, b = self.scales.affine(form)
        p = len(a)
        i, j = np.triu_indices(p)
        quad = np.arange(len(i)) + p
        out = np.zeros((p + len(i), p + len(i)))
        out[np.arange(p), np.arange(p)] = b
        out[quad, quad] = b[i] * b[j]
        np.add.at(out, (j, quad), a[i] * b[j])
        np.add.at(out, (i, quad), a[j] * b[i])
        out[:, self.constant[form]] = 0.0
        return out


def expand(x: np.ndarray) -> np.ndarray:
    """All monomials of degree 1 and 2 of each row."""
    i, j = np.triu_indices(x.shape[1])
    return np.hstack([x, x[:, i] * x[:, j]])


FORMS = ("raw", "scale", "minmax")


def gather(rows: DataFrame, features: list[str], label: str, validation: Column) -> Expansion:
    """Statistics of the training and validation side; everything is learned on the training side."""
    p = len(features)
    plain = rows.select(*[F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(features)],
                        F.col(label).cast("double").alias("y"), validation.alias("held"))
    kinds = (("m", F.avg), ("s", F.stddev_pop), ("l", F.min), ("h", F.max))
    known = plain.where("not held").agg(*[f(f"x{i}").alias(f"{k}{i}") for k, f in kinds for i in range(p)]).first()
    if known["m0"] is None:
        raise ValueError("no training rows")
    mean, std, low, high = (np.array([known[f"{k}{i}"] for i in range(p)], float) for k, _ in kinds)
    scales = Scales(mean, np.where((std > 0) & (high > low), std, 1.0), low, high)
    m = p + p * (p + 1) // 2
    cells, spread = (m + 2) ** 2, len(FORMS) * m

    def split(state: np.ndarray):
        return state[:2 * cells].reshape(2, m + 2, m + 2), state[2 * cells:].reshape(2, len(FORMS), m)

    def fold(state, batch: pa.RecordBatch):
        if state is None:
            state = np.concatenate([np.zeros(2 * cells), np.full(2 * spread, -np.inf)])
        sums, ends = split(state)
        table = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(p + 2)])
        if np.isnan(table).any():
            raise ValueError("a feature or the label is missing (null or NaN)")
        for at in range(0, len(table), ROWS):
            part = table[at:at + ROWS]
            z = (part[:, :p] - scales.mean) / scales.std
            whole = np.hstack([np.ones((len(part), 1)), expand(z), part[:, p:p + 1]])
            for side in (0, 1):
                own = whole[part[:, -1] == side]
                sums[side] += own.T @ own
            train = part[:, -1] == 0
            if train.any():
                for k, form in enumerate(FORMS):
                    a, b = scales.affine(form)
                    values = expand(part[train, :p] if form == "raw" else a + b * z[train])
                    ends[0, k] = np.maximum(ends[0, k], values.max(0))
                    ends[1, k] = np.maximum(ends[1, k], -values.min(0))
        return state

    def merge(states):
        out = states[0].copy()
        for state in states[1:]:
            out[:2 * cells] += state[:2 * cells]
            np.maximum(out[2 * cells:], state[2 * cells:], out=out[2 * cells:])
        return out

    sums, ends = split(fold_rows(plain, fold, merge, fan_in=16))
    sides = {}
    for name, found in zip(("train", "validation"), sums):
        n = max(found[0, 0], 1.0)
        mean = found[0, 1:] / n
        sides[name] = Monomials(found[0, 0], mean, found[1:, 1:] - n * np.outer(mean, mean))
    high, low = ends[0], -ends[1]
    constant = {form: high[k] - low[k] <= 1e-12 * np.maximum(np.abs(high[k]), np.abs(low[k])) for k, form in enumerate(FORMS)}
    return Expansion(scales, sides, constant)


def ridge_errors(found: Expansion, terms: np.ndarray, alpha: float) -> dict[str, tuple[float, float]]:
    """(MSE, R^2) per side of a ridge with a free intercept on ``terms``, fitted on the training side."""
    train = found.sides["train"]
    values, axes = np.linalg.eigh(train.products[:-1, :-1])
    values = np.maximum(values, 0)
    real = values > len(values) * np.finfo(float).eps * values[-1]
    root = np.sqrt(values[real])[:, None] * axes[:, real].T  # root.T @ root gives the products back
    rows = root @ terms
    size = np.sqrt((rows ** 2).sum(0) + alpha)  # raw monomials differ by many orders of magnitude
    wanted = axes[:, real].T @ train.products[:-1, -1] / np.sqrt(values[real])
    stacked = np.vstack([rows / size, np.diag(np.sqrt(alpha) / size)])
    weights = terms @ (np.linalg.lstsq(stacked, np.append(wanted, np.zeros(len(size))), rcond=1e-15)[0] / size)
    intercept = train.mean[-1] - train.mean[:-1] @ weights
    out = {}
    for name, side in found.sides.items():
        bias = side.mean[-1] - intercept - side.mean[:-1] @ weights
        sse = (side.products[-1, -1] - 2 * weights @ side.products[:-1, -1]
               + weights @ side.products[:-1, :-1] @ weights + side.n * bias ** 2)
        total = side.products[-1, -1]
        out[name] = (sse / side.n, 1 - sse / total) if side.n and total > 0 else (float("nan"), float("nan"))
    return out


def standardised(found: Expansion, terms: np.ndarray) -> np.ndarray:
    """Terms divided by their training deviation; constant ones stay 0."""
    train = found.sides["train"]
    variance = np.einsum("ij,ij->j", terms, train.products[:-1, :-1] @ terms) / train.n
    return terms / np.where(terms.any(0) & (variance > 0), np.sqrt(np.maximum(variance, 0)), 1.0)


def most_correlated(found: Expansion, terms: np.ndarray, keep: int) -> np.ndarray:
    """The ``keep`` terms of highest F score; scores that are equal up to rounding go to the earlier term."""
    train = found.sides["train"]
    variance = np.einsum("ij,ij->j", terms, train.products[:-1, :-1] @ terms)
    shared = (terms.T @ train.products[:-1, -1]) ** 2
    share = np.divide(shared, variance * train.products[-1, -1], out=np.full(len(variance), -1.0),
                      where=terms.any(0) & (variance > 0))
    order = np.argsort(-share, kind="stable")
    step = np.diff(share[order], prepend=share[order[:1]])
    level = np.cumsum(np.abs(step) > 1e-9 * np.abs(share[order]))
    order = order[np.lexsort((order, level))]
    return terms[:, np.sort(order[:keep])]
