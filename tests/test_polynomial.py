"""Orders of scaling and squaring features against NumPy on the expanded rows themselves."""

import numpy as np
import pytest

from cargolens.operators import polynomial
from cargolens.operators.split import is_validation
from cargolens.plans import linear_jobs
from cargolens.plans.design import shipment_design
from cargolens.sources.tables import ID, LABEL


def _standard(x, train):
    spread = x[train].std(0)
    flat = np.ptp(x[train], axis=0) <= 1e-12 * np.abs(x[train]).max(0)
    return np.where(flat, 0, (x - x[train].mean(0)) / np.where(flat, 1, spread))


def _minmax(x, train):
    low, spread = x[train].min(0), np.ptp(x[train], axis=0)
    return np.where(spread > 0, (x - low) / np.where(spread > 0, spread, 1), 0)


def _select(x, y, train, keep=100):
    centred, target = x[train] - x[train].mean(0), y[train] - y[train].mean()
    size = (centred ** 2).sum(0)
    flat = np.ptp(x[train], axis=0) <= 1e-12 * np.abs(x[train]).max(0)
    share = np.where(flat, -1, (target @ centred) ** 2 / np.where(flat, 1, size) / (target @ target))
    return x[:, np.sort(np.lexsort((np.arange(len(share)), -share.round(10)))[:keep])]


def _errors(x, y, train, alpha=73.333):
    """Ridge by elimination in extended precision, which raw monomials need."""
    centre = x[train].mean(0)
    centred = (x[train] - centre).astype(np.longdouble)
    size = np.sqrt((centred ** 2).sum(0) + alpha)
    centred /= size
    system = np.column_stack([centred.T @ centred + np.diag(alpha / size ** 2), centred.T @ (y[train] - y[train].mean())])
    for k in range(len(size)):
        system[k] /= system[k, k]
        other = system[:, k].copy()
        other[k] = 0
        system -= np.outer(other, system[k])
    weights = system[:, -1] / size
    e = (y - y[train].mean() - (x - centre) @ weights).astype(float)
    return [np.sqrt((e[side] ** 2).mean()) for side in (train, ~train)]


def test_five_orders_equal_numpy(spark, tables_dir):
    design = shipment_design(spark, tables_dir)
    rows = design.train.withColumn("held", is_validation(ID, 0.2, 42)).toPandas()
    x, y, train = rows[design.features].to_numpy(float), rows[LABEL].to_numpy(), ~rows.held.to_numpy()
    raw, scaled = polynomial.expand(x), polynomial.expand(_standard(x, train))
    want = {"expand": raw, "expand,scale": _standard(raw, train), "scale,expand": scaled,
            "scale,expand,scale": _standard(scaled, train),
            "minmax,expand,select": _select(polynomial.expand(_minmax(x, train)), y, train)}
    got = {r.step_order: r for r in linear_jobs.polynomial_step_orders(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for order, terms in want.items():
        assert got[order].terms == terms.shape[1]
        assert [got[order].train_rmse, got[order].val_rmse] == pytest.approx(_errors(terms, y, train), rel=1e-6), order
    alone = {r.split: r for r in linear_jobs.polynomial_ridge(spark, tables_dir).collect()}
    assert got["scale,expand"].val_rmse == pytest.approx(alone["validation"].rmse, rel=1e-9)
    assert alone["train"].r2 == pytest.approx(1 - alone["train"].mse / y[train].var(), rel=1e-9)
