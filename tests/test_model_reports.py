"""Searches, ensembles and coefficient reports against NumPy and pandas on the same prepared rows."""

import math

import numpy as np
import pandas as pd
import pytest

from cargolens.operators.split import is_validation, key_ranks
from cargolens.plans import linear_jobs, profile_jobs
from cargolens.plans.design import shipment_design
from cargolens.sources.tables import ID, LABEL, deliveries

ALPHAS = [10.0 ** k for k in range(-2, 6)]


@pytest.fixture(scope="module")
def rows(spark, tables_dir):
    """Features, label, side and fold of every labelled shipment, and the features of the requests."""
    design = shipment_design(spark, tables_dir)
    folds = key_ranks(deliveries(spark, tables_dir), ID, 42).selectExpr(ID, "int(rank % 10) fold")
    table = design.train.withColumn("held", is_validation(ID, 0.2, 42)).join(folds, ID).toPandas()
    return design.features, table, design.score.toPandas()


def _ridge(x, y, alpha):
    centre = x.mean(0)
    w = np.linalg.solve((x - centre).T @ (x - centre) + alpha * np.eye(x.shape[1]), (x - centre).T @ (y - y.mean()))
    return w, y.mean() - centre @ w


def _lasso(x, y, alpha):
    """Coordinate descent on (SSE / 2n) + alpha * |w|, on the rows themselves."""
    centre = x.mean(0)
    x, y0, w = x - centre, y - y.mean(), np.zeros(x.shape[1])
    size, rest = (x ** 2).mean(0), y0.copy()
    for _ in range(20_000):
        before = w.copy()
        for j in np.flatnonzero(size):
            rho = x[:, j] @ rest / len(y) + size[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0) / size[j]
            rest += x[:, j] * (w[j] - new)
            w[j] = new
        if np.abs((w - before) * np.sqrt(size)).max() < 1e-11:
            break
    return w, y.mean() - centre @ w


@pytest.fixture(scope="module")
def cross_validated(rows):
    names, table, _ = rows
    x, y, fold = table[names].to_numpy(float), table[LABEL].to_numpy(), table.fold.to_numpy()
    def mean_error(alpha):
        errors = []
        for k in range(10):
            w, b = _ridge(x[fold != k], y[fold != k], alpha)
            errors.append(((y[fold == k] - b - x[fold == k] @ w) ** 2).mean())
        return np.mean(errors)
    return mean_error


def test_two_rounds_of_search_and_refit(spark, tables_dir, rows, cross_validated):
    names, table, _ = rows
    got = linear_jobs.coarse_to_fine_search(spark, tables_dir).toPandas()
    assert np.allclose(got[got["round"] == 1].alpha, ALPHAS)
    best = min(ALPHAS, key=cross_validated)
    assert np.allclose(got[got["round"] == 2].alpha, np.linspace(0.1 * best, 2 * best, 10))
    assert np.allclose(got.mean_mse, [cross_validated(a) for a in got.alpha], rtol=1e-7)
    assert got[got.best].mean_mse.item() == got.mean_mse.min()
    refit = linear_jobs.refit_best(spark, tables_dir).toPandas().set_index("feature")
    w, b = _ridge(table[names].to_numpy(float), table[LABEL].to_numpy(), best)
    assert set(refit.alpha) == {best}
    assert np.allclose(refit.coefficient[[*names, "intercept"]], [*w, b], rtol=1e-6, atol=1e-9)


def test_sweep_best_trial_and_leaderboard(spark, tables_dir, rows):
    names, table, _ = rows
    x, y, held = table[names].to_numpy(float), table[LABEL].to_numpy(), table.held.to_numpy()
    spread = x[~held].std(0)
    x = (x - x[~held].mean(0)) / np.where(spread > 0, spread, 1)
    want = {}
    for model, fit, alphas in (("ridge", _ridge, ALPHAS), ("lasso", _lasso, ALPHAS)):
        for alpha in alphas:
            w, b = fit(x[~held], y[~held], alpha)
            e = y - b - x @ w
            want[model, alpha] = [math.sqrt((e[side] ** 2).mean()) for side in (~held, held)] + [np.abs(e[held]).mean()]
    sweep = linear_jobs.linear_alpha_sweep(spark, tables_dir).toPandas().set_index(["model", "alpha"])
    assert len(sweep) == 16
    for key, values in want.items():
        assert sweep.loc[key, ["train_rmse", "val_rmse", "val_mae"]].tolist() == pytest.approx(values, rel=1e-6), key
    order = sorted(want, key=lambda k: (round(want[k][1], 9), k[1], k[0] != "ridge"))
    board = linear_jobs.leaderboard(spark, tables_dir).toPandas().sort_values("rank")
    assert list(zip(board.model, board.alpha)) == order
    best = {r.scope: (r.model, r.alpha) for r in linear_jobs.best_trial(spark, tables_dir).collect()}
    assert best["all"] == order[0] and best["lasso"] == next(k for k in order if k[0] == "lasso")


def test_ensemble_and_summary_of_predictions(spark, tables_dir, rows):
    names, table, score = rows
    x, y, new = table[names].to_numpy(float), table[LABEL].to_numpy(), score[names].to_numpy(float)
    centre = x.mean(0)
    size = np.where(x.std(0) > 0, x.std(0), 1)
    ols = np.linalg.lstsq((x - centre) / size, y - y.mean(), rcond=1e-10)[0] / size
    fits = [(ols, y.mean() - centre @ ols), _ridge(x, y, 1.0), _lasso(x, y, 0.00025)]
    want = np.maximum(np.expm1(np.mean([b + new @ w for w, b in fits], axis=0)), 0)
    got = linear_jobs.average_ensemble(spark, tables_dir).toPandas().set_index(ID)[LABEL]
    assert np.allclose(got[score[ID]], want, rtol=1e-3)
    w, b = _ridge((x - centre) / size, y, 1.0)
    priced = np.maximum(np.expm1(b + (new - centre) / size @ w), 0)
    summary = linear_jobs.prediction_summary(spark, tables_dir).first()
    assert list(summary) == pytest.approx([len(priced), priced.mean(), priced.std(), priced.min(), priced.max()], rel=1e-6)


def test_errors_in_cost_units_gap_and_target_choice(spark, tables_dir, rows):
    names, table, _ = rows
    x, y, held = table[names].to_numpy(float), table[LABEL].to_numpy(), table.held.to_numpy()
    w, b = _ridge(x[~held], y[~held], 1.0)
    log_error, cost = y - b - x @ w, np.expm1(y)
    error = cost - np.expm1(b + x @ w)
    got = {r.split: r for r in linear_jobs.original_scale_metrics(spark, tables_dir).collect()}
    for split, side in (("train", ~held), ("validation", held)):
        assert [got[split].rmse, got[split].mae, got[split].r2] == pytest.approx(
            [(error[side] ** 2).mean() ** 0.5, np.abs(error[side]).mean(), 1 - (error[side] ** 2).mean() / cost[side].var()], rel=1e-6)
    gap = linear_jobs.overfit_gap(spark, tables_dir).first()
    assert gap.gap == pytest.approx((log_error[~held] ** 2).mean() - (log_error[held] ** 2).mean(), rel=1e-6)
    w, b = _ridge(x[~held], cost[~held], 1.0)
    want = {"log": (error[held] ** 2).mean() ** 0.5, "raw": ((cost - b - x @ w)[held] ** 2).mean() ** 0.5}
    chosen = {r.target: (r.val_rmse, r.chosen) for r in linear_jobs.target_transform_search(spark, tables_dir).collect()}
    assert {k: v[0] for k, v in chosen.items()} == pytest.approx(want, rel=1e-6)
    assert [k for k, v in chosen.items() if v[1]] == [min(want, key=want.get)]


def test_coefficient_reports(spark, tables_dir, rows):
    names, table, _ = rows
    x, y = table[names].to_numpy(float), table[LABEL].to_numpy()
    weights = pd.Series(_ridge(x, y, 1.0)[0], names)
    top = linear_jobs.top_coefficients(spark, tables_dir).toPandas()
    assert top.Feature.tolist() == weights[weights != 0].abs().sort_values(ascending=False).index[:20].tolist()
    kept = {a: set(np.array(names)[np.abs(_lasso(x, y, a)[0]) > 1e-9]) for a in (0.00025, 0.002)}
    sparse = linear_jobs.sparsity_report(spark, tables_dir).first()
    assert (sparse.features, sparse.nonzero) == (len(names), len(kept[0.00025]))
    overlap = {r.feature: r.kept_by for r in linear_jobs.selection_overlap(spark, tables_dir).collect()}
    assert {f for f, by in overlap.items() if by != "b_only"} == kept[0.00025]
    assert {f for f, by in overlap.items() if by != "a_only"} == kept[0.002]
    groups = {r.group_name: (r.features, r.kept) for r in linear_jobs.selection_by_group(spark, tables_dir).collect()}
    assert sum(n for n, _ in groups.values()) == len(names) and sum(k for _, k in groups.values()) == len(kept[0.00025])
    years = [n for n in names if n.startswith("Order_Year_Num_")]
    assert groups["order_year"] == (len(years), len(kept[0.00025] & set(years)))
    named = {(r.feature, r.group_name) for r in linear_jobs.feature_groups(spark, tables_dir).collect()}
    assert {("Days_to_Delivery", "date"), ("CrossBorder_Shipping", "flag"), ("Equipment_Weight", "other")} <= named


def test_numeric_text_columns(spark, tables_dir):
    got = {r.column_name: r.asDict() for r in profile_jobs.infer_numeric_types(spark, tables_dir).collect()}
    assert "Equipment_Weight" in got and "Supplier_Name" in got
    assert got["Equipment_Weight"] != got["Supplier_Name"]
