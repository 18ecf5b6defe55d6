"""Linear fits, scores and searches against NumPy, on a small made-up table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargolens.plans import cleaning_jobs as cleaning, linear_jobs as linear
from cargolens.plans.design import shipment_design
from cargolens.sources.tables import FLAGS, LABEL


@pytest.fixture(scope="module")
def tables(spark, mixed, tmp_path_factory):
    """The made-up tables with a fee, flags and a hospital class in every row, as the models need them."""
    folder = str(tmp_path_factory.mktemp("linear"))
    for name in ("deliveries", "delivery_requests"):
        rows = spark.read.parquet(f"{mixed[0]}/{name}.parquet")
        flags = {c: F.when(F.col(c) == "Yes", "Yes").otherwise("No") for c in FLAGS}
        rows.withColumns(flags | {
            "Base_Transport_Fee": F.coalesce(F.nanvl("Base_Transport_Fee", F.lit(7.5)), F.lit(7.5)),
            "Hospital_Info": F.when(F.col("Hospital_Info") == "Wealthy", "Wealthy").otherwise("Working Class"),
        }).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def design(spark, tables):
    """Feature names, features, log costs and ids of the shipments, and features and ids of the requests."""
    d = shipment_design(spark, tables)
    train, score = d.train.toPandas(), d.score.toPandas()
    return (d.features, train[d.features].to_numpy(float), train[LABEL].to_numpy(), train["Hospital_Id"],
            score[d.features].to_numpy(float), score["Hospital_Id"])


def ridge(x, y, alpha):
    """Weights and intercept of the smallest squared error plus ``alpha`` times the squared weights."""
    centred = x - x.mean(0)
    w = np.linalg.solve(centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    return w, y.mean() - x.mean(0) @ w


def weights(table, names):
    found = {r["feature"]: r["coefficient"] for r in table.collect()}
    assert set(found) == {*names, "intercept"}
    return np.array([found[f] for f in names]), found["intercept"]


def test_least_squares_and_ridge(spark, tables, design):
    names, x, y, *_ = design
    w, b = weights(linear.ols_fit(spark, tables), names)
    centred = x - x.mean(0)
    best = np.linalg.lstsq(centred, y - y.mean(), rcond=1e-10)[0]
    assert x @ w + b == pytest.approx(centred @ best + y.mean(), abs=1e-5)
    w, b = weights(linear.ridge_fit(spark, tables), names)
    want, intercept = ridge(x, y, 1.0)
    assert w == pytest.approx(want, abs=1e-7) and b == pytest.approx(intercept, abs=1e-6)


def test_lasso_meets_the_conditions_of_its_minimum(spark, tables, design):
    names, x, y, *_ = design
    w, b = weights(linear.lasso_fit(spark, tables, 0.02), names)
    slope = (x - x.mean(0)).T @ (y - x @ w - b) / len(y)
    assert 0 < (w == 0).sum() < len(w)
    assert slope[w != 0] == pytest.approx(0.02 * np.sign(w[w != 0]), abs=1e-4)
    assert (np.abs(slope[w == 0]) <= 0.02 + 1e-4).all()


def test_request_prices(spark, tables, design):
    _, x, y, _, asked, ids = design
    scale = np.where(x.std(0) > 0, x.std(0), 1)
    w, b = ridge((x - x.mean(0)) / scale, y, 1.0)
    want = np.maximum(np.expm1((asked - x.mean(0)) / scale @ w + b), 0)
    got = sorted(tuple(r) for r in linear.score_requests_ridge(spark, tables).collect())
    expected = sorted(zip(ids, want))
    assert [i for i, _ in got] == [i for i, _ in expected]
    assert [v for _, v in got] == pytest.approx([v for _, v in expected], rel=1e-6, abs=1e-6)


def test_errors_on_both_sides(spark, tables, design):
    _, x, y, ids, *_ = design
    side = ids.map({r["Hospital_Id"]: r["split"] for r in cleaning.holdout_split(spark, tables).collect()}).to_numpy()
    w, b = ridge(x[side == "train"], y[side == "train"], 1.0)
    rows = linear.regression_metrics(spark, tables).collect()
    assert {r["split"] for r in rows} == {"train", "validation"}
    for r in rows:
        t = y[side == r["split"]]
        e = t - x[side == r["split"]] @ w - b
        assert (r["rows"], r["mse"], r["rmse"], r["mae"], r["r2"]) == pytest.approx(
            (len(t), (e ** 2).mean(), (e ** 2).mean() ** 0.5, np.abs(e).mean(), 1 - (e ** 2).mean() / t.var()), rel=1e-6)


def test_cross_validation_uses_the_assigned_folds(spark, tables, design):
    _, x, y, ids, *_ = design
    fold = ids.map({r["Hospital_Id"]: r["fold"] for r in cleaning.kfold_assign(spark, tables).collect()}).to_numpy()
    errors = {}
    for k in np.unique(fold):
        w, b = ridge(x[fold != k], y[fold != k], 1.0)
        errors[k] = ((y[fold == k] - x[fold == k] @ w - b) ** 2).mean()
    rows = linear.cross_validate_ridge(spark, tables).collect()
    assert {r["fold"]: r["mse"] for r in rows} == pytest.approx(errors, rel=1e-6)
    assert rows[0]["mean_mse"] == pytest.approx(np.mean(list(errors.values())), rel=1e-6)


def test_best_features(spark, tables, design):
    names, x, y, *_ = design
    rows = {r["feature"]: r for r in linear.select_k_best(spark, tables).collect()}
    for name, column in zip(names, x.T):
        if column.std() == 0:
            assert rows[name]["f_score"] is None
        else:
            r2 = np.corrcoef(column, y)[0, 1] ** 2
            assert rows[name]["f_score"] == pytest.approx(r2 / (1 - r2) * (len(y) - 2), rel=1e-6, abs=1e-9)
    assert sum(r["selected"] for r in rows.values()) == 10
