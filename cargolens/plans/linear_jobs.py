"""Linear model jobs over the shipment tables.

Every job reads the labelled and scoring tables from ``tables_dir`` and runs the standard
preparation; fits come from one pass of sufficient statistics (see ``operators.linear``),
so penalties, folds and model families add driver arithmetic on p x p matrices, not scans.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens import storage
from cargolens.functions.scalars import inverse_log1p
from cargolens.operators import linear, polynomial
from cargolens.operators.split import is_validation, key_ranks
from cargolens.plans.design import Design, shipment_design
from cargolens.sources.files import predictions_sink, trials_sink, write_table
from cargolens.sources.tables import ID, LABEL, deliveries

ALPHAS = [0.01, 0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0, 100000.0]
SEED = 42


def frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _all_moments(design: Design) -> linear.Moments:
    return linear.gram_moments(design.train, design.features, LABEL)[None]


def _split_moments(design: Design) -> dict:
    tagged = design.train.withColumn(
        "_side", F.when(is_validation(ID, 0.2, SEED), F.lit("validation")).otherwise("train"))
    return linear.gram_moments(tagged, design.features, LABEL, by="_side")


def _fold_moments(design: Design, spark: SparkSession, tables_dir: str, k: int = 10) -> dict:
    """Moments per fold.  Folds rank every shipment id, also those the preparation leaves out, so a
    shipment keeps its fold whatever rows a model is trained on."""
    ranks = key_ranks(deliveries(spark, tables_dir), ID, SEED)
    folds = ranks.select(ID, (F.col("rank") % k).cast("int").alias("fold"))
    return linear.gram_moments(design.train.join(folds, ID), design.features, LABEL, by="fold")


def coefficients_frame(spark, fit: linear.LinearFit) -> DataFrame:
    return frame(spark, fit.coefficient_rows(), "feature string, coefficient double")


# ---------------------------------------------------------------- single fits

def ols_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of the log cost on the prepared features (minimum norm if singular)."""
    d = shipment_design(spark, tables_dir)
    return coefficients_frame(spark, linear.ols(d.features, _all_moments(d)))


def ridge_fit(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge of the log cost on unscaled prepared features."""
    d = shipment_design(spark, tables_dir)
    return coefficients_frame(spark, linear.ridge(d.features, _all_moments(d), alpha))


def lasso_fit(spark: SparkSession, tables_dir: str, alpha: float = 0.00025) -> DataFrame:
    """Lasso of the log cost on unscaled prepared features."""
    d = shipment_design(spark, tables_dir)
    return coefficients_frame(spark, linear.lasso(d.features, _all_moments(d), alpha))


def elastic_net_fit(spark: SparkSession, tables_dir: str, alpha: float = 0.001,
                    l1_ratio: float = 0.5) -> DataFrame:
    """Elastic net on standardised features; coefficients on the standardised scale."""
    d = shipment_design(spark, tables_dir)
    m = _all_moments(d)
    fit = linear.elastic_net(d.features, m, alpha, l1_ratio, standardize=True)
    scale = np.sqrt(np.maximum(np.diag(m.sxx), 0.0) / m.n)
    scale = np.where(scale > 0, scale, 1.0)
    rows = [(f, float(w * s)) for f, w, s in zip(d.features, fit.weights, scale)]
    rows.append(("intercept", float(m.mean_y)))
    return frame(spark, rows, "feature string, coefficient double")


# ---------------------------------------------------------------- scoring

def _score(design: Design, fit: linear.LinearFit) -> DataFrame:
    return design.score.select(ID, inverse_log1p(fit.prediction(), 0.0).alias(LABEL))


def score_requests_ridge(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge on standardised features, fitted on all training rows; writes one predicted cost
    per request and a summary of the predictions, and returns the written predictions."""
    d = shipment_design(spark, tables_dir)
    fit = linear.ridge(d.features, _all_moments(d), alpha, standardize=True)
    run = storage.run_folder(spark, "score_requests_ridge")
    written = predictions_sink(_score(d, fit), f"{run}/predictions", ID, LABEL)
    trials_sink(prediction_stats(written), f"{run}/summary")
    return written


def prediction_stats(scored: DataFrame, col: str = LABEL) -> DataFrame:
    return scored.agg(F.count(F.col(col)).alias("rows"), F.avg(col).alias("mean"),
                      F.stddev_pop(col).alias("std"), F.min(col).alias("min"),
                      F.max(col).alias("max"))


def prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean, population std, min and max of the request predictions."""
    return prediction_stats(score_requests_ridge(spark, tables_dir))


def average_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of OLS, ridge (1.0) and lasso (0.00025) in log space, then expm1 floored at 0."""
    d = shipment_design(spark, tables_dir)
    m = _all_moments(d)
    fits = [linear.ols(d.features, m), linear.ridge(d.features, m, 1.0),
            linear.lasso(d.features, m, 0.00025)]
    mean = (fits[0].prediction() + fits[1].prediction() + fits[2].prediction()) / F.lit(3.0)
    return d.score.select(ID, inverse_log1p(mean, 0.0).alias(LABEL))


# ---------------------------------------------------------------- evaluation

def _metrics_rows(design: Design, fit: linear.LinearFit, original: bool) -> DataFrame:
    """rows, MSE, RMSE, MAE, R^2 per split, computed in one aggregate over the design."""
    side = F.when(is_validation(ID, 0.2, SEED), F.lit("validation")).otherwise(F.lit("train"))
    y, p = F.col(LABEL), fit.prediction()
    if original:
        y, p = F.expm1(y), F.expm1(p)
    scored = design.train.select(side.alias("split"), y.alias("y"), p.alias("p"))
    return regression_metrics_of(scored, "split")


def regression_metrics_of(scored: DataFrame, by: str, y: str = "y", p: str = "p") -> DataFrame:
    """MSE, RMSE, MAE and R^2 (about the group's own mean) per group, one aggregate."""
    e = F.col(y) - F.col(p)
    agg = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"), F.sum(e * e).alias("_sse"),
        F.var_pop(F.col(y)).alias("_var"))
    return agg.select(
        by, "rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("rows"))).alias("r2"))


def _ridge_on_train_side(design: Design, alpha: float = 1.0) -> linear.LinearFit:
    return linear.ridge(design.features, _split_moments(design)["train"], alpha)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation error of ridge (1.0) fitted on the hash training side."""
    d = shipment_design(spark, tables_dir)
    return _metrics_rows(d, _ridge_on_train_side(d), original=False)


def original_scale_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same errors after mapping label and prediction back with exp(v) - 1."""
    d = shipment_design(spark, tables_dir)
    return _metrics_rows(d, _ridge_on_train_side(d), original=True)


def overfit_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training MSE minus validation MSE of the ridge fit."""
    d = shipment_design(spark, tables_dir)
    parts = _split_moments(d)
    fit = linear.ridge(d.features, parts["train"], 1.0)
    tr = linear.mse_r2(fit, parts["train"])[0]
    va = linear.mse_r2(fit, parts["validation"])[0]
    return frame(spark, [(tr, va, tr - va)], "train_mse double, val_mse double, gap double")


# ---------------------------------------------------------------- cross-validation

def _cv_table(folds: dict, features: list[str], fitter) -> list[tuple[int, float, float, float]]:
    """(fold, rows, mse, r2) for each fold, training on the merge of all other folds."""
    keys = sorted(k for k in folds if k is not None)
    out = []
    for k in keys:
        train = linear.merge_all([folds[j] for j in keys if j != k])
        fit = fitter(features, train)
        mse, r2 = linear.mse_r2(fit, folds[k])
        out.append((int(k), int(folds[k].n), mse, r2))
    return out


def cross_validate_ridge(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ten-fold error of ridge; mean and population std of the fold MSEs on every row."""
    d = shipment_design(spark, tables_dir)
    rows = _cv_table(_fold_moments(d, spark, tables_dir), d.features, lambda f, m: linear.ridge(f, m, alpha))
    mses = np.array([r[2] for r in rows])
    return frame(spark, [r + (float(mses.mean()), float(mses.std())) for r in rows],
                 "fold int, rows bigint, mse double, r2 double, mean_mse double, std_mse double")


def _ridge_grid(folds: dict, features: list[str], alphas: list[float]):
    out = []
    for a in alphas:
        mses = np.array([r[2] for r in _cv_table(folds, features,
                                                 lambda f, m, a=a: linear.ridge(f, m, a))])
        out.append((a, float(mses.mean()), float(mses.std())))
    return out


def _ranked(grid):
    order = sorted(range(len(grid)), key=lambda i: (grid[i][1], grid[i][0]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(a, m, s, rank[i]) for i, (a, m, s) in enumerate(grid)]


def grid_search_cv_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge penalty chosen by ten-fold MSE over eight alphas; writes the trial table."""
    d = shipment_design(spark, tables_dir)
    rows = _ranked(_ridge_grid(_fold_moments(d, spark, tables_dir), d.features, ALPHAS))
    trials = frame(spark, rows, "alpha double, mean_mse double, std_mse double, rank int")
    return trials_sink(trials, storage.run_folder(spark, "grid_search_cv_ridge") + "/trials")


def coarse_to_fine_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-alpha grid, then ten even steps from 0.1x to 2x the winner on the same folds."""
    d = shipment_design(spark, tables_dir)
    folds = _fold_moments(d, spark, tables_dir)
    coarse = _ridge_grid(folds, d.features, ALPHAS)
    best = min(coarse, key=lambda r: (r[1], r[0]))[0]
    fine_alphas = list(np.linspace(0.1 * best, 2.0 * best, 10))
    fine = _ridge_grid(folds, d.features, [float(a) for a in fine_alphas])
    rows = [(1, a, m) for a, m, _ in coarse] + [(2, a, m) for a, m, _ in fine]
    winner = min(range(len(rows)), key=lambda i: (rows[i][2], rows[i][0], rows[i][1]))
    return frame(spark, [r + (i == winner,) for i, r in enumerate(rows)],
                 "round int, alpha double, mean_mse double, best boolean")


def refit_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge at the cross-validated best alpha, refitted on all labelled rows."""
    d = shipment_design(spark, tables_dir)
    folds = _fold_moments(d, spark, tables_dir)
    grid = _ranked(_ridge_grid(folds, d.features, ALPHAS))
    alpha = [g for g in grid if g[3] == 1][0][0]
    fit = linear.ridge(d.features, linear.merge_all(list(folds.values())), alpha)
    return frame(spark, [r + (alpha,) for r in fit.coefficient_rows()],
                 "feature string, coefficient double, alpha double")


def target_transform_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge on the raw cost versus on the log cost, compared by validation RMSE in cost
    units; the raw form wins a tie."""
    d = shipment_design(spark, tables_dir)
    raw = d.train.withColumn(LABEL, F.expm1(F.col(LABEL)))
    side = F.when(is_validation(ID, 0.2, SEED), F.lit("validation")).otherwise(F.lit("train"))
    log_fit = linear.ridge(d.features, _split_moments(d)["train"], 1.0)
    raw_parts = linear.gram_moments(raw.withColumn("_side", side), d.features, LABEL, "_side")
    raw_fit = linear.ridge(d.features, raw_parts["train"], 1.0)
    raw_rmse = math.sqrt(linear.mse_r2(raw_fit, raw_parts["validation"])[0])
    val = d.train.where(is_validation(ID, 0.2, SEED))
    err = F.expm1(F.col(LABEL)) - F.expm1(log_fit.prediction())
    log_rmse = math.sqrt(val.select(F.avg(err * err)).first()[0])
    rows = [("raw", raw_rmse, raw_rmse <= log_rmse), ("log", log_rmse, log_rmse < raw_rmse)]
    return frame(spark, rows, "target string, val_rmse double, chosen boolean")


# ---------------------------------------------------------------- penalty sweep

def _sweep_fits(d: Design):
    """Ridge and lasso at each alpha on standardised training-side features."""
    parts = _split_moments(d)
    fits = []
    for a in ALPHAS:
        fits.append(("ridge", a, linear.ridge(d.features, parts["train"], a, standardize=True)))
    for a in ALPHAS:
        fits.append(("lasso", a, linear.lasso(d.features, parts["train"], a, standardize=True)))
    return fits


def _sweep_trials(d: Design, fits, run: str) -> DataFrame:
    """Score every model in one scan and write the predictions once, a column per model and alpha.  The errors
    are one aggregate over that copy: models that predict alike get equal errors, to the last digit."""
    side = F.when(is_validation(ID, 0.2, SEED), F.lit("validation")).otherwise(F.lit("train"))
    names = [f"{model}_{alpha}".replace(".", "_") for model, alpha, _ in fits]
    write_table(d.train.select(ID, side.alias("split"), F.col(LABEL).alias("y"),
                               *[f.prediction().alias(name) for name, (_, _, f) in zip(names, fits)]), f"{run}/predictions")
    spark, parts = d.train.sparkSession, []
    for name in names:
        e = F.col("y") - F.col(name)
        parts.append(F.struct(F.sqrt(F.avg(e * e)), F.avg(F.abs(e)),
                              F.lit(1.0) - F.sum(e * e) / (F.var_pop("y") * F.count(F.lit(1)))).alias(name))
    found = {r["split"]: r for r in spark.read.parquet(f"{run}/predictions").groupBy("split").agg(*parts).collect()}
    rows = [(model, float(alpha), *[v for part in ("train", "validation") for v in (found[part][name] if part in found else [None] * 3)])
            for name, (model, alpha, _) in zip(names, fits)]
    return frame(spark, rows, "model string, alpha double, train_rmse double, train_mae double, train_r2 double, "
                              "val_rmse double, val_mae double, val_r2 double")


def linear_alpha_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge and lasso at eight penalties on one hash split: errors on both parts, with the
    trial table and per-model predictions written out."""
    d = shipment_design(spark, tables_dir)
    run = storage.run_folder(spark, "linear_alpha_sweep")
    trials = _sweep_trials(d, _sweep_fits(d), run)
    return trials_sink(trials, f"{run}/trials")


def best_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest validation RMSE per model and overall; ties but for rounding go to the smaller alpha, then ridge."""
    trials = linear_alpha_sweep(spark, tables_dir)
    order = F.struct(F.round("val_rmse", 9), "alpha", (F.col("model") != "ridge").alias("_nr"))
    per = trials.groupBy(F.col("model").alias("scope")).agg(
        F.min_by(F.struct("model", "alpha", "val_rmse"), order).alias("b"))
    overall = trials.agg(F.min_by(F.struct("model", "alpha", "val_rmse"), order).alias("b")
                         ).select(F.lit("all").alias("scope"), "b")
    return per.unionByName(overall).select("scope", "b.model", "b.alpha", "b.val_rmse")


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sixteen sweep trials ranked by validation RMSE (ties but for rounding: smaller alpha, then ridge)."""
    trials = linear_alpha_sweep(spark, tables_dir)
    w = F.row_number().over(Window.orderBy(F.round("val_rmse", 9), "alpha", F.col("model") != "ridge"))
    return trials.select(w.cast("int").alias("rank"), "model", "alpha", "val_rmse", "val_r2")


# ---------------------------------------------------------------- coefficient reports

def top_coefficients(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k largest non-zero ridge coefficients by magnitude (ties by name)."""
    coefs = ridge_fit(spark, tables_dir).where(F.col("feature") != "intercept")
    return (coefs.where(F.col("coefficient") != 0)
            .select(F.col("feature").alias("Feature"), F.col("coefficient").alias("Coefficient"),
                    F.abs("coefficient").alias("Abs_Coefficient"))
            .orderBy(F.desc("Abs_Coefficient"), "Feature").limit(k))


def _lasso_weights(spark, tables_dir, alphas):
    d = shipment_design(spark, tables_dir)
    m = _all_moments(d)
    return d, [linear.lasso(d.features, m, a) for a in alphas]


def sparsity_report(spark: SparkSession, tables_dir: str, alpha: float = 0.00025) -> DataFrame:
    """Features the lasso keeps (non-zero) and removes (exactly zero)."""
    d, (fit,) = _lasso_weights(spark, tables_dir, [alpha])
    total = len(d.features)
    zero = int((fit.weights == 0).sum())
    return frame(spark, [(total, total - zero, zero, 100.0 * zero / total)],
                 "features int, nonzero int, zero int, pct_removed double")


def selection_overlap(spark: SparkSession, tables_dir: str, a: float = 0.00025,
                      b: float = 0.002) -> DataFrame:
    """Features kept by both lasso penalties, or by only one."""
    d, (fa, fb) = _lasso_weights(spark, tables_dir, [a, b])
    rows = []
    for f, wa, wb in zip(d.features, fa.weights, fb.weights):
        if wa != 0 and wb != 0:
            rows.append((f, "both"))
        elif wa != 0:
            rows.append((f, "a_only"))
        elif wb != 0:
            rows.append((f, "b_only"))
    return frame(spark, rows, "feature string, kept_by string")


def selection_group(name: str) -> str:
    """Feature group by name, for selection summaries."""
    if name.startswith("Equipment_Type_"):
        return "equipment_type"
    if name.startswith("Transport_Method_"):
        return "transport_method"
    if name.startswith("Order_Year_Num_"):
        return "order_year"
    if name in ("Days_to_Delivery", "Order_Month_Num", "Order_Weekday"):
        return "date"
    return "other"


def selection_by_group(spark: SparkSession, tables_dir: str,
                       alpha: float = 0.00025) -> DataFrame:
    """Per feature group: features, lasso-kept features and their share."""
    d, (fit,) = _lasso_weights(spark, tables_dir, [alpha])
    table = frame(spark, [(f, selection_group(f), bool(w != 0))
                          for f, w in zip(d.features, fit.weights)],
                  "feature string, group_name string, kept boolean")
    return table.groupBy("group_name").agg(
        F.count(F.lit(1)).cast("int").alias("features"),
        F.count_if("kept").cast("int").alias("kept")).withColumn(
        "pct_kept", F.col("kept") * 100.0 / F.col("features"))


# Substring rules that put feature names in groups; a name may match several.
GROUP_RULES = [
    ("Equipment_Type", "equipment"),
    ("Transport_Method", "transport"),
    ("Order_", "date"),
    ("Days_", "date"),
    ("Shipping", "flag"),
    ("Service", "flag"),
    ("Fragile", "flag"),
    ("Rural", "flag"),
]


def feature_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared feature names joined to substring rules; unmatched names get 'other'."""
    d = shipment_design(spark, tables_dir)
    names = frame(spark, [(f,) for f in d.features], "feature string")
    rules = frame(spark, GROUP_RULES, "pattern string, group_name string")
    matched = names.join(F.broadcast(rules), F.col("feature").contains(F.col("pattern")))
    hits = matched.select("feature", "group_name").distinct()
    other = names.join(hits.select("feature"), "feature", "left_anti").withColumn(
        "group_name", F.lit("other"))
    return hits.unionByName(other)


ENGINEERED_PREFIXES = ("Order_Year_Num_",)
ENGINEERED_NAMES = ("Equipment_Area", "Days_to_Delivery", "Order_Month_Num", "Order_Weekday")


def feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation error of ridge with all features and without the engineered ones."""
    d = shipment_design(spark, tables_dir)
    parts = _split_moments(d)
    keep = [i for i, f in enumerate(d.features)
            if f not in ENGINEERED_NAMES and not f.startswith(ENGINEERED_PREFIXES)]
    rows = []
    for variant, idx in (("full", list(range(len(d.features)))), ("ablated", keep)):
        sub = {k: _subset(m, idx) for k, m in parts.items()}
        fit = linear.ridge([d.features[i] for i in idx], sub["train"], 1.0)
        mse, r2 = linear.mse_r2(fit, sub["validation"])
        rows.append((variant, mse, r2))
    full = rows[0][1]
    return frame(spark, [(v, m, r, m - full) for v, m, r in rows],
                 "variant string, val_mse double, val_r2 double, delta_mse double")


def _subset(m: linear.Moments, idx: list[int]) -> linear.Moments:
    return linear.Moments(m.n, m.mean_x[idx], m.mean_y, m.sxx[np.ix_(idx, idx)], m.sxy[idx],
                          m.syy)


# ---------------------------------------------------------------- polynomial ridge

def _expansion(spark: SparkSession, tables_dir: str) -> polynomial.Expansion:
    d = shipment_design(spark, tables_dir)
    return polynomial.gather(d.train, d.features, LABEL, is_validation(ID, 0.2, SEED))


def polynomial_ridge(spark: SparkSession, tables_dir: str, alpha: float = 73.333) -> DataFrame:
    """Ridge on degree-two monomials of the standardised features, hash split, log scale."""
    found = _expansion(spark, tables_dir)
    terms = found.terms("scale")
    errors = polynomial.ridge_errors(found, terms, alpha)
    return frame(spark, [(s, terms.shape[1], float(mse), math.sqrt(mse), float(r2)) for s, (mse, r2) in errors.items()],
                 "split string, terms int, mse double, rmse double, r2 double")


def polynomial_step_orders(spark: SparkSession, tables_dir: str, alpha: float = 73.333, keep: int = 100) -> DataFrame:
    """Validation error of the same ridge after five orders of scaling, squaring and selecting features."""
    found = _expansion(spark, tables_dir)
    raw, scaled = found.terms("raw"), found.terms("scale")
    orders = {"expand": raw, "expand,scale": polynomial.standardised(found, raw), "scale,expand": scaled,
              "scale,expand,scale": polynomial.standardised(found, scaled),
              "minmax,expand,select": polynomial.most_correlated(found, found.terms("minmax"), keep)}
    rows = []
    for order, terms in orders.items():
        errors = polynomial.ridge_errors(found, terms, alpha)
        rows.append((order, terms.shape[1], *(math.sqrt(errors[s][0]) for s in ("train", "validation"))))
    return frame(spark, rows, "step_order string, terms int, train_rmse double, val_rmse double")


def select_k_best(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Univariate F = r^2 / (1 - r^2) * (n - 2) per feature; the best k are selected."""
    d = shipment_design(spark, tables_dir)
    m = _all_moments(d)
    rows = []
    for i, f in enumerate(d.features):
        sxx, sxy = m.sxx[i, i], m.sxy[i]
        if sxx <= 0 or m.syy <= 0:
            rows.append((f, None))
            continue
        r2 = sxy * sxy / (sxx * m.syy)
        rows.append((f, float(r2 / (1 - r2) * (m.n - 2)) if r2 < 1 else float("inf")))
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(order)}
    return frame(spark, [(f, s, rank[f], rank[f] <= k) for f, s in rows],
                 "feature string, f_score double, rank int, selected boolean")
