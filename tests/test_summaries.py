"""Reports on the shipment tables against pandas and NumPy, on a small made-up table."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from cargolens.plans import profile_jobs as profile
from cargolens.sources.tables import LABEL, MEASURES

NUMERIC = MEASURES + [LABEL]


def keyed(table, *keys):
    """Rows by key, each as a dict without the key."""
    rows = [r.asDict() for r in table.collect()]
    out = {tuple(r.pop(k) for k in keys): r for r in rows}
    assert len(out) == len(rows)
    return {k[0] if len(keys) == 1 else k: r for k, r in out.items()}


def near(values):
    return pytest.approx(values, rel=1e-9, abs=1e-12)


def test_numeric_summary_and_fences(spark, mixed):
    folder, ships, _ = mixed
    rows, fences = keyed(profile.describe_numeric(spark, folder), "column_name"), keyed(
        profile.iqr_outlier_report(spark, folder), "column_name")
    assert set(rows) == set(fences) == set(NUMERIC)
    for c in NUMERIC:
        x = ships[c].dropna()
        q1, q2, q3 = x.quantile([0.25, 0.5, 0.75])
        assert rows[c] == near(dict(count=len(x), mean=x.mean(), std=x.std(), min=x.min(), p25=q1, p50=q2, p75=q3, max=x.max()))
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        n = int(((x < lower) | (x > upper)).sum())
        assert fences[c] == near(dict(q1=q1, q3=q3, lower=lower, upper=upper, outliers=n, pct=100 * n / len(x)))


def test_text_summary_and_frequencies(spark, mixed):
    folder, ships, _ = mixed
    rows = keyed(profile.describe_categorical(spark, folder), "column_name")
    texts = [c for c in ships if c not in NUMERIC]
    assert set(rows) == set(texts)
    for c in texts:
        counts = ships[c].dropna().value_counts()
        top = min(counts[counts == counts.max()].index)
        assert rows[c] == dict(count=int(counts.sum()), distinct=len(counts), top=top, freq=int(counts.max()))
    distinct = {c: r["distinct"] for c, r in keyed(profile.distinct_counts(spark, folder), "column_name").items()}
    assert distinct == {c: ships[c].nunique() for c in ships}
    found = keyed(profile.value_counts(spark, folder), "column_name", "value")
    low = [c for c in texts if ships[c].nunique() <= 20]
    assert {k: r["rows"] for k, r in found.items() if k[0] in texts} == {
        (c, v): n for c in low for v, n in ships[c].value_counts().items()}


def test_missing_values_together(spark, mixed):
    folder, ships, wanted = mixed
    flags = ["Supplier_Reliability", "Equipment_Height", "Equipment_Width", "Equipment_Weight", "Equipment_Type",
             "Transport_Method", "Rural_Hospital"]
    assert {k: r["rows"] for k, r in keyed(profile.null_patterns(spark, folder), *flags).items()} == \
        ships[flags].isna().value_counts().to_dict()
    audit = keyed(profile.readiness_check(spark, folder), "table_name", "column_name")
    assert {k: r["null_count"] for k, r in audit.items()} == {
        (name, c): int(t[c].isna().sum()) for name, t in (("deliveries", ships), ("delivery_requests", wanted)) for c in t}
    assert not any(r["ready"] for r in audit.values())
    assert [k for k, r in audit.items() if not r["in_both"]] == [("deliveries", LABEL)]


def test_cost_shape_signs_and_percentiles(spark, mixed):
    folder, ships, _ = mixed
    x = ships[LABEL].dropna()
    assert profile.distribution_moments(spark, folder).first().asDict() == near(dict(
        n=len(x), mean=x.mean(), median=x.median(), std=x.std(), min=x.min(), max=x.max(), range=x.max() - x.min(),
        skewness=x.skew(), kurtosis=x.kurt()))
    below = x[x < 0]
    assert profile.sign_profile(spark, folder).first().asDict() == near(dict(
        n=len(x), negatives=len(below), zeros=int((x == 0).sum()), pct_negative=100 * len(below) / len(x),
        pct_zero=100 * (x == 0).mean(), neg_min=below.min(), neg_max=below.max(), neg_mean=below.mean()))
    levels = keyed(profile.percentile_table(spark, folder), "p")
    assert {p: r["value"] for p, r in levels.items()} == near({p: np.percentile(x, p) for p in (1, 5, 10, 25, 50, 75, 90, 95, 99)})
    kept = keyed(profile.row_reduction_report(spark, folder), "rule")
    assert kept["positive"]["rows_out"] == (x > 0).sum() and kept["non_negative"]["rows_out"] == (x >= 0).sum()
    for (lo, hi), r in keyed(profile.trim_sensitivity(spark, folder), "lo", "hi").items():
        a, b = np.percentile(x, [lo, hi])
        k = x[(x >= a) & (x <= b)]
        assert r == near(dict(lower=a, upper=b, removed=len(x) - len(k), kept=len(k), mean=k.mean(), std=k.std(),
                              min=k.min(), max=k.max()))


def test_histograms(spark, mixed):
    folder, ships, _ = mixed
    rows = keyed(profile.histogram(spark, folder), "column_name", "bin")
    for c in NUMERIC:
        counts, edges = np.histogram(ships[c].dropna(), 30)
        density = np.histogram(ships[c].dropna(), 30, density=True)[0]
        got = [rows[c, b] for b in range(1, 31)]
        assert [r["count"] for r in got] == counts.tolist()
        assert [r["lower"] for r in got] + [got[-1]["upper"]] == near(edges.tolist())
        assert [r["density"] for r in got] == near(density.tolist())
    cost = ships[LABEL][ships[LABEL] > 0]
    logs = keyed(profile.log_histogram(spark, folder), "bin")
    assert [logs[b]["count"] for b in range(1, 51)] == np.histogram(np.log10(cost), 50)[0].tolist()
    cells = keyed(profile.feature_target_grid(spark, folder), "column_name", "x_bin", "y_bin")
    for c in MEASURES:
        both = ships[[c, LABEL]][ships[LABEL] > 0].dropna()
        grid = np.histogram2d(both[c], np.log1p(both[LABEL]), 20)[0]
        assert {(i - 1, j - 1): r["count"] for (name, i, j), r in cells.items() if name == c} == {
            (int(i), int(j)): grid[i, j] for i, j in zip(*np.nonzero(grid))}


def test_density_curve(spark, mixed):
    folder, ships, _ = mixed
    x = np.log1p(ships[LABEL][ships[LABEL] > 0].to_numpy())
    h, grid = x.std(ddof=1) * len(x) ** -0.2, np.linspace(x.min(), x.max(), 200)
    want = np.exp(-0.5 * ((grid[:, None] - x) / h) ** 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
    rows = keyed(profile.kde_curve(spark, folder), "idx")
    assert [rows[i]["t"] for i in range(200)] == near(grid.tolist())
    assert [rows[i]["density"] for i in range(200)] == near(want.tolist())


def test_box_statistics_and_medians_by_group(spark, mixed):
    folder, ships, _ = mixed
    boxes = keyed(profile.box_stats_by_type(spark, folder), "Equipment_Type")
    groups = dict(list(ships.dropna(subset=[LABEL]).groupby("Equipment_Type")[LABEL]))
    assert set(boxes) == set(groups)
    for kind, x in groups.items():
        q1, q2, q3 = x.quantile([0.25, 0.5, 0.75])
        inside = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))]
        assert boxes[kind] == near(dict(q1=q1, median=q2, q3=q3, whisker_low=inside.min(), whisker_high=inside.max(),
                                        outliers=len(x) - len(inside)))
    medians = ships.dropna(subset=[LABEL]).groupby("Supplier_Name")[LABEL].agg(["median", "count"])
    want = sorted(((n, -r["median"], r["count"]) for n, r in medians.iterrows()), key=lambda r: (r[1], r[0]))
    got = [tuple(r) for r in profile.top_suppliers_by_median_cost(spark, folder).orderBy("rank").collect()]
    assert [r[:2] + r[3:] for r in got] == [(i + 1, n, c) for i, (n, _, c) in enumerate(want)]
    assert [r[2] for r in got] == near([-m for _, m, _ in want])


def test_correlations(spark, mixed):
    folder, ships, _ = mixed
    want = ships[NUMERIC].corr()
    rows = keyed(profile.correlation_matrix(spark, folder), "col_a", "col_b")
    assert {k: r["r"] for k, r in rows.items()} == near({(a, b): want.loc[a, b] for a in NUMERIC for b in NUMERIC})
    assert rows[MEASURES[0], LABEL]["n"] == len(ships[[MEASURES[0], LABEL]].dropna())
    pruned = keyed(profile.prune_correlated(spark, folder, 0.1), "feature")
    for i, c in enumerate(MEASURES):
        earlier = want.loc[c, MEASURES[:i]].abs()
        assert pruned[c]["kept"] == (not (earlier > 0.1).any())
        assert pruned[c]["with_feature"] == (earlier.idxmax() if i else None)


def test_sorted_costs(spark, mixed):
    folder, ships, _ = mixed
    x = np.sort(ships[LABEL].dropna())
    steps = keyed(profile.ecdf(spark, folder), "i")
    assert [steps[i]["value"] for i in range(1, len(x) + 1)] == x.tolist()
    assert steps[len(x)]["step"] == 1 and steps[1]["step"] == near(1 / len(x))
    y = np.log1p(x[x > 0])
    n = len(y)
    place = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    place[-1] = 0.5 ** (1 / n)
    place[0] = 1 - place[-1]
    normal = [NormalDist().inv_cdf(p) for p in place]
    slope, intercept = np.polyfit(normal, y, 1)
    rows = keyed(profile.qq_normal(spark, folder), "i")
    assert [rows[i]["theoretical"] for i in range(1, n + 1)] == pytest.approx(normal, abs=1e-9)
    assert [rows[i]["value"] for i in range(1, n + 1)] == near(y.tolist())
    assert (rows[1]["slope"], rows[1]["intercept"]) == pytest.approx((slope, intercept), rel=1e-7)


def test_summary_after_cleaning(spark, mixed):
    folder, ships, _ = mixed
    t = ships.copy()
    for c in t:
        if c in MEASURES:
            t[c] = t[c].fillna(t[c].mean())
        elif c != LABEL:
            counts = t[c].value_counts()
            t[c] = t[c].fillna(min(counts[counts == counts.max()].index))
    t = t.drop_duplicates()
    t.loc[~(t[LABEL] >= 0), LABEL] = t[LABEL][t[LABEL] >= 0].mean()
    for c, r in keyed(profile.clean_profile_report(spark, folder), "column_name").items():
        assert (r["count"], r["mean"], r["p50"], r["max"]) == near((len(t), t[c].mean(), t[c].median(), t[c].max())), c


def test_schema_reports(spark, mixed):
    folder, ships, _ = mixed
    diff = keyed(profile.schema_diff(spark, folder), "column_name")
    assert diff == {c: dict(side="train_only" if c == LABEL else "both", same_type=c != LABEL) for c in ships}
    roles = keyed(profile.schema_profile(spark, folder), "column_name")
    assert {c: r["non_missing"] for c, r in roles.items()} == ships.notna().sum().to_dict()
    assert [r["Hospital_Id"] for r in profile.preview(spark, folder).collect()] == sorted(ships["Hospital_Id"])[:5]


def test_correlation_needs_both_sides_to_vary_over_the_shared_rows(spark):
    from cargolens.operators.profile import correlation_pairs

    frame = pd.DataFrame({"a": [0.1, 0.1, 0.1, 7.0, 9.0], "b": [1.0, 2.0, 4.0, np.nan, np.nan], "c": [3.0, 1.0, 2.0, 8.0, 5.0]})
    found = {(r.col_a, r.col_b): (r.r, r.n) for r in correlation_pairs(spark.createDataFrame(frame).repartition(2), list("abc")).collect()}
    assert found["a", "b"] == (None, 3)
    assert found["b", "c"] == (pytest.approx(frame.b.corr(frame.c)), 3)
    assert found["a", "c"] == found["c", "a"] == (pytest.approx(frame.a.corr(frame.c)), 5)
