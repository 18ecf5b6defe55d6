"""Cleaning, filling, dates and encodings against pandas, on a small made-up table."""

import math

import numpy as np
import pandas as pd
import pytest

from cargolens.operators import clean
from cargolens.plans import cleaning_jobs as cleaning
from cargolens.sources.tables import FLAGS, LABEL, MEDIAN_FILLED

SCALED = ["Equipment_Weight", "Equipment_Value", "Base_Transport_Fee"]


def same(table, want: pd.DataFrame):
    """Both tables hold the same rows, in any order; NaN and null are alike, numbers nearly equal."""
    def rows(values):
        plain = [tuple(None if pd.isna(v) else float(v) if isinstance(v, (int, float, np.number)) else v for v in r) for r in values]
        return sorted(plain, key=lambda r: [(v is None, type(v).__name__, round(v, 6) if isinstance(v, float) else v or "") for v in r])

    got, expected = rows(table.select(*want.columns).collect()), rows(want.itertuples(index=False, name=None))
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a == tuple(pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v for v in b)


def stacked(ships, wanted):
    return pd.concat([ships.assign(source="train"), wanted.assign(source="score")], ignore_index=True)


def dates(column):
    """The texts of the made-up table as dates; 2/30 and words are no dates."""
    known = {"1/6/20": "2020-01-06", "02/29/20": "2020-02-29", "12/31/69": "1969-12-31", "1/5/20": "2020-01-05",
             "03/01/20": "2020-03-01", "1/2/70": "1970-01-02"}
    return pd.to_datetime(column.map(known))


def test_trims(spark, mixed):
    folder, ships, _ = mixed
    x = ships[LABEL]
    lo, hi = x.quantile([0.025, 0.975])
    same(cleaning.trim_percentile(spark, folder), ships[x.between(lo, hi)][["Hospital_Id", LABEL]].assign(lo=lo, hi=hi))
    assert cleaning.trim_percentile_strict(spark, folder).first().asDict() == pytest.approx(dict(
        lo=lo, hi=hi, below=(x <= lo).sum(), above=(x >= hi).sum(), kept=((x > lo) & (x < hi)).sum(), missing=x.isna().sum()))
    q1, q3 = x.quantile([0.25, 0.75])
    same(cleaning.trim_iqr(spark, folder), ships[x.between(q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))][["Hospital_Id", LABEL]])


def test_fills(spark, mixed):
    folder, ships, wanted = mixed
    both = stacked(ships, wanted)
    medians = ships[MEDIAN_FILLED].median()
    same(cleaning.impute_median(spark, folder), both[["source", "Hospital_Id", *MEDIAN_FILLED]].fillna(medians))
    same(cleaning.impute_mean_pooled(spark, folder),
         both[["source", "Hospital_Id", "Equipment_Value"]].fillna({"Equipment_Value": both["Equipment_Value"].mean()}))
    kinds = ["Equipment_Type", "Transport_Method", "Rural_Hospital"]
    modes = {c: ships[c].mode().min() for c in kinds}
    same(cleaning.impute_mode(spark, folder), both[["source", "Hospital_Id", *kinds]].fillna(modes))
    weight = both["Equipment_Weight"].fillna(both.groupby("Equipment_Type")["Equipment_Weight"].transform("mean"))
    same(cleaning.impute_group_mean(spark, folder), both[["source", "Hospital_Id"]].assign(
        Equipment_Weight=weight.fillna(both["Equipment_Weight"].mean())))
    report = {(r["source"], r["column_name"]): r for r in cleaning.imputation_report(spark, folder).collect()}
    assert len(report) == 16 and all(r["missing_after"] == 0 for r in report.values())
    for (source, c), r in report.items():
        assert r["missing_before"] == (ships if source == "train" else wanted)[c].isna().sum()
        assert r["fill_value"] == modes[c] if c in modes else float(r["fill_value"]) == pytest.approx(medians[c])


def test_dates(spark, mixed):
    folder, ships, _ = mixed
    order, delivery = dates(ships["Order_Placed_Date"]), dates(ships["Delivery_Date"])
    out = ships[["Hospital_Id"]]
    signed = out.assign(days=(delivery - order).dt.days)
    for name, d in (("Order_Placed_Date", order), ("Delivery_Date", delivery)):
        signed = signed.assign(**{f"{name}_Day": d.dt.day, f"{name}_Month": d.dt.month, f"{name}_Year": d.dt.year})
    same(cleaning.signed_duration_components(spark, folder), signed)
    texts = ["Supplier_Name", "Equipment_Type", "Transport_Method", "Rural_Hospital"]
    same(cleaning.impute_constant(spark, folder), ships[["Hospital_Id", *texts]].fillna("Unknown").assign(days=signed["days"].fillna(10)))

    swapped = delivery < order
    start, end = order.where(~swapped, delivery), delivery.where(~swapped, order)
    same(cleaning.repair_date_order(spark, folder), out.assign(
        order_date=start.dt.date, delivery_date=end.dt.date, swapped=swapped))
    days, month, weekday = (end - start).dt.days, start.dt.month.fillna(0), start.dt.weekday.fillna(-1)
    same(cleaning.date_features(spark, folder), out.assign(
        days=days, days_inclusive=days + 1, order_month=month, order_year=start.dt.year.fillna(0), order_weekday=weekday))
    month, weekday = 2 * math.pi * month / 12, 2 * math.pi * weekday / 7
    same(cleaning.cyclical_encode(spark, folder), out.assign(
        month_sine=np.sin(month), month_cosine=np.cos(month), weekday_sine=np.sin(weekday), weekday_cosine=np.cos(weekday)))


def test_flags_and_levels(spark, mixed):
    folder, ships, _ = mixed
    out = ships[["Hospital_Id"]]
    flags = {c: ships[c].map({"Yes": 1, "No": 0}) for c in [*FLAGS, "Rural_Hospital"]}
    same(cleaning.binary_encode_flags(spark, folder), out.assign(
        **flags, Hospital_Info=ships["Hospital_Info"].map({"Wealthy": 1, "Working Class": 0})))
    method = ships["Transport_Method"]
    same(cleaning.one_hot_full(spark, folder), out.assign(
        **{f"Transport_Method_{v}": (method == v).astype(int) for v in ("Air", "Road", "Sea")},
        Transport_Method_nan=method.isna().astype(int)))


def test_densities_and_logs(spark, mixed):
    folder, ships, _ = mixed
    out = ships[["Hospital_Id"]]
    area = ships["Equipment_Height"].replace(0, 1) * ships["Equipment_Width"].replace(0, 1)
    same(cleaning.density_features(spark, folder), out.assign(
        area=area, value_density=ships["Equipment_Value"] / area, weight_density=ships["Equipment_Weight"] / area,
        flag_score=(ships[FLAGS] == "Yes").sum(axis=1)))

    def log(x):
        return np.log1p(x.where(x > -1))

    want = out.assign(cost_log=log(ships[LABEL]), cost_back=np.expm1(log(ships[LABEL])).clip(lower=0))
    for c, short in zip(SCALED, ("weight", "value", "fee")):
        want = want.assign(**{f"{short}_log1p": log(ships[c]), f"{short}_log1p2": log(log(ships[c]))})
    same(cleaning.log_transforms(spark, folder), want)


def test_scales_and_products(spark, mixed):
    folder, ships, wanted = mixed
    both = stacked(ships, wanted)[["source", "Hospital_Id", *SCALED]]
    x = ships[SCALED]
    same(cleaning.standard_scale(spark, folder), both.assign(**(both[SCALED] - x.mean()) / x.std(ddof=0)))
    same(cleaning.minmax_scale(spark, folder), both.assign(**(both[SCALED] - x.min()) / (x.max() - x.min())))
    w, v, f = (x[c].fillna(x[c].median()) for c in SCALED)
    same(cleaning.polynomial_features(spark, folder), ships[["Hospital_Id"]].assign(
        w=w, v=v, f=f, w_2=w * w, w_v=w * v, w_f=w * f, v_2=v * v, v_f=v * f, f_2=f * f))


def test_tables_side_by_side(spark, mixed):
    folder, ships, wanted = mixed
    same(cleaning.align_columns(spark, folder), wanted)
    same(cleaning.union_tagged(spark, folder), pd.concat([ships.assign(is_train=1), wanted.assign(is_train=0)]))


def test_copies_are_removed_by_many_small_tasks(spark):
    """Nulls, NaN and both zeros each count as equal, in whatever task their rows are."""
    values = [None, float("nan"), 0.0, -0.0, 1.5]
    table = spark.createDataFrame([(f"k{i % 7}", values[i % 5]) for i in range(400)], "`a.b` string, x double").repartition(2)
    kept = clean.deduplicate(table)
    assert kept.rdd.getNumPartitions() >= 16 * 2
    assert len(kept.collect()) == 7 * 4
