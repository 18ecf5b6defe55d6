"""Feature preparations on a small made-up table, with values worked out by hand."""

import math

import pytest

from cargolens.plans import recipes
from cargolens.sources.tables import DELIVERY_COLUMNS, LABEL

NAN = float("nan")
BASE = dict(Supplier_Name="s", Supplier_Reliability=0.5, Equipment_Height=2.0, Equipment_Width=3.0,
            Equipment_Weight=10.0, Equipment_Type="Scanner", Equipment_Value=100.0, Base_Transport_Fee=20.0,
            CrossBorder_Shipping="No", Urgent_Shipping="Yes", Installation_Service="Yes", Transport_Method="Road",
            Fragile_Equipment="No", Hospital_Info="Wealthy", Rural_Hospital="No", Order_Placed_Date="1/6/20",
            Delivery_Date="1/9/20", Hospital_Location="x", Transport_Cost=50.0)
SCHEMA = ", ".join(f"{c} {'double' if isinstance(BASE.get(c), float) else 'string'}" for c in DELIVERY_COLUMNS)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("recipes"))
    shipments = [
        dict(Hospital_Id="a", Equipment_Weight=20.0, Equipment_Width=5.0, Transport_Cost=10.0),
        dict(Hospital_Id="b", Equipment_Weight=NAN, Equipment_Type=None, Supplier_Reliability=0.9, Equipment_Width=2.0),
        dict(Hospital_Id="c", Order_Placed_Date="1/9/20", Delivery_Date="1/6/20", Supplier_Name="t", Equipment_Height=0.0),
        dict(Hospital_Id="d", Transport_Cost=-60.0, Transport_Method="Air", Equipment_Value=300.0),
        dict(Hospital_Id="e", Transport_Cost=None, Equipment_Height=4.0),
        dict(Hospital_Id="f", Transport_Cost=0.0, Order_Placed_Date="TBD", Supplier_Name=None, Supplier_Reliability=None),
        dict(Hospital_Id="g", Supplier_Name="t", Transport_Cost=90.0, Equipment_Type="Bed", Equipment_Height=3.0)]
    wanted = [dict(Hospital_Id="r", Equipment_Weight=None, Supplier_Name="new", Supplier_Reliability=NAN,
                   Transport_Method="Sea", Equipment_Type=None)]
    for name, rows in (("deliveries", shipments), ("delivery_requests", wanted)):
        table = spark.createDataFrame([tuple((BASE | r)[c] for c in DELIVERY_COLUMNS) for r in rows], SCHEMA)
        (table if name == "deliveries" else table.drop(LABEL)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_id(table):
    return {r["Hospital_Id"]: r for r in table.collect()}


def test_standard_and_cyclical_features(spark, small):
    rows = by_id(recipes.cyclical_features(spark, small))
    assert set(rows) == {"a", "b", "c", "g", "r"}  # only positive costs
    assert rows["b"]["Equipment_Weight"] == 10.0 and rows["b"]["Equipment_Type"] == "Scanner"
    assert rows["c"]["Days_to_Delivery"] == 3 and rows["a"]["Order_Weekday"] == 0
    assert rows["a"]["Transport_Cost"] == pytest.approx(math.log1p(10)) and rows["r"]["Transport_Cost"] is None
    assert rows["a"]["Order_Month_Num_sine"] == pytest.approx(0.5)
    plain = by_id(recipes.prepared_features(spark, small))
    assert all(rows[k][c] == plain[k][c] for k in plain for c in plain[k].asDict())


def test_minimal_keeps_missing_texts_and_drops_the_extremes(spark, small):
    rows = by_id(recipes.minimal_features(spark, small))
    assert set(rows) == {"a", "b", "c", "f", "r"}  # the lowest and highest costs lie at the ends
    assert rows["b"]["Equipment_Type"] is None and rows["r"]["Equipment_Weight"] == 10.0


def test_median_mode_keeps_zero_costs_and_missing_durations(spark, small):
    rows = by_id(recipes.median_mode_features(spark, small))
    assert set(rows) == {"a", "b", "c", "f", "g", "r"}
    assert rows["f"]["Transport_Cost"] == 0 and rows["f"]["Delivery_Time_in_Days"] is None
    assert rows["f"]["Supplier_Reliability"] == 0.5


def test_mean_mode_learns_once_and_keeps_complete_rows(spark, small):
    rows = by_id(recipes.mean_mode_features(spark, small))
    assert set(rows) == {"a", "b", "c", "d", "g", "r"}
    assert rows["r"]["Equipment_Weight"] == pytest.approx(70 / 6) and rows["d"]["Transport_Cost"] == -60
    assert rows["a"]["order_year"] == 2020 and rows["a"]["Hospital_Info"] == 1
    with pytest.raises(ValueError, match="not fitted"):
        recipes.MeanModeModel().transform(spark.read.parquet(f"{small}/deliveries.parquet"))


def test_logs_follow_the_filling(spark, small):
    rows = by_id(recipes.log_skew_features(spark, small))
    assert set(rows) == {"a", "b", "c", "d", "f", "g", "r"}
    assert rows["d"]["Transport_Cost"] == pytest.approx(math.log1p(60))
    assert rows["c"]["Delivery_Duration_Days"] == pytest.approx(math.log1p(1))  # not swapped, at least one day
    assert rows["f"]["Delivery_Duration_Days"] == pytest.approx(math.log1p(4))
    assert rows["b"]["Equipment_Weight"] == pytest.approx(math.log1p(10))


def test_densities_use_one_for_a_zero_height(spark, small):
    row = by_id(recipes.density_recipe_features(spark, small))["c"]
    assert row["Equipment_Height"] == 1 and row["Service_Level_Score"] == 2
    assert row["Value_Density"] == pytest.approx(math.log1p(math.log1p(100 / 3)))


def test_supplier_history_is_learned_before_the_trim(spark, small):
    rows = by_id(recipes.supplier_history_features(spark, small))
    assert set(rows) == {"a", "b", "c", "f", "r"}
    assert rows["a"]["Supplier_Reliability_Mean"] == pytest.approx(0.6)
    assert rows["r"]["Supplier_Reliability_Mean"] == pytest.approx((0.5 * 5 + 0.9) / 6)
    assert rows["b"]["Equipment_Type"] == "Unknown" and {r["Delivery_Month"] for r in rows.values()} == {1.0}
    assert {r["Delivery_Weekday"] for r in rows.values()} == {None}  # moves with the duration


def test_trimmed_history_learns_from_what_is_left(spark, small):
    rows = by_id(recipes.trimmed_history_features(spark, small))
    assert set(rows) == {"a", "b", "c", "r"}  # costs 0 and 90 lie outside, -60 is negative
    assert rows["a"]["Supplier_Reliability"] == pytest.approx(0.7) and rows["c"]["Supplier_Reliability"] == 0.5
    assert rows["r"]["Supplier_Reliability"] == pytest.approx(1.9 / 3) and rows["r"]["Equipment_Type"] == "Unknown"


def test_pooled_features_trim_after_incomplete_rows_are_gone(spark, small):
    rows = by_id(recipes.pooled_features(spark, small))
    assert set(rows) == {"a", "b", "c", "r"}  # -60 and 90 are the ends of what is complete
    assert rows["c"]["Delivery_Duration"] == -3
    assert rows["r"]["Supplier_Reliability"] == pytest.approx(3.4 / 6)
