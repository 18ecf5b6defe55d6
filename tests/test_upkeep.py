"""Feed, training-table and audit jobs on small made-up tables, and against pandas and NumPy."""

import datetime as dt
import json
import glob

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cargolens.operators.grouped import grouped_medians
from cargolens.operators.notation import read_dates
from cargolens.plans import report_jobs, upkeep_jobs
from cargolens.sources.feed import FEED_SCHEMA, read_feed, type_feed
from cargolens.sources.files import feature_table_read, feature_table_write
from cargolens.sources.tables import DELIVERY_COLUMNS, ID, LABEL

AT = dt.datetime(2018, 3, 1, 12)


def _write_feed(spark, folder, rows):
    base = {f.name: None for f in FEED_SCHEMA.fields} | {"received_at": AT, "line_no": 1, "source_file": "f.csv"}
    rows = [tuple((base | {"record_id": i} | r)[f.name] for f in FEED_SCHEMA.fields) for i, r in enumerate(rows)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{folder}/delivery_feed.parquet")


def test_nan_is_text_not_a_missing_value(spark, scratch):
    _write_feed(spark, scratch, [dict(Hospital_Id="a", Equipment_Weight="NaN", Supplier_Name="NaN"),
                                 dict(Hospital_Id="b", Equipment_Weight="nan", Supplier_Name="nan")])
    a, b = type_feed(read_feed(spark, scratch)).orderBy("record_id").collect()
    assert (a.Supplier_Name, a.bad_fields, a.valid) == ("NaN", 1, False)
    assert (b.Supplier_Name, b.bad_fields, b.valid) == (None, 0, True)


def test_late_arrivals_count_days_in_utc(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        late = dt.datetime(2018, 2, 5, 12, tzinfo=dt.timezone.utc)  # already the 6th in Auckland
        _write_feed(spark, scratch, [dict(Hospital_Id="a", Delivery_Date="1/5/18", received_at=late)])
        row, = report_jobs.feed_late_arrivals(spark, scratch).collect()
        assert row.max_late_days == 31
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_notation_is_chosen_for_a_whole_export(spark):
    rows = [("us", "1/2/20", "12/31/19"), ("us", "2/1/20", None), ("eu", "1/2/20", "31/12/19"), ("eu", "13/1/99", "12/31/19"),
            ("iso", "2020-02-01", " 2019-2-30 "), ("none", None, "soon"), (None, "3/4/05", None)]
    table = spark.createDataFrame(rows, "export string, a string, b string").repartition(4)
    got = {(r.export, r.a): (r.notation, str(r.x), str(r.y)) for r in read_dates(table, {"a": "x", "b": "y"}, "export").collect()}
    assert got == {("us", "1/2/20"): ("m/d/y", "2020-01-02", "2019-12-31"), ("us", "2/1/20"): ("m/d/y", "2020-02-01", "None"),
                   ("eu", "1/2/20"): ("d/m/y", "2020-02-01", "2019-12-31"), ("eu", "13/1/99"): ("d/m/y", "1999-01-13", "None"),
                   ("iso", "2020-02-01"): ("y-m-d", "2020-02-01", "None"), ("none", None): ("m/d/y", "None", "None"),
                   (None, "3/4/05"): ("m/d/y", "2005-03-04", "None")}
    with pytest.raises(Exception, match="not a date in b: 12/31/19"):
        read_dates(table.where("export = 'eu'"), {"a": "x", "b": "y"}, "export", strict=True).collect()


def test_medians_of_groups_larger_and_smaller_than_a_range(spark, scratch):
    rng = np.random.default_rng(6)
    frame = pd.DataFrame({"g": np.where(rng.random(3000) < 0.6, "big", rng.integers(0, 700, 3000).astype(str)),
                          "v": rng.normal(size=3000).round(1)})
    frame.loc[::9, "v"] = np.nan
    table = spark.createDataFrame(frame).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep small ranges apart
    try:
        got = grouped_medians(table, ["g"], "v", f"{scratch}/ranges").toPandas().set_index("g")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = frame.dropna().groupby("g").v.agg(["median", "size"])
    assert spark.read.parquet(f"{scratch}/ranges").where("g = 'big'").select("_range").distinct().count() > 1
    assert np.allclose(got["median"][want.index], want["median"]) and (got["n"][want.index] == want["size"]).all()


def test_feature_tables_join_without_a_shuffle(spark, scratch):
    rows = spark.range(500).select(F.col("id").cast("string").alias("k"), (F.col("id") * 2).alias("a"))
    one = feature_table_write(rows, f"{scratch}/a", "k", 4)
    feature_table_write(rows.withColumnRenamed("a", "b"), f"{scratch}/b", "k", 4)
    joined = one.join(feature_table_read(spark, f"{scratch}/b", "k", 4).hint("merge"), "k")
    assert joined.where("a = b").count() == 500
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_only_complete_exports_are_loaded(spark, scratch):
    _write_feed(spark, scratch, [dict(source_file=f, Hospital_Id=f"{f}{i}", Transport_Cost=c) for f, i, c in
                                 (("whole", 0, "5"), ("whole", 1, "#REF!"), ("cut", 0, "1"), ("more", 0, "1"), ("more", 1, "1"),
                                  ("silent", 0, "1"), ("vague", 0, "1"))])
    notices = [(1, "whole", 1), (2, "whole", 1), (3, "cut", 3), (4, "more", 1), (5, "vague", None), (6, "vague", 1), (7, "lost", 2),
               (8, "empty", 0)]
    spark.createDataFrame([(i, f, AT, n) for i, f, n in notices], "notice_id long, source_file string, sent_at timestamp, "
                          "expected_rows long").write.parquet(f"{scratch}/feed_manifest.parquet")
    out = f"{scratch}/out"
    got = {tuple(r) for r in upkeep_jobs.load_complete_exports(spark, scratch, out).collect()}
    assert got == {("whole", 2, 2, 2, 0, "complete"), ("cut", 1, 1, 3, 2, "truncated"), ("more", 2, 1, 1, -1, "surplus"),
                   ("silent", 1, 0, None, None, "unannounced"), ("vague", 1, 2, None, None, "unknown"),
                   ("lost", 0, 1, 2, 2, "truncated"), ("empty", 0, 1, 0, 0, "complete")}
    counts = {name: spark.read.parquet(f"{out}/{name}").count() for name in ("valid", "quarantine", "held_back")}
    assert counts == {"valid": 1, "quarantine": 1, "held_back": 5}
    assert {r.source_file for r in spark.read.json(f"{out}/resend").collect()} == {"cut", "lost"}


def test_refresh_takes_the_latest_valid_row_and_changes_nothing_twice(spark, scratch):
    later = AT + dt.timedelta(days=1)
    _write_feed(spark, scratch, [
        dict(Hospital_Id=" a ", Transport_Cost="7", Rural_Hospital="yES", Order_Placed_Date=" 1/2/20"),
        dict(Hospital_Id="a", Transport_Cost="#REF!", received_at=later), dict(Hospital_Id="new", Transport_Cost="-"),
        dict(Hospital_Id="new", Transport_Cost="3", received_at=AT - dt.timedelta(days=9)), dict(Hospital_Id="NA", Transport_Cost="3")])
    types = {c: "double" if c in upkeep_jobs.NUMBER_FIELDS else "string" for c in DELIVERY_COLUMNS}
    row = lambda **v: tuple(v.get(c) for c in DELIVERY_COLUMNS)
    old = [row(Hospital_Id="a", Transport_Cost=1.0), row(Hospital_Id="b", Equipment_Weight=float("nan"), Transport_Cost=2.0)]
    spark.createDataFrame([*old, old[1]], ", ".join(f"{c} {t}" for c, t in types.items())).write.parquet(f"{scratch}/deliveries.parquet")
    first = upkeep_jobs.refresh_training_table(spark, scratch, f"{scratch}/out")
    got = {r[ID]: r for r in first.collect()}
    assert {i: r[LABEL] for i, r in got.items()} == {"a": 7.0, "b": 2.0, "new": None}
    assert (got["a"].Rural_Hospital, got["a"].Order_Placed_Date, got["b"].Equipment_Weight) == ("Yes", "1/2/20", None)
    report = {r["source"]: r["count"] for f in glob.glob(f"{scratch}/out/report/*.json") for r in map(json.loads, open(f))}
    assert report == {"kept": 1, "added": 1, "replaced": 1}
    first.write.parquet(f"{scratch}/again/deliveries.parquet")
    read_feed(spark, scratch).write.parquet(f"{scratch}/again/delivery_feed.parquet")
    again = upkeep_jobs.refresh_training_table(spark, f"{scratch}/again")
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))


def test_suspect_bills_equal_numpy(spark, tables_dir, scratch):
    rows = upkeep_jobs.folded_features(spark, tables_dir, f"{scratch}/run").toPandas()
    names = [c for c in rows.columns if c[0] == "x"]
    x, y, fold = rows[names].to_numpy(), rows[LABEL].to_numpy(), rows.fold.to_numpy()
    expected = np.zeros(len(y))
    for k in range(10):
        rest = fold != k
        centre = x[rest].mean(0)
        w = np.linalg.solve((x[rest] - centre).T @ (x[rest] - centre) + np.eye(len(names)), (x[rest] - centre).T @ (y[rest] - y[rest].mean()))
        expected[~rest] = y[rest].mean() + (x[~rest] - centre) @ w
    gap = y - expected
    low, high = np.quantile(gap, [0.25, 0.75])
    want = {i: g for i, g in zip(rows[ID], gap) if g < low - 3 * (high - low) or g > high + 3 * (high - low)}
    got = {r[ID]: r for r in upkeep_jobs.audit_charges(spark, tables_dir).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[i].gap == pytest.approx(g, rel=1e-6) for i, g in want.items())


def test_monitor_weighs_months_by_their_shipments(spark, tables_dir, scratch):
    got = upkeep_jobs.feed_model_monitor(spark, tables_dir, out_dir=scratch).toPandas()
    costs = spark.read.parquet(f"{scratch}/costs").toPandas().dropna(subset="delivery_month")
    costs["error"] = np.log1p(costs.charged_cost) - np.log1p(costs.predicted_cost)
    want = costs.groupby("delivery_month").error.agg(["size", "mean", lambda e: (e ** 2).mean() ** 0.5])
    got = got.set_index("delivery_month").loc[want.index]
    assert np.allclose(got[["shipments", "bias", "rmse"]].to_numpy(float), want.to_numpy(float))
    assert abs(costs.error.median()) < 0.2  # the model fits shipments that it never saw
