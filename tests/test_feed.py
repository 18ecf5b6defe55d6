"""Feed typing, the keyed latest-version merge and the streaming current-state job."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from cargolens.operators.latest import LatestTable
from cargolens.plans import feed_jobs
from cargolens.sources.feed import FEED_SCHEMA, read_feed, type_feed
from cargolens.sources.tables import DELIVERY_COLUMNS
from cargolens.streaming.current_state import feed_stream_current_state, run_current_state


def _feed_row(record_id, received_at, **fields):
    row = {"record_id": record_id, "source_file": "export_test_h001.csv", "line_no": 1,
           "received_at": received_at}
    row.update({c: None for c in DELIVERY_COLUMNS})
    row.update(fields)
    return row


def _frame(spark, rows):
    return spark.createDataFrame(pd.DataFrame(rows)[FEED_SCHEMA.fieldNames()], FEED_SCHEMA)


T0 = dt.datetime(2018, 1, 1, 12, 0, 0)


def test_typing_rules(spark):
    # Made-up export rows with the faults the feed is known to carry.
    rows = [
        _feed_row(1, T0, Hospital_Id="  abc123  ", Supplier_Name=" Acme ",
                  Equipment_Weight=" 12.5 ", Equipment_Value="NA", Transport_Cost="-3",
                  Urgent_Shipping="yes", Fragile_Equipment=" NO", Rural_Hospital="",
                  Order_Placed_Date="3/7/17", Delivery_Date="12/31/98"),
        _feed_row(2, T0, Hospital_Id="def", Equipment_Weight="12.5 kg",
                  Equipment_Value="1,200", Transport_Cost="#REF!", Urgent_Shipping="Y",
                  Order_Placed_Date="02/30/18", Delivery_Date="2018-01-05"),
        _feed_row(3, T0, Hospital_Id="N/A", Equipment_Height=".5", Transport_Cost="nan",
                  CrossBorder_Shipping="-", Order_Placed_Date="pending"),
    ]
    out = {r["record_id"]: r for r in type_feed(_frame(spark, rows)).collect()}
    a = out[1]
    assert a["Hospital_Id"] == "abc123" and a["Supplier_Name"] == "Acme"
    assert a["Equipment_Weight"] == 12.5 and a["Equipment_Value"] is None
    assert a["Transport_Cost"] == -3.0
    assert a["Urgent_Shipping"] == "Yes" and a["Fragile_Equipment"] == "No"
    assert a["Rural_Hospital"] is None
    assert a["Order_Placed_Date"] == dt.date(2017, 3, 7)
    assert a["Delivery_Date"] == dt.date(1998, 12, 31)
    assert a["bad_fields"] == 0 and a["valid"] is True
    b = out[2]
    assert b["Equipment_Weight"] is None and b["Equipment_Value"] is None
    assert b["Transport_Cost"] is None and b["Urgent_Shipping"] is None
    assert b["Order_Placed_Date"] is None and b["Delivery_Date"] is None
    assert b["bad_fields"] == 6 and b["valid"] is False
    c = out[3]
    assert c["Hospital_Id"] is None and c["Equipment_Height"] == 0.5
    assert c["Transport_Cost"] is None and c["CrossBorder_Shipping"] is None
    assert c["bad_fields"] == 1 and c["valid"] is False


def test_load_feed_splits_valid_and_quarantine(spark, tables_dir, scratch):
    out = os.path.join(scratch, "load")
    typed = feed_jobs.load_feed(spark, tables_dir, out)
    n = read_feed(spark, tables_dir).count()
    assert typed.count() == n
    assert typed.select("record_id").distinct().count() == n
    valid = spark.read.parquet(f"{out}/valid")
    bad = spark.read.parquet(f"{out}/quarantine")
    assert valid.where(~F.col("valid")).count() == 0
    assert bad.where(F.col("valid")).count() == 0
    assert "raw" in bad.columns
    report = spark.read.json(f"{out}/report").first()
    assert report["rows_in"] == n == report["rows_valid"] + report["rows_quarantined"]


def _brute_latest(spark, tables_dir):
    """Latest version per id computed in pandas from all keyed rows."""
    rows = feed_jobs.keyed_rows(type_feed(read_feed(spark, tables_dir))).toPandas()
    rows = rows.sort_values(["Hospital_Id", "received_at", "record_id"])
    last = rows.groupby("Hospital_Id").tail(1).set_index("Hospital_Id")
    g = rows.groupby("Hospital_Id")
    last["versions"] = g.size()
    last["first_received_at"] = g["received_at"].min()
    return last.sort_index()


def _as_pandas(df):
    return df.toPandas().set_index("Hospital_Id").sort_index()


def test_upsert_matches_brute_force(spark, tables_dir, scratch):
    got = _as_pandas(feed_jobs.upsert_feed_latest(spark, tables_dir,
                                                  os.path.join(scratch, "t"), batches=3))
    want = _brute_latest(spark, tables_dir)
    assert list(got.index) == list(want.index)
    for c in ["record_id", "versions", "received_at", "first_received_at", "Transport_Cost"]:
        assert (got[c].fillna(-1).values == want[c].fillna(-1).values).all(), c


def test_merge_is_order_independent_and_idempotent(spark, tables_dir, scratch):
    rows = feed_jobs.keyed_rows(type_feed(read_feed(spark, tables_dir)))
    early = rows.where(F.col("record_id") % 2 == 0)
    late = rows.where(F.col("record_id") % 2 == 1)
    a = feed_jobs.latest_table(spark, os.path.join(scratch, "a"))
    a.merge(early)
    a.merge(late)
    b = feed_jobs.latest_table(spark, os.path.join(scratch, "b"))
    b.merge(late)
    b.merge(early)
    assert b.merge(early) == 0  # a rerun adds nothing
    pa, pb = _as_pandas(a.read()), _as_pandas(b.read())
    assert pa.equals(pb[pa.columns])


def test_older_row_never_overwrites_newer(spark, scratch):
    t = LatestTable(spark, os.path.join(scratch, "k"), "Hospital_Id", ["Transport_Cost"])
    schema = "Hospital_Id string, record_id long, received_at timestamp, Transport_Cost double"
    t.merge(spark.createDataFrame([("x", 2, T0 + dt.timedelta(days=3), 20.0)], schema))
    t.merge(spark.createDataFrame([("x", 1, T0, 10.0), ("x", 5, T0 + dt.timedelta(days=3),
                                                        50.0)], schema))
    r = t.read().collect()[0]
    assert (r["record_id"], r["Transport_Cost"], r["versions"]) == (5, 50.0, 3)
    assert r["first_received_at"] == T0


def test_stream_restart_gives_batch_result(spark, tables_dir, scratch):
    src = os.path.join(scratch, "incoming")
    feed = read_feed(spark, tables_dir)
    feed.repartition(6, "record_id").write.parquet(src)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    hold = os.path.join(scratch, "held")
    os.makedirs(hold)
    for f in files[3:]:  # these files "arrive" after the first run stopped
        os.rename(os.path.join(src, f), os.path.join(hold, f))
    table, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    run_current_state(spark, src, table, ckpt, files_per_batch=1)
    for f in files[3:]:
        os.rename(os.path.join(hold, f), os.path.join(src, f))
    run_current_state(spark, src, table, ckpt, files_per_batch=2)
    got = _as_pandas(feed_jobs.latest_table(spark, table).read())
    want = _brute_latest(spark, tables_dir)
    assert list(got.index) == list(want.index)
    assert (got["versions"].values == want["versions"].values).all()
    assert (got["record_id"].values == want["record_id"].values).all()


def test_stream_reads_a_feed_table_of_many_files(spark, tables_dir, scratch):
    read_feed(spark, tables_dir).repartition(4).write.parquet(os.path.join(scratch, "delivery_feed.parquet"))
    got = _as_pandas(feed_stream_current_state(spark, scratch))
    want = _brute_latest(spark, tables_dir)
    assert list(got.index) == list(want.index)
    assert (got["record_id"].values == want["record_id"].values).all()
    assert (got["versions"].values == want["versions"].values).all()
