"""Feed and supplier reports on small tables, with values worked out by hand."""

import datetime as dt

import pytest

from cargolens.plans import linear_jobs, report_jobs
from cargolens.operators.split import key_ranks
from cargolens.operators.latest import LatestTable
from cargolens.sources.feed import FEED_SCHEMA
from cargolens.sources.tables import deliveries
from pyspark.sql import functions as F


@pytest.fixture()
def feed_dir(spark, scratch):
    """Three made-up export rows: one good, one with two bad fields, one without an id."""
    base = {f.name: None for f in FEED_SCHEMA.fields}
    at = dt.datetime(2018, 3, 1, 12)
    rows = [base | {"record_id": 1, "source_file": "export_180301_h001.csv", "line_no": 1, "received_at": at,
                    "Hospital_Id": "a", "Delivery_Date": "1/5/18", "Transport_Cost": "5"},
            base | {"record_id": 2, "source_file": "export_180301_h001.csv", "line_no": 2, "received_at": at,
                    "Hospital_Id": "b", "Delivery_Date": "\t02/20/18 ", "Transport_Cost": "#REF!", "Rural_Hospital": "Y"},
            base | {"record_id": 3, "source_file": "export_180301_h002.csv", "line_no": 1, "received_at": at,
                    "Hospital_Id": " NA ", "Delivery_Date": "TBD"}]
    spark.createDataFrame([tuple(r[f.name] for f in FEED_SCHEMA.fields) for r in rows], FEED_SCHEMA) \
        .write.parquet(f"{scratch}/delivery_feed.parquet")
    return scratch


def test_quarantine_counts_every_failing_field(spark, feed_dir):
    got = {tuple(r) for r in report_jobs.feed_quarantine_summary(spark, feed_dir).collect()}
    assert got == {("export_180301_h001.csv", "h001", "Transport_Cost", 1, 2),
                   ("export_180301_h001.csv", "h001", "Rural_Hospital", 1, 2),
                   ("export_180301_h002.csv", "h002", "Hospital_Id", 1, 1),
                   ("export_180301_h002.csv", "h002", "Delivery_Date", 1, 1)}


def test_late_rows_by_month_of_delivery(spark, feed_dir):
    got = {tuple(r) for r in report_jobs.feed_late_arrivals(spark, feed_dir).collect()}
    assert got == {(dt.date(2018, 1, 1), 1, 1, 55.0, 55), (dt.date(2018, 2, 1), 1, 0, None, None)}


def test_supplier_change_follows_the_previous_quarter(spark, tables_dir):
    rows = report_jobs.supplier_cost_drift(spark, tables_dir).orderBy("Supplier_Name", "order_quarter").collect()
    for a, b in zip(rows, rows[1:]):
        if a.Supplier_Name == b.Supplier_Name:
            assert b.mean_change == pytest.approx(b.mean_log_cost - a.mean_log_cost)
        else:
            assert b.mean_change is None


def test_labels_come_back_by_id_without_extra_rows(spark, tables_dir):
    got = report_jobs.attach_by_key(spark, tables_dir)
    complete = deliveries(spark, tables_dir).where("Transport_Cost > 0").select("Hospital_Id", "Transport_Cost").distinct()
    joined = got.join(complete, "Hospital_Id")
    assert joined.count() == got.count() > 0
    assert joined.where(F.abs(F.log1p("Transport_Cost") - F.col("log_cost")) > 1e-9).isEmpty()


def test_model_folds_are_those_of_all_shipments(spark, tables_dir):
    design = linear_jobs.shipment_design(spark, tables_dir)
    moments = linear_jobs._fold_moments(design, spark, tables_dir)
    ranks = key_ranks(deliveries(spark, tables_dir), "Hospital_Id", 42)
    want = design.train.join(ranks, "Hospital_Id").groupBy((F.col("rank") % 10).alias("fold")).count().collect()
    assert {k: m.n for k, m in moments.items()} == {r["fold"]: r["count"] for r in want}


def test_keyed_table_survives_a_stop_before_its_new_pointer(spark, scratch, monkeypatch):
    table = LatestTable(spark, f"{scratch}/latest", "id", ["x"])
    row = lambda i, n: spark.createDataFrame([(i, dt.datetime(2020, 1, n), n, n)], "id string, received_at timestamp, record_id long, x int")
    table.merge(row("a", 1))
    with monkeypatch.context() as stopped:
        stopped.setattr("cargolens.storage.create_text", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            table.merge(row("b", 2))
    assert [r["id"] for r in table.read().collect()] == ["a"]
    table.merge(row("b", 2))
    assert sorted(r["id"] for r in table.read().collect()) == ["a", "b"]


def test_two_merges_at_once_keep_both_batches(spark, scratch, monkeypatch):
    from cargolens import storage

    first, second = (LatestTable(spark, f"{scratch}/latest", "id", ["x"]) for _ in range(2))
    row = lambda i, n: spark.createDataFrame([(i, dt.datetime(2020, 1, n), n, n)], "id string, received_at timestamp, record_id long, x int")
    publish, waiting = storage.create_text, ["b"]

    def late(session, path, text):
        if waiting:  # the other merge finishes just before this one publishes
            second.merge(row(waiting.pop(), 2))
        return publish(session, path, text)

    monkeypatch.setattr(storage, "create_text", late)
    assert first.merge(row("a", 1)) == 1
    assert sorted(r["id"] for r in first.read().collect()) == ["a", "b"]
