"""Reports for the teams that load the export feed and negotiate with suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens import storage
from cargolens.functions.dates import parse_date, repaired_pair, utc_date
from cargolens.functions.missing import known, present
from cargolens.operators.drift import column_drift
from cargolens.operators.grouped import grouped_medians
from cargolens.plans.cleaning_jobs import drop_null_rows, label_filter_log
from cargolens.sources.feed import clean_text, failing_fields, read_feed
from cargolens.sources.tables import DELIVERY_DATE, ID, LABEL, ORDER_DATE, deliveries, requests


def feed_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per export file and failing field, with the file's size and sender.

    A row counts under each field that fails.  Files without failures are absent.
    """
    raw = read_feed(spark, tables_dir)
    counted = raw.select("source_file", F.explode(F.concat(
        F.array(F.lit("")), failing_fields(raw))).alias("field")).groupBy("source_file", "field").count()
    rows = counted.where("field = ''").select("source_file", F.col("count").alias("file_rows"))
    return (counted.where("field <> ''").join(rows, "source_file").select(
        "source_file", F.regexp_extract("source_file", r"_([^_]*)\.csv$", 1).alias("hospital_system"), "field",
        F.col("count").alias("quarantined_rows"), "file_rows"))


def feed_late_arrivals(spark: SparkSession, tables_dir: str, late_after: int = 30) -> DataFrame:
    """Feed rows per month of delivery, and how many arrived more than ``late_after`` days later."""
    delivered = parse_date(clean_text(F.col("Delivery_Date")))
    days = F.datediff(utc_date("received_at"), F.col("delivered"))
    late = F.when(F.col("days") > late_after, F.col("days"))
    return (read_feed(spark, tables_dir).select("received_at", delivered.alias("delivered")).where("delivered is not null")
            .select(F.trunc("delivered", "month").alias("delivery_month"), days.alias("days")).groupBy("delivery_month")
            .agg(F.count("*").alias("feed_rows"), F.count(late).alias("late_rows"),
                 F.median(late).alias("median_late_days"), F.max(late).alias("max_late_days")))


def supplier_cost_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median log cost per supplier and order quarter, and the change of the mean.

    The change is against the supplier's previous quarter that has shipments.
    """
    table = deliveries(spark, tables_dir)
    ordered, *_ = repaired_pair(parse_date("Order_Placed_Date"), parse_date("Delivery_Date"))
    rows = table.select("Supplier_Name", F.trunc(ordered, "quarter").alias("order_quarter"),
                        present(table, LABEL).alias("cost")).where(
        "cost > 0 and Supplier_Name is not null and order_quarter is not null")
    rows = rows.withColumn("log_cost", F.log1p("cost"))
    keys = ["Supplier_Name", "order_quarter"]
    medians = grouped_medians(rows, keys, "log_cost", storage.run_folder(spark, "supplier_cost_drift") + "/costs")
    before = F.lag("mean_log_cost").over(Window.partitionBy("Supplier_Name").orderBy("order_quarter"))
    return (rows.groupBy(*keys).agg(F.count("*").alias("shipments"), F.avg("log_cost").alias("mean_log_cost"))
            .join(medians.select(*keys, F.col("median").alias("median_log_cost")), keys)
            .withColumn("mean_change", F.col("mean_log_cost") - before))


def attach_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete shipment rows with their log cost, matched by shipment id.

    Rows of one id have one label, so each complete row comes out once at most.
    """
    labels = label_filter_log(spark, tables_dir).groupBy(ID).agg(F.first("log_cost").alias("log_cost"))
    return drop_null_rows(spark, tables_dir).join(labels, ID).select(
        ID, "Equipment_Weight", "Equipment_Value", "Base_Transport_Fee", "log_cost")


def request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the requests differ from the labelled shipments that models learn from, column by column.

    Shipments count with a positive cost.  Both dates are compared as dates; ids and addresses, which hardly ever
    repeat, are left out.
    """
    shipments = deliveries(spark, tables_dir)
    shipments, asked = (t.withColumns({c: parse_date(c) for c in (ORDER_DATE, DELIVERY_DATE)})
                        for t in (shipments.where(known(shipments, LABEL) & (F.col(LABEL) > 0)), requests(spark, tables_dir)))
    columns = [c for c in asked.columns if c not in (ID, "Hospital_Location")]
    drift = column_drift(shipments, asked, columns, storage.run_folder(spark, "request_drift"))
    return drift.select("column_name", F.col("missing_before").alias("train_missing"),
                        F.col("missing_after").alias("request_missing"), "distance", "unseen_share")
