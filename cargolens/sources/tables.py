"""Table access and the column roles of the shipment tables.

``deliveries`` holds labelled shipments, ``delivery_requests`` the shipments to price (same
columns without the label) and ``delivery_feed`` raw text exports.  All readers take the
folder that holds the Parquet tables; nothing here names a particular data set location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ID = "Hospital_Id"
LABEL = "Transport_Cost"

# Numeric measures of a shipment, in table order.
MEASURES = [
    "Supplier_Reliability",
    "Equipment_Height",
    "Equipment_Width",
    "Equipment_Weight",
    "Equipment_Value",
    "Base_Transport_Fee",
]
# Measures with gaps that the standard preparation fills with training medians.
MEDIAN_FILLED = [
    "Supplier_Reliability",
    "Equipment_Height",
    "Equipment_Width",
    "Equipment_Weight",
    "Equipment_Value",
]
# Categories with gaps that the standard preparation fills with the training mode.
MODE_FILLED = ["Transport_Method", "Equipment_Type", "Rural_Hospital"]
# Yes/No flags.
FLAGS = ["CrossBorder_Shipping", "Urgent_Shipping", "Installation_Service", "Fragile_Equipment"]
ORDER_DATE = "Order_Placed_Date"
DELIVERY_DATE = "Delivery_Date"

DELIVERY_COLUMNS = [
    "Hospital_Id", "Supplier_Name", "Supplier_Reliability", "Equipment_Height",
    "Equipment_Width", "Equipment_Weight", "Equipment_Type", "Equipment_Value",
    "Base_Transport_Fee", "CrossBorder_Shipping", "Urgent_Shipping", "Installation_Service",
    "Transport_Method", "Fragile_Equipment", "Hospital_Info", "Rural_Hospital",
    "Order_Placed_Date", "Delivery_Date", "Hospital_Location", "Transport_Cost",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deliveries")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_requests")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_feed")
