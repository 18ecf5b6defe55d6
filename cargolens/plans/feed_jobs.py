"""Load jobs for the raw shipment export feed.

``load_feed`` types and validates the feed and keeps bad rows apart; ``upsert_feed_latest``
keeps one current version per shipment in a persistent keyed table; the streaming job in
``cargolens.streaming.current_state`` maintains that same table while the feed arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens import storage
from cargolens.operators.latest import LatestTable
from cargolens.sources.feed import read_feed, type_feed
from cargolens.sources.tables import DELIVERY_COLUMNS, ID

TYPED_COLUMNS = ["record_id", "received_at", *DELIVERY_COLUMNS, "bad_fields", "valid"]
# Columns the current-version table carries besides the key and the ordering columns.
LATEST_VALUES = ["Supplier_Name", "Equipment_Value", "Transport_Method", "Rural_Hospital",
                 "Order_Placed_Date", "Delivery_Date", "Transport_Cost"]
LATEST_COLUMNS = [ID, "record_id", "received_at", "first_received_at", "versions",
                  *LATEST_VALUES]


def load_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the feed, write valid rows to a typed table and the rest, with their raw text,
    to a quarantine table, and write the row counts; returns every typed row."""
    out = out_dir or storage.run_folder(spark, "load_feed")
    typed = type_feed(read_feed(spark, tables_dir), keep_raw=True)
    typed.where(F.col("valid")).drop("raw").write.parquet(f"{out}/valid")
    typed.where(~F.col("valid")).write.parquet(f"{out}/quarantine")
    valid = spark.read.parquet(f"{out}/valid")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    n_valid, n_bad = valid.count(), quarantine.count()
    spark.createDataFrame([(n_valid + n_bad, n_valid, n_bad)],
                          "rows_in long, rows_valid long, rows_quarantined long"
                          ).write.json(f"{out}/report")
    return valid.unionByName(quarantine.drop("raw")).select(*TYPED_COLUMNS)


def keyed_rows(typed: DataFrame) -> DataFrame:
    """Typed feed rows that can take part in the keyed table: those with a shipment id."""
    return typed.where(F.col(ID).isNotNull()).select(ID, "record_id", "received_at",
                                                     *LATEST_VALUES)


def latest_table(spark: SparkSession, path: str) -> LatestTable:
    return LatestTable(spark, path, ID, LATEST_VALUES)


def upsert_feed_latest(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                       batches: int = 3) -> DataFrame:
    """Merge the feed, in ``batches`` consecutive ranges of arrival time, into a keyed table
    of current versions; returns the table.

    The ranges are cut at approximate quantiles of ``received_at`` (one aggregate), the way a
    daily load would meet the feed; every row falls in exactly one range.
    """
    path = table_dir or storage.run_folder(spark, "upsert_feed_latest") + "/latest"
    table = latest_table(spark, path)
    rows = keyed_rows(type_feed(read_feed(spark, tables_dir)))
    ts = F.col("received_at").cast("double")
    probs = [i / batches for i in range(1, batches)]
    cuts = rows.agg(F.percentile_approx(ts, probs, 10_000).alias("q")).first()["q"] or []
    edges = [None, *sorted(set(cuts)), None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts > F.lit(lo))
        if hi is not None:
            cond = cond & (ts <= F.lit(hi))
        if lo is None:
            cond = cond | F.col("received_at").isNull()
        table.merge(rows.where(cond))
    return table.read().select(*LATEST_COLUMNS)


# What ``upsert_feed_latest`` returns, stated in SQL (DuckDB) over the feed table as a view;
# the tests compare the job with it.
LATEST_FEED_VERSION_SQL = r"""
WITH typed AS (
  SELECT record_id, received_at,
    CASE WHEN trim(Hospital_Id) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-')
         THEN trim(Hospital_Id) END AS Hospital_Id,
    CASE WHEN trim(Supplier_Name) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-')
         THEN trim(Supplier_Name) END AS Supplier_Name,
    CASE WHEN regexp_full_match(trim(Equipment_Value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(Equipment_Value) AS DOUBLE) END AS Equipment_Value,
    CASE WHEN trim(Transport_Method) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-')
         THEN trim(Transport_Method) END AS Transport_Method,
    CASE lower(trim(Rural_Hospital)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END
         AS Rural_Hospital,
    CAST(try_strptime(trim(Order_Placed_Date), '%m/%d/%y') AS DATE) AS Order_Placed_Date,
    CAST(try_strptime(trim(Delivery_Date), '%m/%d/%y') AS DATE) AS Delivery_Date,
    CASE WHEN regexp_full_match(trim(Transport_Cost), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(Transport_Cost) AS DOUBLE) END AS Transport_Cost
  FROM delivery_feed
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY Hospital_Id
                       ORDER BY received_at DESC NULLS LAST, record_id DESC) AS rn,
    count(*) OVER (PARTITION BY Hospital_Id) AS versions,
    min(received_at) OVER (PARTITION BY Hospital_Id) AS first_received_at
  FROM typed WHERE Hospital_Id IS NOT NULL
)
SELECT Hospital_Id, record_id, received_at, first_received_at, versions, Supplier_Name,
       Equipment_Value, Transport_Method, Rural_Hospital, Order_Placed_Date, Delivery_Date,
       Transport_Cost
FROM ranked WHERE rn = 1
"""


# What ``load_feed`` returns, stated in SQL (DuckDB): texts cleaned, then typed, and a field
# counted as bad when it held text that did not survive typing.
TYPED_FEED_SQL = r"""
WITH cleaned AS (
  SELECT record_id, received_at,
    CASE WHEN trim(Hospital_Id) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Hospital_Id) END AS Hospital_Id,
    CASE WHEN trim(Supplier_Name) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Supplier_Name) END AS Supplier_Name,
    CASE WHEN trim(Supplier_Reliability) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Supplier_Reliability) END AS Supplier_Reliability,
    CASE WHEN trim(Equipment_Height) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Equipment_Height) END AS Equipment_Height,
    CASE WHEN trim(Equipment_Width) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Equipment_Width) END AS Equipment_Width,
    CASE WHEN trim(Equipment_Weight) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Equipment_Weight) END AS Equipment_Weight,
    CASE WHEN trim(Equipment_Type) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Equipment_Type) END AS Equipment_Type,
    CASE WHEN trim(Equipment_Value) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Equipment_Value) END AS Equipment_Value,
    CASE WHEN trim(Base_Transport_Fee) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Base_Transport_Fee) END AS Base_Transport_Fee,
    CASE WHEN trim(CrossBorder_Shipping) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(CrossBorder_Shipping) END AS CrossBorder_Shipping,
    CASE WHEN trim(Urgent_Shipping) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Urgent_Shipping) END AS Urgent_Shipping,
    CASE WHEN trim(Installation_Service) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Installation_Service) END AS Installation_Service,
    CASE WHEN trim(Transport_Method) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Transport_Method) END AS Transport_Method,
    CASE WHEN trim(Fragile_Equipment) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Fragile_Equipment) END AS Fragile_Equipment,
    CASE WHEN trim(Hospital_Info) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Hospital_Info) END AS Hospital_Info,
    CASE WHEN trim(Rural_Hospital) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Rural_Hospital) END AS Rural_Hospital,
    CASE WHEN trim(Order_Placed_Date) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Order_Placed_Date) END AS Order_Placed_Date,
    CASE WHEN trim(Delivery_Date) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Delivery_Date) END AS Delivery_Date,
    CASE WHEN trim(Hospital_Location) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Hospital_Location) END AS Hospital_Location,
    CASE WHEN trim(Transport_Cost) NOT IN ('', 'NA', 'nan', 'N/A', 'null', '-') THEN trim(Transport_Cost) END AS Transport_Cost
  FROM delivery_feed
), typed AS (
  SELECT record_id, received_at,
    Hospital_Id,
    Supplier_Name,
    CASE WHEN regexp_full_match(Supplier_Reliability, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Supplier_Reliability AS DOUBLE) END AS Supplier_Reliability,
    CASE WHEN regexp_full_match(Equipment_Height, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Equipment_Height AS DOUBLE) END AS Equipment_Height,
    CASE WHEN regexp_full_match(Equipment_Width, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Equipment_Width AS DOUBLE) END AS Equipment_Width,
    CASE WHEN regexp_full_match(Equipment_Weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Equipment_Weight AS DOUBLE) END AS Equipment_Weight,
    Equipment_Type,
    CASE WHEN regexp_full_match(Equipment_Value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Equipment_Value AS DOUBLE) END AS Equipment_Value,
    CASE WHEN regexp_full_match(Base_Transport_Fee, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Base_Transport_Fee AS DOUBLE) END AS Base_Transport_Fee,
    CASE lower(CrossBorder_Shipping) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS CrossBorder_Shipping,
    CASE lower(Urgent_Shipping) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS Urgent_Shipping,
    CASE lower(Installation_Service) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS Installation_Service,
    Transport_Method,
    CASE lower(Fragile_Equipment) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS Fragile_Equipment,
    Hospital_Info,
    CASE lower(Rural_Hospital) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS Rural_Hospital,
    CAST(try_strptime(Order_Placed_Date, '%m/%d/%y') AS DATE) AS Order_Placed_Date,
    CAST(try_strptime(Delivery_Date, '%m/%d/%y') AS DATE) AS Delivery_Date,
    Hospital_Location,
    CASE WHEN regexp_full_match(Transport_Cost, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Transport_Cost AS DOUBLE) END AS Transport_Cost,
    CAST(CAST(Supplier_Reliability IS NOT NULL AND (CASE WHEN regexp_full_match(Supplier_Reliability, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Supplier_Reliability AS DOUBLE) END) IS NULL AS INTEGER)
      + CAST(Equipment_Height IS NOT NULL AND (CASE WHEN regexp_full_match(Equipment_Height, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Equipment_Height AS DOUBLE) END) IS NULL AS INTEGER)
      + CAST(Equipment_Width IS NOT NULL AND (CASE WHEN regexp_full_match(Equipment_Width, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Equipment_Width AS DOUBLE) END) IS NULL AS INTEGER)
      + CAST(Equipment_Weight IS NOT NULL AND (CASE WHEN regexp_full_match(Equipment_Weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Equipment_Weight AS DOUBLE) END) IS NULL AS INTEGER)
      + CAST(Equipment_Value IS NOT NULL AND (CASE WHEN regexp_full_match(Equipment_Value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Equipment_Value AS DOUBLE) END) IS NULL AS INTEGER)
      + CAST(Base_Transport_Fee IS NOT NULL AND (CASE WHEN regexp_full_match(Base_Transport_Fee, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Base_Transport_Fee AS DOUBLE) END) IS NULL AS INTEGER)
      + CAST(CrossBorder_Shipping IS NOT NULL AND (CASE lower(CrossBorder_Shipping) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) IS NULL AS INTEGER)
      + CAST(Urgent_Shipping IS NOT NULL AND (CASE lower(Urgent_Shipping) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) IS NULL AS INTEGER)
      + CAST(Installation_Service IS NOT NULL AND (CASE lower(Installation_Service) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) IS NULL AS INTEGER)
      + CAST(Fragile_Equipment IS NOT NULL AND (CASE lower(Fragile_Equipment) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) IS NULL AS INTEGER)
      + CAST(Rural_Hospital IS NOT NULL AND (CASE lower(Rural_Hospital) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) IS NULL AS INTEGER)
      + CAST(Order_Placed_Date IS NOT NULL AND (CAST(try_strptime(Order_Placed_Date, '%m/%d/%y') AS DATE)) IS NULL AS INTEGER)
      + CAST(Delivery_Date IS NOT NULL AND (CAST(try_strptime(Delivery_Date, '%m/%d/%y') AS DATE)) IS NULL AS INTEGER)
      + CAST(Transport_Cost IS NOT NULL AND (CASE WHEN regexp_full_match(Transport_Cost, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Transport_Cost AS DOUBLE) END) IS NULL AS INTEGER) AS INTEGER) AS bad_fields
  FROM cleaned
)
SELECT *, bad_fields = 0 AND Hospital_Id IS NOT NULL AS valid FROM typed
"""
