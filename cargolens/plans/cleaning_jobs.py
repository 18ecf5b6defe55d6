"""Cleaning, imputation, encoding and date jobs over the shipment tables.

Each job takes the Spark session and the folder holding the tables, and returns a DataFrame.
Fill values reach the driver as literals; grouped statistics stay DataFrames and are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens import storage
from cargolens.functions import dates as D
from cargolens.functions.missing import present
from cargolens.functions.scalars import (HOSPITAL_CLASS, binary_encode, double_log1p, flag_score,
                                         inverse_log1p, safe_log1p)
from cargolens.operators import clean, encode, impute
from cargolens.operators.split import holdout_split as hash_split
from cargolens.operators.split import kfold_assign as hash_folds
from cargolens.sources.files import split_snapshot, trials_sink, write_table
from cargolens.sources.tables import (DELIVERY_COLUMNS, FLAGS, ID, LABEL, MEDIAN_FILLED,
                                      MODE_FILLED, deliveries, requests)


def _tagged_source(spark, tables_dir) -> DataFrame:
    """Both tables stacked with ``source`` 'train' / 'score'."""
    tr, sc = deliveries(spark, tables_dir), requests(spark, tables_dir)
    return (tr.withColumn("source", F.lit("train"))
            .unionByName(sc.withColumn("source", F.lit("score")), allowMissingColumns=True))


# ---------------------------------------------------------------- label repairs and filters

def label_filter_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a positive cost and their log cost ln(1 + cost)."""
    kept = clean.filter_by_sign(deliveries(spark, tables_dir), LABEL, strict=True)
    return kept.select(ID, LABEL, F.log1p(LABEL).alias("log_cost"))


def abs_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative costs made positive (sign errors)."""
    return clean.abs_repair(deliveries(spark, tables_dir), LABEL).select(ID, LABEL)


def negative_to_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative or missing costs replaced by the mean of the non-negative costs."""
    return clean.negative_to_mean(deliveries(spark, tables_dir), LABEL).select(ID, LABEL)


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows with no missing value in any column."""
    return clean.drop_null_rows(deliveries(spark, tables_dir))


def trim_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose cost lies within the 2.5th-97.5th percentile band, with the bounds."""
    kept, lo, hi = clean.trim_percentile(deliveries(spark, tables_dir), LABEL, 2.5, 97.5)
    return kept.select(ID, LABEL, F.lit(lo).cast("double").alias("lo"),
                       F.lit(hi).cast("double").alias("hi"))


def trim_percentile_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tail counts of the strict 2.5 / 97.5 trim; the kept rows are written as a table."""
    kept, summary = clean.trim_percentile_strict(deliveries(spark, tables_dir), LABEL)
    write_table(kept, storage.run_folder(spark, "trim_percentile_strict") + "/kept")
    return summary


def trim_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose cost lies within three interquartile ranges of the quartiles."""
    return clean.trim_iqr(deliveries(spark, tables_dir), LABEL, 3.0).select(ID, LABEL)


def deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row repeats removed; rows in, rows out and repeats are written as a report."""
    df = deliveries(spark, tables_dir)
    out = clean.deduplicate(df)
    run = storage.run_folder(spark, "deduplicate")
    write_table(out, f"{run}/rows")
    written = spark.read.parquet(f"{run}/rows")
    rows_in, rows_out = df.count(), written.count()
    trials_sink(spark.createDataFrame([(rows_in, rows_out, rows_in - rows_out)],
                                      "rows_in bigint, rows_out bigint, repeats bigint"),
                f"{run}/report")
    return written


# ---------------------------------------------------------------- dates

def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and delivery date texts of the labelled table parsed into dates (null when unparseable)."""
    df = deliveries(spark, tables_dir)
    return df.select(ID, D.parse_date("Order_Placed_Date").alias("order_date"),
                     D.parse_date("Delivery_Date").alias("delivery_date"))


def repair_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and delivery dates with pairs entered the wrong way round swapped, and a swap flag."""
    df = clean.repair_date_order(deliveries(spark, tables_dir), "Order_Placed_Date",
                                 "Delivery_Date")
    return df.select(ID, "order_date", "delivery_date", "swapped")


def _repaired_calendar(df: DataFrame) -> DataFrame:
    start, end, _ = D.repaired_pair(D.parse_date("Order_Placed_Date"),
                                    D.parse_date("Delivery_Date"))
    days = D.duration_days(start, end)
    month, year, weekday = D.calendar_parts(start)
    return df.select(ID, days.cast("int").alias("days"),
                     D.duration_days_inclusive(days).cast("int").alias("days_inclusive"),
                     month.cast("int").alias("order_month"), year.cast("int").alias("order_year"),
                     weekday.cast("int").alias("order_weekday"))


def date_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration, inclusive duration and order calendar parts after repairing swapped dates."""
    return _repaired_calendar(deliveries(spark, tables_dir))


def signed_duration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed duration and day, month, year of both dates, without repair."""
    df = deliveries(spark, tables_dir)
    o, d = D.parse_date("Order_Placed_Date"), D.parse_date("Delivery_Date")
    return df.select(ID, D.duration_days(o, d).cast("int").alias("days"),
                     F.dayofmonth(o).alias("Order_Placed_Date_Day"),
                     F.month(o).alias("Order_Placed_Date_Month"),
                     F.year(o).alias("Order_Placed_Date_Year"),
                     F.dayofmonth(d).alias("Delivery_Date_Day"),
                     F.month(d).alias("Delivery_Date_Month"),
                     F.year(d).alias("Delivery_Date_Year"))


def cyclical_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine and cosine of order month (period 12) and weekday (period 7), sentinels included."""
    cal = _repaired_calendar(deliveries(spark, tables_dir))
    ms, mc = D.cyclical(F.col("order_month"), 12)
    ws, wc = D.cyclical(F.col("order_weekday"), 7)
    return cal.select(ID, ms.alias("month_sine"), mc.alias("month_cosine"),
                      ws.alias("weekday_sine"), wc.alias("weekday_cosine"))


# ---------------------------------------------------------------- scalar encodings

def binary_encode_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yes/No flags and the hospital class mapped to 1/0; anything else is null."""
    df = deliveries(spark, tables_dir)
    flags = FLAGS + ["Rural_Hospital"]
    return df.select(ID, *[binary_encode(F.col(c)).alias(c) for c in flags],
                     binary_encode(F.col("Hospital_Info"), HOSPITAL_CLASS).alias("Hospital_Info"))


def density_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area, value and weight per unit area and a flag score, with zero and infinity repair."""
    df = deliveries(spark, tables_dir)
    h = F.when(present(df, "Equipment_Height") == 0, F.lit(1.0)).otherwise(
        present(df, "Equipment_Height"))
    w = F.when(present(df, "Equipment_Width") == 0, F.lit(1.0)).otherwise(
        present(df, "Equipment_Width"))
    area = h * w
    inf = F.lit(float("inf"))

    def dens(num):
        r = F.try_divide(num, area)
        return F.when(F.abs(r) == inf, F.lit(0.0)).otherwise(r)

    return df.select(ID, area.alias("area"), dens(present(df, "Equipment_Value"))
                     .alias("value_density"),
                     dens(present(df, "Equipment_Weight")).alias("weight_density"),
                     flag_score(FLAGS).alias("flag_score"))


def log_transforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(1+x) and ln(1+ln(1+x)) of skewed measures; log cost and its inverse."""
    df = deliveries(spark, tables_dir)
    out = [ID]
    for c, short in (("Equipment_Weight", "weight"), ("Equipment_Value", "value"),
                     ("Base_Transport_Fee", "fee")):
        out += [safe_log1p(F.col(c)).alias(f"{short}_log1p"),
                double_log1p(F.col(c)).alias(f"{short}_log1p2")]
    cost_log = safe_log1p(F.col(LABEL))
    out += [cost_log.alias("cost_log"), inverse_log1p(cost_log, 0.0).alias("cost_back")]
    return df.select(*out)


def align_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring table with exactly the training table's columns, label excluded."""
    tr, sc = deliveries(spark, tables_dir), requests(spark, tables_dir)
    return clean.align_columns(sc, tr.schema, exclude=(LABEL,))


def union_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and scoring rows stacked by column name with an ``is_train`` origin flag."""
    tr, sc = deliveries(spark, tables_dir), requests(spark, tables_dir)
    return clean.union_tagged(tr, sc).select("is_train", *DELIVERY_COLUMNS)


# ---------------------------------------------------------------- imputation

def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing measures of both tables filled with training medians."""
    medians = impute.fit_medians(deliveries(spark, tables_dir), MEDIAN_FILLED)
    both = _tagged_source(spark, tables_dir)
    return impute.fill_missing(both, medians).select("source", ID, *MEDIAN_FILLED)


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing measures of the training table filled with their means."""
    df = deliveries(spark, tables_dir)
    return impute.fill_missing(df, impute.fit_means(df, MEDIAN_FILLED)).select(ID, *MEDIAN_FILLED)


def impute_mean_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing equipment value filled with the mean over both tables together."""
    both = _tagged_source(spark, tables_dir)
    means = impute.fit_means(both, ["Equipment_Value"])
    return impute.fill_missing(both, means).select("source", ID, "Equipment_Value")


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing categories of both tables filled with the training mode."""
    modes = impute.fit_modes(deliveries(spark, tables_dir), MODE_FILLED)
    both = _tagged_source(spark, tables_dir)
    cols = ["Equipment_Type", "Transport_Method", "Rural_Hospital"]
    return impute.fill_missing(both, modes).select("source", ID, *cols)


def impute_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Unknown' for missing categories and 10 days for a missing duration."""
    df = deliveries(spark, tables_dir)
    days = D.duration_days(D.parse_date("Order_Placed_Date"), D.parse_date("Delivery_Date"))
    cats = ["Supplier_Name", "Equipment_Type", "Transport_Method", "Rural_Hospital"]
    return df.select(ID, *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in cats],
                     F.coalesce(days, F.lit(10)).cast("int").alias("days"))


def impute_group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing weight filled with the mean weight of its equipment type over both tables."""
    both = _tagged_source(spark, tables_dir)
    return impute.impute_group_mean(both, "Equipment_Weight", "Equipment_Type").select(
        "source", ID, "Equipment_Weight")


def imputation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill value and missing counts before and after, per table and filled column."""
    tr, sc = deliveries(spark, tables_dir), requests(spark, tables_dir)
    fills = {**impute.fit_medians(tr, MEDIAN_FILLED), **impute.fit_modes(tr, MODE_FILLED)}
    rows = impute.imputation_counts(tr, fills, "train") + impute.imputation_counts(sc, fills,
                                                                                 "score")
    return spark.createDataFrame(rows, "source string, column_name string, fill_value string, "
                                       "missing_before bigint, missing_after bigint")


# ---------------------------------------------------------------- lookups

def group_mean_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shipment with its supplier's mean training cost (overall mean if unknown)."""
    tr = deliveries(spark, tables_dir)
    both = _tagged_source(spark, tables_dir)
    return encode.group_mean_encode(tr, both, "Supplier_Name", LABEL, "supplier_mean_cost") \
        .select("source", ID, "Supplier_Name", "supplier_mean_cost")


def frequency_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shipment with its supplier's training row count (1 if unknown)."""
    tr = deliveries(spark, tables_dir)
    both = _tagged_source(spark, tables_dir)
    return encode.frequency_encode(tr, both, "Supplier_Name", "supplier_count") \
        .select("source", ID, "supplier_count")


def one_hot_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators for every transport method level plus a missing indicator."""
    df = deliveries(spark, tables_dir)
    levels = encode.fit_levels(df, "Transport_Method")
    return df.select(ID, *encode.one_hot(df, "Transport_Method", levels, null_level=True))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of both tables standardised with training mean and population std."""
    cols = ["Equipment_Weight", "Equipment_Value", "Base_Transport_Fee"]
    stats = encode.fit_standard(deliveries(spark, tables_dir), cols)
    both = _tagged_source(spark, tables_dir)
    return encode.standard_scale(both, stats).select("source", ID, *cols)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures mapped to the training range [0, 1], scoring rows not clipped."""
    cols = ["Equipment_Weight", "Equipment_Value", "Base_Transport_Fee"]
    stats = encode.fit_minmax(deliveries(spark, tables_dir), cols)
    both = _tagged_source(spark, tables_dir)
    return encode.minmax_scale(both, stats).select("source", ID, *cols)


def polynomial_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree-two monomials of weight, value and fee (medians filled), named w, v, f."""
    df = deliveries(spark, tables_dir)
    cols = ["Equipment_Weight", "Equipment_Value", "Base_Transport_Fee"]
    filled = impute.fill_missing(df, impute.fit_medians(df, cols))
    short = dict(zip(cols, ["w", "v", "f"]))
    return filled.select(ID, *encode.polynomial_columns(cols, 2, short))


# ---------------------------------------------------------------- splits

def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train / validation side of every labelled row by seeded id hash; the assignment is
    written as a snapshot partitioned by split and read back."""
    df = hash_split(deliveries(spark, tables_dir).select(ID), ID, 0.2, 42)
    return split_snapshot(df, storage.run_folder(spark, "holdout_split") + "/split").select(
        ID, "split")


def kfold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten near-equal folds by rank of the seeded id hash; repeats share a fold."""
    return hash_folds(deliveries(spark, tables_dir).select(ID), ID, 10, 42)



# ---------------------------------------------------------------- reference SQL (DuckDB)
# What some of the jobs above return, stated in SQL over the tables as views of the same
# names; the tests compare each job with its statement.

POSITIVE_LOG_COST_SQL = """
SELECT Hospital_Id, Transport_Cost, ln(1 + Transport_Cost) AS log_cost
FROM deliveries
WHERE Transport_Cost > 0 AND NOT isnan(Transport_Cost)
"""

ABS_REPAIRED_COST_SQL = """
SELECT Hospital_Id, abs(Transport_Cost) AS Transport_Cost FROM deliveries
"""

DISTINCT_DELIVERY_ROWS_SQL = """
SELECT DISTINCT * FROM deliveries
"""

SUPPLIER_ROW_COUNT_SQL = """
WITH counts AS (
  SELECT Supplier_Name, count(*) AS n FROM deliveries
  WHERE Supplier_Name IS NOT NULL GROUP BY Supplier_Name
), stacked AS (
  SELECT 'train' AS source, Hospital_Id, Supplier_Name FROM deliveries
  UNION ALL
  SELECT 'score' AS source, Hospital_Id, Supplier_Name FROM delivery_requests
)
SELECT s.source, s.Hospital_Id, coalesce(c.n, 1) AS supplier_count
FROM stacked s LEFT JOIN counts c ON s.Supplier_Name = c.Supplier_Name
"""

SUPPLIER_MEAN_COST_SQL = """
WITH known AS (
  SELECT Supplier_Name, Transport_Cost FROM deliveries
  WHERE Transport_Cost IS NOT NULL AND NOT isnan(Transport_Cost)
), means AS (
  SELECT Supplier_Name, avg(Transport_Cost) AS m FROM known
  WHERE Supplier_Name IS NOT NULL GROUP BY Supplier_Name
), overall AS (
  SELECT avg(Transport_Cost) AS m FROM known
), stacked AS (
  SELECT 'train' AS source, Hospital_Id, Supplier_Name FROM deliveries
  UNION ALL
  SELECT 'score' AS source, Hospital_Id, Supplier_Name FROM delivery_requests
)
SELECT s.source, s.Hospital_Id, s.Supplier_Name, coalesce(g.m, o.m) AS supplier_mean_cost
FROM stacked s LEFT JOIN means g ON s.Supplier_Name = g.Supplier_Name, overall o
"""

HASH_HOLDOUT_SQL = """
SELECT Hospital_Id,
       CASE WHEN ('0x' || substr(md5('42:' || Hospital_Id), 1, 8))::BIGINT < 0.2 * 4294967296
            THEN 'validation' ELSE 'train' END AS split
FROM deliveries
"""

MEAN_IMPUTED_MEASURES_SQL = """
WITH m AS (
  SELECT avg(Supplier_Reliability) FILTER (WHERE NOT isnan(Supplier_Reliability)) AS r,
         avg(Equipment_Height) FILTER (WHERE NOT isnan(Equipment_Height)) AS h,
         avg(Equipment_Width) FILTER (WHERE NOT isnan(Equipment_Width)) AS w,
         avg(Equipment_Weight) FILTER (WHERE NOT isnan(Equipment_Weight)) AS g,
         avg(Equipment_Value) FILTER (WHERE NOT isnan(Equipment_Value)) AS v
  FROM deliveries
)
SELECT Hospital_Id,
  CASE WHEN Supplier_Reliability IS NULL OR isnan(Supplier_Reliability) THEN m.r
       ELSE Supplier_Reliability END AS Supplier_Reliability,
  CASE WHEN Equipment_Height IS NULL OR isnan(Equipment_Height) THEN m.h
       ELSE Equipment_Height END AS Equipment_Height,
  CASE WHEN Equipment_Width IS NULL OR isnan(Equipment_Width) THEN m.w
       ELSE Equipment_Width END AS Equipment_Width,
  CASE WHEN Equipment_Weight IS NULL OR isnan(Equipment_Weight) THEN m.g
       ELSE Equipment_Weight END AS Equipment_Weight,
  CASE WHEN Equipment_Value IS NULL OR isnan(Equipment_Value) THEN m.v
       ELSE Equipment_Value END AS Equipment_Value
FROM deliveries, m
"""

NEGATIVE_COST_TO_MEAN_SQL = """
WITH m AS (
  SELECT avg(Transport_Cost) AS m FROM deliveries
  WHERE Transport_Cost >= 0 AND NOT isnan(Transport_Cost)
)
SELECT Hospital_Id,
  CASE WHEN Transport_Cost IS NULL OR isnan(Transport_Cost) OR Transport_Cost < 0 THEN m.m
       ELSE Transport_Cost END AS Transport_Cost
FROM deliveries, m
"""

COMPLETE_DELIVERY_ROWS_SQL = """
SELECT * FROM deliveries
WHERE COLUMNS(*) IS NOT NULL
  AND NOT isnan(Supplier_Reliability) AND NOT isnan(Equipment_Height)
  AND NOT isnan(Equipment_Width) AND NOT isnan(Equipment_Weight)
  AND NOT isnan(Equipment_Value) AND NOT isnan(Base_Transport_Fee)
  AND NOT isnan(Transport_Cost)
"""

HASH_FOLDS_SQL = """
WITH ids AS (
  SELECT DISTINCT Hospital_Id FROM deliveries WHERE Hospital_Id IS NOT NULL
), ranked AS (
  SELECT Hospital_Id,
         CAST((row_number() OVER (
                 ORDER BY ('0x' || substr(md5('42:' || Hospital_Id), 1, 8))::BIGINT,
                          Hospital_Id) - 1) % 10 AS INTEGER) AS fold
  FROM ids
)
SELECT d.Hospital_Id, r.fold
FROM deliveries d LEFT JOIN ranked r ON d.Hospital_Id = r.Hospital_Id
"""
