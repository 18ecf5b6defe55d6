"""Profiling jobs: schema, missingness, summaries, distributions and relations.

Reports are small DataFrames; every statistic is a distributed aggregate over the whole table
and only the report rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens import storage
from cargolens.functions.missing import is_missing, present
from cargolens.operators import clean, impute, profile, rank
from cargolens.operators.grouped import grouped_medians
from cargolens.operators.quantiles import scalar_quantiles
from cargolens.sources.tables import ID, LABEL, MEASURES, deliveries, feed, requests

NUMERIC = MEASURES + [LABEL]
PERCENTS = [1, 5, 10, 25, 50, 75, 90, 95, 99]


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- schema and missingness

def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, type and non-missing count of each column, with the table's row count."""
    df = deliveries(spark, tables_dir)
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(~is_missing(df, c)).alias(c) for c in df.columns]).first()
    rows = [(i, name, t, row[name], row["_rows"]) for i, name, t in profile.schema_rows(df)]
    return _frame(spark, rows, "position int, column_name string, data_type string, "
                               "non_missing bigint, total_rows bigint")


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, label, numeric or categorical role of each column, from the column types."""
    df = deliveries(spark, tables_dir)
    numeric = set(clean.select_by_type(df, "numeric"))
    rows = []
    for f in df.schema.fields:
        role = ("id" if f.name == ID else "label" if f.name == LABEL
                else "numeric" if f.name in numeric else "categorical")
        rows.append((f.name, role))
    return _frame(spark, rows, "column_name string, role string")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and percent per column, largest first."""
    df = deliveries(spark, tables_dir)
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(is_missing(df, c)).alias(c) for c in df.columns]).first()
    n = row["_rows"]
    rows = sorted(((c, row[c], 100.0 * row[c] / n if n else None) for c in df.columns),
                  key=lambda r: (-r[1], r[0]))
    return _frame(spark, rows, "column_name string, missing bigint, pct double")


NULL_PATTERN_COLUMNS = ["Supplier_Reliability", "Equipment_Height", "Equipment_Width",
                        "Equipment_Weight", "Equipment_Type", "Transport_Method",
                        "Rural_Hospital"]


def null_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per combination of missing flags (the missingness matrix)."""
    df = deliveries(spark, tables_dir)
    flags = [is_missing(df, c).alias(c) for c in NULL_PATTERN_COLUMNS]
    return df.select(*flags).groupBy(*NULL_PATTERN_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"))


def readiness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and column: type, missing count, presence in both tables, and a verdict."""
    tables = {"deliveries": deliveries(spark, tables_dir),
              "delivery_requests": requests(spark, tables_dir)}
    names = {t: set(df.columns) for t, df in tables.items()}
    both = set.intersection(*names.values())
    rows = []
    for t, df in tables.items():
        counts = profile.null_counts(df)
        ready = all(v == 0 for c, v in counts.items() if c != LABEL)
        for f in df.schema.fields:
            rows.append((t, f.name, f.dataType.simpleString(), counts[f.name], f.name in both,
                         ready))
    return _frame(spark, rows, "table_name string, column_name string, data_type string, "
                               "null_count bigint, in_both boolean, ready boolean")


def schema_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns only in the training table, only in the scoring table, or in both."""
    rows = clean.schema_diff(deliveries(spark, tables_dir), requests(spark, tables_dir))
    return spark.createDataFrame(rows, clean.SCHEMA_DIFF_SCHEMA)


def row_reduction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept and removed by the positive and the non-negative label filters."""
    df = deliveries(spark, tables_dir)
    v = present(df, LABEL)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(v > 0).alias("pos"),
                 F.count_if(v >= 0).alias("nonneg")).first()
    n = row["n"]
    rows = [(rule, n, kept, n - kept, 100.0 * (n - kept) / n if n else None)
            for rule, kept in (("positive", row["pos"]), ("non_negative", row["nonneg"]))]
    return _frame(spark, rows, "rule string, rows_in bigint, rows_out bigint, removed bigint, "
                               "pct_removed double")


def infer_numeric_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw text columns of the feed are numeric, whole or fractional."""
    df = feed(spark, tables_dir)
    start = df.columns.index("Hospital_Id")
    cols = [c for c in df.columns[start:] if df.schema[c].dataType.simpleString() == "string"]
    return clean.infer_numeric_types(df, cols)


# ---------------------------------------------------------------- summaries

def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min, quartiles and max of every numeric column."""
    return profile.describe_numeric(deliveries(spark, tables_dir), NUMERIC)


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency of every text column."""
    df = deliveries(spark, tables_dir)
    return profile.describe_categorical(df, clean.select_by_type(df, "categorical"))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct non-missing values per column."""
    df = deliveries(spark, tables_dir)
    row = df.agg(*[F.count_distinct(present(df, c)).alias(c) for c in df.columns]).first()
    return _frame(spark, [(c, row[c]) for c in df.columns], "column_name string, distinct bigint")


def approx_distinct_counts(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-missing values per column, in one pass.

    Values are stacked as ``(column_name, value)`` text (doubles in their shortest text form,
    so equal doubles give equal text) and sketched per column by a grouped aggregate; each
    sketch is a fixed-size buffer merged map-side.
    """
    df = deliveries(spark, tables_dir)
    long = impute.stack_values(df, df.columns, cast="string", key="column_name", value="value")
    est = long.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).alias("distinct_estimate"))
    names = spark.createDataFrame([(c,) for c in df.columns], "column_name string")
    return F.broadcast(names).join(est, "column_name", "left").select(
        "column_name", F.coalesce("distinct_estimate", F.lit(0)).cast("long")
        .alias("distinct_estimate"))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent values of every column with their counts."""
    df = deliveries(spark, tables_dir)
    return profile.value_counts(df, df.columns, 20)


def distribution_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, median, std, range and bias-corrected skewness and kurtosis of the cost."""
    df = deliveries(spark, tables_dir)
    m = profile.moments_row(df, LABEL)
    med = scalar_quantiles(df, LABEL, [0.5])[0.5]
    skew, kurt = profile.corrected_shape(m["n"], m["g1"], m["g2"])
    rng = m["max"] - m["min"] if m["max"] is not None else None
    return _frame(spark, [(m["n"], m["mean"], med, m["std"], m["min"], m["max"], rng, skew,
                           kurt)],
                  "n bigint, mean double, median double, std double, min double, max double, "
                  "range double, skewness double, kurtosis double")


def percentile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linearly interpolated percentiles of the cost at nine levels."""
    q = scalar_quantiles(deliveries(spark, tables_dir), LABEL, [p / 100 for p in PERCENTS])
    return _frame(spark, [(p, q[p / 100]) for p in PERCENTS], "p int, value double")


def approx_percentiles(spark: SparkSession, tables_dir: str,
                       accuracy: int = 10_000) -> DataFrame:
    """Sketch percentiles of the cost: rank error within n / accuracy, one pass."""
    q = scalar_quantiles(deliveries(spark, tables_dir), LABEL, [p / 100 for p in PERCENTS],
                         method="approx", accuracy=accuracy)
    return _frame(spark, [(p, q[p / 100]) for p in PERCENTS], "p int, value double")


def sign_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of negative and zero costs; min, max and mean of the negatives."""
    df = deliveries(spark, tables_dir)
    v = present(df, LABEL)
    neg = F.when(v < 0, v)
    return df.agg(F.count(v).alias("n"), F.count_if(v < 0).alias("negatives"),
                  F.count_if(v == 0).alias("zeros"), F.min(neg).alias("neg_min"),
                  F.max(neg).alias("neg_max"), F.avg(neg).alias("neg_mean")).select(
        "n", "negatives", "zeros",
        (100.0 * F.col("negatives") / F.col("n")).alias("pct_negative"),
        (100.0 * F.col("zeros") / F.col("n")).alias("pct_zero"),
        "neg_min", "neg_max", "neg_mean")


def iqr_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tukey fences of each measure and the count strictly outside them."""
    df = deliveries(spark, tables_dir)
    q = profile.column_quantiles(df, NUMERIC, [0.25, 0.75])
    fences = {}
    for c in NUMERIC:
        q1, q3 = q.get((c, 0.25)), q.get((c, 0.75))
        if q1 is not None:
            fences[c] = (q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    row = df.agg(*[e for c, (_a, _b, lo, hi) in fences.items() for e in (
        F.count_if((present(df, c) < lo) | (present(df, c) > hi)).alias(f"{c}__o"),
        F.count(present(df, c)).alias(f"{c}__n"))]).first()
    rows = [(c, q1, q3, lo, hi, row[f"{c}__o"], 100.0 * row[f"{c}__o"] / row[f"{c}__n"])
            for c, (q1, q3, lo, hi) in fences.items()]
    return _frame(spark, rows, "column_name string, q1 double, q3 double, lower double, "
                               "upper double, outliers bigint, pct double")


BANDS = [(2.5, 97.5), (5.0, 95.0), (10.0, 90.0), (1.0, 99.0)]


def trim_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For four trimming bands: bounds, rows removed and kept, and the kept distribution."""
    df = deliveries(spark, tables_dir)
    probs = sorted({p / 100 for band in BANDS for p in band})
    q = scalar_quantiles(df, LABEL, probs)
    v = present(df, LABEL)
    aggs = []
    for i, (lo, hi) in enumerate(BANDS):
        a, b = q[lo / 100], q[hi / 100]
        inside = v.between(F.lit(a), F.lit(b))
        kv = F.when(inside, v)
        aggs += [F.count_if(v.isNotNull() & ~inside).alias(f"r{i}"),
                 F.count_if(inside).alias(f"k{i}"), F.avg(kv).alias(f"m{i}"),
                 F.stddev_samp(kv).alias(f"s{i}"), F.min(kv).alias(f"lo{i}"),
                 F.max(kv).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    rows = [(lo, hi, q[lo / 100], q[hi / 100], row[f"r{i}"], row[f"k{i}"], row[f"m{i}"],
             row[f"s{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i, (lo, hi) in enumerate(BANDS)]
    return _frame(spark, rows, "lo double, hi double, lower double, upper double, "
                               "removed bigint, kept bigint, mean double, std double, "
                               "min double, max double")


def clean_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and mode fills, deduplication, negative costs to the mean, then a summary of
    every numeric column."""
    df = deliveries(spark, tables_dir)
    text = clean.select_by_type(df, "categorical")
    filled = impute.fill_missing(df, {**impute.fit_means(df, MEASURES),
                                      **impute.fit_modes(df, text)})
    path = storage.run_folder(spark, "clean_profile_report") + "/distinct"
    clean.deduplicate(filled).select(*NUMERIC).write.parquet(path)  # copies are removed once, not for every statistic
    deduped = spark.read.parquet(path)
    repaired = clean.negative_to_mean(deduped, LABEL)
    out = profile.describe_numeric(repaired, NUMERIC)
    counts = repaired.agg(F.count(F.lit(1)).alias("rows")).first()["rows"]
    return out.withColumn("count", F.lit(counts).cast("long"))


# ---------------------------------------------------------------- distributions

def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of every numeric column (last bin closed)."""
    return profile.histogram(deliveries(spark, tables_dir), NUMERIC, 30)


def log_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty bins of log10 of the positive costs."""
    df = deliveries(spark, tables_dir)
    v = present(df, LABEL)
    logs = df.select(F.when(v > 0, F.log10(v)).alias("log10_cost"))
    out = profile.histogram(logs, ["log10_cost"], 50)
    return out.select("bin", "lower", "upper", "count")


def kde_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density estimate of the log cost on an even grid."""
    df = deliveries(spark, tables_dir)
    v = present(df, LABEL)
    return profile.kde_curve(df, F.when(v > 0, F.log1p(v)), 200)


def box_stats_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of the cost per equipment type."""
    return profile.box_stats(deliveries(spark, tables_dir), LABEL, "Equipment_Type")


def feature_target_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20 x 20 bin counts of each measure against the log of the positive cost."""
    df = deliveries(spark, tables_dir)
    v = present(df, LABEL)
    return profile.grid_counts(df, MEASURES, F.when(v > 0, F.log1p(v)), 20)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns."""
    return profile.correlation_pairs(deliveries(spark, tables_dir), NUMERIC)


def prune_correlated(spark: SparkSession, tables_dir: str, threshold: float = 0.95) -> DataFrame:
    """Drop each measure whose |r| with any earlier measure exceeds the threshold."""
    cols = MEASURES
    pairs = profile.correlation_pairs(deliveries(spark, tables_dir), cols).collect()
    r = {(p["col_a"], p["col_b"]): p["r"] for p in pairs}
    rows = []
    for j, c in enumerate(cols):
        best, with_f = None, None
        for i in range(j):
            v = r.get((cols[i], c))
            if v is not None and (best is None or abs(v) > best):
                best, with_f = abs(v), cols[i]
        rows.append((c, not (best is not None and best > threshold), best, with_f))
    return _frame(spark, rows, "feature string, kept boolean, max_abs_r double, "
                               "with_feature string")


def ecdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empirical cumulative distribution of the cost."""
    return rank.ecdf(deliveries(spark, tables_dir), LABEL)


def qq_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal quantile-quantile pairs of the log cost."""
    df = deliveries(spark, tables_dir)
    v = present(df, LABEL)
    return rank.qq_normal(df, F.when(v > 0, F.log1p(v)))


# ---------------------------------------------------------------- top-k

def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first rows by id (a top-k, planned as TakeOrderedAndProject)."""
    return deliveries(spark, tables_dir).orderBy(ID).limit(n)


def top_suppliers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` suppliers with the most labelled shipments, ranked (ties by name)."""
    df = deliveries(spark, tables_dir).where(F.col("Supplier_Name").isNotNull())
    counts = df.groupBy("Supplier_Name").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), "Supplier_Name").limit(k)
    w = Window.orderBy(F.desc("rows"), "Supplier_Name")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "Supplier_Name", "rows")


def top_suppliers_by_median_cost(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Suppliers with the highest interpolated median cost; only these reach the driver."""
    df = deliveries(spark, tables_dir)
    costs = df.select("Supplier_Name", present(df, LABEL).alias("v")).where(F.col("Supplier_Name").isNotNull())
    path = storage.run_folder(spark, "top_suppliers_by_median_cost") + "/costs"
    best = (grouped_medians(costs, ["Supplier_Name"], "v", path)
            .orderBy(F.desc("median"), "Supplier_Name").limit(k).collect())
    return _frame(spark, [(i + 1, r["Supplier_Name"], r["median"], r["n"]) for i, r in enumerate(best)],
                  "rank int, Supplier_Name string, median_cost double, rows bigint")


# What ``top_suppliers`` returns, stated in SQL (DuckDB) over the table as a view of the same
# name; the tests compare the job with it.
TOP_SUPPLIERS_SQL = """
WITH counts AS (
  SELECT Supplier_Name, count(*) AS rows FROM deliveries
  WHERE Supplier_Name IS NOT NULL GROUP BY Supplier_Name
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, Supplier_Name) AS INTEGER) AS rank,
       Supplier_Name, rows
FROM counts ORDER BY rows DESC, Supplier_Name LIMIT 20
"""


# What ``null_profile`` returns, stated in SQL (DuckDB): one branch per column of deliveries.
NULL_PROFILE_SQL = """
WITH counts AS (
  SELECT 'Hospital_Id' AS column_name, count(*) FILTER (WHERE Hospital_Id IS NULL) AS missing FROM deliveries
  UNION ALL
  SELECT 'Supplier_Name' AS column_name, count(*) FILTER (WHERE Supplier_Name IS NULL) AS missing FROM deliveries
  UNION ALL
  SELECT 'Supplier_Reliability' AS column_name, count(*) FILTER (WHERE Supplier_Reliability IS NULL OR isnan(Supplier_Reliability)) AS missing FROM deliveries
  UNION ALL
  SELECT 'Equipment_Height' AS column_name, count(*) FILTER (WHERE Equipment_Height IS NULL OR isnan(Equipment_Height)) AS missing FROM deliveries
  UNION ALL
  SELECT 'Equipment_Width' AS column_name, count(*) FILTER (WHERE Equipment_Width IS NULL OR isnan(Equipment_Width)) AS missing FROM deliveries
  UNION ALL
  SELECT 'Equipment_Weight' AS column_name, count(*) FILTER (WHERE Equipment_Weight IS NULL OR isnan(Equipment_Weight)) AS missing FROM deliveries
  UNION ALL
  SELECT 'Equipment_Type' AS column_name, count(*) FILTER (WHERE Equipment_Type IS NULL) AS missing FROM deliveries
  UNION ALL
  SELECT 'Equipment_Value' AS column_name, count(*) FILTER (WHERE Equipment_Value IS NULL OR isnan(Equipment_Value)) AS missing FROM deliveries
  UNION ALL
  SELECT 'Base_Transport_Fee' AS column_name, count(*) FILTER (WHERE Base_Transport_Fee IS NULL OR isnan(Base_Transport_Fee)) AS missing FROM deliveries
  UNION ALL
  SELECT 'CrossBorder_Shipping' AS column_name, count(*) FILTER (WHERE CrossBorder_Shipping IS NULL) AS missing FROM deliveries
  UNION ALL
  SELECT 'Urgent_Shipping' AS column_name, count(*) FILTER (WHERE Urgent_Shipping IS NULL) AS missing FROM deliveries
  UNION ALL
  SELECT 'Installation_Service' AS column_name, count(*) FILTER (WHERE Installation_Service IS NULL) AS missing FROM deliveries
  UNION ALL
  SELECT 'Transport_Method' AS column_name, count(*) FILTER (WHERE Transport_Method IS NULL) AS missing FROM deliveries
  UNION ALL
  SELECT 'Fragile_Equipment' AS column_name, count(*) FILTER (WHERE Fragile_Equipment IS NULL) AS missing FROM deliveries
  UNION ALL
  SELECT 'Hospital_Info' AS column_name, count(*) FILTER (WHERE Hospital_Info IS NULL) AS missing FROM deliveries
  UNION ALL
  SELECT 'Rural_Hospital' AS column_name, count(*) FILTER (WHERE Rural_Hospital IS NULL) AS missing FROM deliveries
  UNION ALL
  SELECT 'Order_Placed_Date' AS column_name, count(*) FILTER (WHERE Order_Placed_Date IS NULL) AS missing FROM deliveries
  UNION ALL
  SELECT 'Delivery_Date' AS column_name, count(*) FILTER (WHERE Delivery_Date IS NULL) AS missing FROM deliveries
  UNION ALL
  SELECT 'Hospital_Location' AS column_name, count(*) FILTER (WHERE Hospital_Location IS NULL) AS missing FROM deliveries
  UNION ALL
  SELECT 'Transport_Cost' AS column_name, count(*) FILTER (WHERE Transport_Cost IS NULL OR isnan(Transport_Cost)) AS missing FROM deliveries
), total AS (SELECT count(*) AS n FROM deliveries)
SELECT column_name, missing, 100.0 * missing / n AS pct FROM counts, total
"""
