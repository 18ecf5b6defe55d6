"""File sources and sinks: CSV scans with missing-value tokens, keyed feature tables,
split snapshots, predictions and trial tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from cargolens.functions.dates import parse_date

# Text that means "missing" in exported CSV files.
NA_TOKENS = ["", "NA", "N/A", "nan", "NaN", "null", "-"]
NUMBER = r"^[+-]?(Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)$"


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read a headed CSV; a value that is exactly one of the NA tokens becomes null.

    Types are decided after that: a column whose other values are all numbers is double, any
    other is string, found in one extra pass.  Production jobs pass a schema and save the pass.
    Values may hold line breaks; without them, ``multi_line=False`` lets Spark split large files.
    """
    text = (spark.read.option("header", True).option("escape", '"')
            .option("multiLine", multi_line).csv(path))
    known = text.select(*[F.when(~F.col(f"`{c}`").isin(NA_TOKENS), F.col(f"`{c}`")).alias(c)
                          for c in text.columns])
    if schema is not None:
        types = {f.name: f.dataType for f in schema.fields}
    else:
        words = known.agg(*[F.count_if(~F.col(f"`{c}`").rlike(NUMBER)).alias(c)
                            for c in known.columns]).first()
        types = {c: "string" if n else "double" for c, n in zip(known.columns, words)}
    return known.select(*[F.col(f"`{c}`").try_cast(t).alias(c) for c, t in types.items()])


def csv_scan_dates(spark: SparkSession, path: str, date_cols: list[str], fmt: str = "M/d/yy",
                   schema: StructType | None = None) -> DataFrame:
    """``csv_scan`` with the named text columns parsed into dates."""
    df = csv_scan(spark, path, schema)
    return df.withColumns({c: parse_date(F.col(c), fmt) for c in date_cols})


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write to a fresh path (never the one being read); CSV gets a header."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.parquet(path)


def read_written(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet"):
    if fmt == "csv":
        return spark.read.option("header", True).schema(schema).csv(path)
    return spark.read.schema(schema).parquet(path)


def feature_table_write(df: DataFrame, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Save rows bucketed and sorted by their key, and read them back.

    Feature tables with the same key and number of buckets join without a shuffle.  By default there is a
    bucket for every shuffle partition.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"features_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name))
    return spark.table(name)


def feature_table_read(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """Open a feature table that another session saved, with its buckets."""
    name = f"features_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def split_snapshot(df: DataFrame, path: str, split_col: str = "split") -> DataFrame:
    """Save a train/validation assignment partitioned by split and read it back."""
    write_table(df, path, partition_by=[split_col])
    return df.sparkSession.read.parquet(path)


def predictions_sink(scored: DataFrame, path: str, id_col: str, prediction: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``(id, prediction)`` as headed CSV (one folder per model if partitioned)."""
    cols = [id_col, prediction] + list(partition_by or [])
    out = scored.select(*cols)
    write_table(out, path, fmt="csv", partition_by=partition_by)
    return read_written(scored.sparkSession, path, out.schema, fmt="csv")


def trials_sink(trials: DataFrame, path: str) -> DataFrame:
    """Write a trial table as headed CSV and read it back with its schema."""
    write_table(trials, path, fmt="csv")
    return read_written(trials.sparkSession, path, trials.schema, fmt="csv")
