"""Hash splits and folds do not depend on partitioning and keep repeats together."""

from pyspark.sql import functions as F

from cargolens.operators.split import holdout_split, kfold_assign


def test_holdout_is_stable_and_keeps_repeats_together(spark, tables_dir):
    df = spark.read.parquet(f"{tables_dir}/deliveries.parquet").select("Hospital_Id")
    a = holdout_split(df, "Hospital_Id")
    b = holdout_split(df.repartition(7), "Hospital_Id")
    assert a.exceptAll(b).count() == 0
    per_id = a.groupBy("Hospital_Id").agg(F.countDistinct("split").alias("n"))
    assert per_id.where("n > 1").count() == 0
    share = a.where("split = 'validation'").count() / a.count()
    assert 0.1 < share < 0.3


def test_folds_are_near_equal(spark, tables_dir):
    df = spark.read.parquet(f"{tables_dir}/deliveries.parquet").select("Hospital_Id").where(
        F.col("Hospital_Id").isNotNull())
    keys = kfold_assign(df.distinct(), "Hospital_Id", 10)
    sizes = [r["count"] for r in keys.groupBy("fold").count().collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1
