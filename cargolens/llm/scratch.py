"""Tables that an operator writes between its steps, in the cluster's shared folder.

A written table cuts the lineage: when an executor is lost, Spark reads the files again
instead of repeating every earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens import storage


class Scratch:
    """Folder of one run of one operator."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = storage.run_folder(spark, job)
        self._tables = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write a step's rows and read them back."""
        self._tables += 1
        return self._write(df, f"{self.folder}/steps/{self._tables}")

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the result, delete the steps' tables that this run wrote, and read the result."""
        out = self._write(df, f"{self.folder}/result")
        storage.remove_own(self.spark, f"{self.folder}/steps")
        return out

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
