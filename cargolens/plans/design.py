"""The modelling design shared by the linear and tree jobs.

``prepared`` rows come from ``prepare_features``; the design is its training rows with the
nullable ``Days_to_Delivery`` filled by its training median, the log cost as label.  Scoring
rows are filled with the same training median.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens import storage
from cargolens.operators.impute import fit_medians
from cargolens.plans.prepare import ShipmentPreparationModel, fit_preparation
from cargolens.sources.tables import ID, LABEL, deliveries, requests
from cargolens.operators.clean import union_tagged

DAYS = "Days_to_Delivery"


@dataclass
class Design:
    prepared: DataFrame           # all prepared rows, both tables
    features: list[str]
    days_median: float | None
    model: ShipmentPreparationModel

    def _fill(self, df: DataFrame) -> DataFrame:
        if self.days_median is None:
            return df
        return df.withColumn(DAYS, F.coalesce(F.col(DAYS), F.lit(self.days_median))
                             .cast("double"))

    @property
    def train(self) -> DataFrame:
        """Training rows: id, features (days filled), log label."""
        rows = self.prepared.where(F.col("is_train") == 1)
        return self._fill(rows).select(ID, *self.features, LABEL)

    @property
    def score(self) -> DataFrame:
        rows = self.prepared.where(F.col("is_train") == 0)
        return self._fill(rows).select(ID, *self.features)


def shipment_design(spark: SparkSession, tables_dir: str) -> Design:
    """The design of the labelled shipments and the requests."""
    return build_design(spark, deliveries(spark, tables_dir), requests(spark, tables_dir))


def build_design(spark: SparkSession, train_raw: DataFrame, score_raw: DataFrame) -> Design:
    """Fit the preparation, write the prepared rows once and build the design on that copy, so that medians,
    statistics and scoring don't each repeat the preparation."""
    model = fit_preparation(train_raw, score_raw)
    path = storage.run_folder(spark, "design") + "/prepared"
    _spread(model.transform(union_tagged(train_raw, score_raw))).write.parquet(path)
    prepared = spark.read.parquet(path)
    median = fit_medians(prepared.where(F.col("is_train") == 1), [DAYS])[DAYS]
    return Design(prepared, model.feature_columns(), median, model)


def _spread(rows: DataFrame) -> DataFrame:
    """Rows of a table with few files, dealt out to enough tasks to keep every core busy."""
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(tasks) if rows.rdd.getNumPartitions() < tasks else rows


def materialize(spark: SparkSession, design: Design, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the training and scoring design to ``folder`` once and read them back.

    Iterative learners scan the design many times; reading a narrow Parquet copy cuts the
    preparation out of every scan and out of the lineage.
    """
    _spread(design.train).write.parquet(f"{folder}/train")
    _spread(design.score).write.parquet(f"{folder}/score")
    return spark.read.parquet(f"{folder}/train"), spark.read.parquet(f"{folder}/score")
