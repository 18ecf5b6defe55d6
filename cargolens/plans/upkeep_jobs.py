"""Jobs that keep the training data and the model in shape: complete exports, a fresh training table, the
model's error on new shipments, and bills that look wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens import storage
from cargolens.functions.dates import parse_date, repaired_pair
from cargolens.functions.missing import present
from cargolens.functions.scalars import inverse_log1p
from cargolens.operators import linear
from cargolens.operators.quantiles import scalar_quantiles
from cargolens.operators.split import key_ranks
from cargolens.plans.design import build_design
from cargolens.plans.recipes import KEYS, log_skew_features
from cargolens.sources.feed import (FLAG_FIELDS, NUMBER_FIELDS, clean_text, failing_fields, read_feed, to_flag,
                                    to_number, type_feed)
from cargolens.sources.files import feature_table_write
from cargolens.sources.tables import DELIVERY_COLUMNS, ID, LABEL, deliveries, read_table

SEED = 42


def load_complete_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per export file: announced and received rows, and whether the file arrived whole.

    Rows of complete files go to typed tables (``valid`` and ``quarantine``), all others with their raw text to
    ``held_back``; ``resend`` lists the truncated files.
    """
    out = out_dir or storage.run_folder(spark, "load_complete_exports")
    raw = read_feed(spark, tables_dir)
    received = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("received_rows"))
    known = F.count("expected_rows") == F.count(F.lit(1))
    announced = read_table(spark, tables_dir, "feed_manifest").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("notices"), F.when(known, F.sum("expected_rows")).alias("expected_rows"))
    missing = F.col("expected_rows") - F.col("received_rows")
    files = (received.join(announced, "source_file", "full").fillna(0, ["received_rows", "notices"]).select(
        "source_file", "received_rows", "notices", "expected_rows", missing.alias("missing_rows"),
        F.when(F.col("notices") == 0, "unannounced").when(F.col("expected_rows").isNull(), "unknown")
        .when(missing == 0, "complete").when(missing > 0, "truncated").otherwise("surplus").alias("status")))
    files.write.parquet(f"{out}/files")
    files = spark.read.parquet(f"{out}/files")
    complete = files.where("status = 'complete'").select("source_file")
    typed = type_feed(raw.join(complete, "source_file", "left_semi"), keep_raw=True)
    typed.where("valid").drop("raw").write.parquet(f"{out}/valid")
    typed.where("not valid").write.parquet(f"{out}/quarantine")
    raw.join(complete, "source_file", "left_anti").write.parquet(f"{out}/held_back")
    files.where("status = 'truncated'").select("source_file", "missing_rows").write.json(f"{out}/resend")
    return files


def current_feed_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid feed row of every shipment, in the form of the labelled table: numbers as numbers, flags
    as Yes or No, dates as text.  An invalid newer row never hides a valid older one."""
    raw = read_feed(spark, tables_dir)
    texts = {c: clean_text(F.col(c)) for c in DELIVERY_COLUMNS}
    typed = {c: to_number(t) if c in NUMBER_FIELDS else to_flag(t) if c in FLAG_FIELDS else t for c, t in texts.items()}
    valid = raw.where(F.size(failing_fields(raw)) == 0).select("received_at", "record_id", *[v.alias(c) for c, v in typed.items()])
    values = F.struct(*DELIVERY_COLUMNS[1:])
    return (valid.groupBy(ID).agg(F.max_by(values, F.struct("received_at", "record_id")).alias("v")).select(ID, "v.*"))


def refresh_training_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled table with the feed's valid shipments added, one row per shipment; the feed's values stand
    where both have one.

    Writes the new table beside the old one, and how many shipments were kept, added and replaced.
    """
    out = out_dir or storage.run_folder(spark, "refresh_training_table")
    old = deliveries(spark, tables_dir)
    values = F.struct(*DELIVERY_COLUMNS[1:])
    old = (old.select(ID, *[present(old, c).alias(c) for c in DELIVERY_COLUMNS[1:]])
           .groupBy(ID).agg(F.first(values).alias("old")))  # repeats of a shipment are copies
    new = current_feed_shipments(spark, tables_dir).select(ID, values.alias("new"))
    both = old.join(new, ID, "full")
    source = F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "added").otherwise("replaced")
    rows = both.select(ID, F.coalesce("new", "old").alias("v"), source.alias("source"))
    rows.select(ID, "v.*", "source").write.partitionBy("source").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    table.groupBy("source").count().write.json(f"{out}/report")
    return table.select(*DELIVERY_COLUMNS)


def feed_model_monitor(spark: SparkSession, tables_dir: str, alpha: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Error of the ridge model on shipments that came through the feed, per month of delivery.

    The model learns from the labelled table alone.  ``bias`` is positive when it predicts too little.  Writes
    the charged and the predicted cost of every shipment.
    """
    out = out_dir or storage.run_folder(spark, "feed_model_monitor")
    current_feed_shipments(spark, tables_dir).where(F.col(LABEL) > 0).write.parquet(f"{out}/shipments")
    shipments = spark.read.parquet(f"{out}/shipments")
    design = build_design(spark, deliveries(spark, tables_dir), shipments.drop(LABEL))
    fit = linear.ridge(design.features, linear.gram_moments(design.train, design.features, LABEL)[None], alpha, standardize=True)
    predicted = design.score.select(ID, inverse_log1p(fit.prediction(), 0.0).alias("predicted_cost"))
    _, delivered, _ = repaired_pair(parse_date("Order_Placed_Date"), parse_date("Delivery_Date"))
    (shipments.select(ID, F.col(LABEL).alias("charged_cost"), F.trunc(delivered, "month").alias("delivery_month"))
     .join(predicted, ID).write.parquet(f"{out}/costs"))
    error = F.log1p("charged_cost") - F.log1p("predicted_cost")
    return (spark.read.parquet(f"{out}/costs").where("delivery_month is not null").groupBy("delivery_month")
            .agg(F.count(F.lit(1)).alias("shipments"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse")))


def folded_features(spark: SparkSession, tables_dir: str, run: str, k: int = 10) -> DataFrame:
    """Model features of the labelled shipments with their fold, joined from two feature tables without a shuffle."""
    log_skew_features(spark, tables_dir, run)
    model = spark.read.parquet(f"{run}/model").where("is_train = 1").drop("is_train")
    names = [c for c in model.columns if c not in KEYS]
    features = feature_table_write(model.select(ID, LABEL, *[F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(names)]),
                                   f"{run}/features", ID)
    ranks = key_ranks(deliveries(spark, tables_dir), ID, SEED)
    folds = feature_table_write(ranks.select(ID, (F.col("rank") % k).cast("int").alias("fold")), f"{run}/folds", ID)
    return features.join(folds.hint("merge"), ID)


def audit_charges(spark: SparkSession, tables_dir: str, alpha: float = 1.0, reach: float = 3.0) -> DataFrame:
    """Shipments billed far above or below what a model of the other shipments expects.

    Each log cost is predicted by a ridge that was fitted without the row's fold.  A shipment is suspect when its
    gap lies more than ``reach`` quartile ranges outside the middle half of all gaps.
    """
    run = storage.run_folder(spark, "audit_charges")
    rows = folded_features(spark, tables_dir, run)
    features = [c for c in rows.columns if c not in (ID, LABEL, "fold")]
    folds = linear.gram_moments(rows, features, LABEL, by="fold")
    expected = F.lit(None).cast("double")
    for fold in folds:
        rest = linear.merge_all([m for other, m in folds.items() if other != fold] or [folds[fold]])
        expected = F.when(F.col("fold") == fold, linear.ridge(features, rest, alpha).prediction()).otherwise(expected)
    rows.select(ID, expected.alias("p"), (F.col(LABEL) - expected).alias("gap")).write.parquet(f"{run}/gaps")
    gaps = spark.read.parquet(f"{run}/gaps")
    quartiles = scalar_quantiles(gaps, "gap", [0.25, 0.75])
    low, high = (quartiles[q] or 0.0 for q in (0.25, 0.75))  # none without rows
    suspect = gaps.where((F.col("gap") < low - reach * (high - low)) | (F.col("gap") > high + reach * (high - low)))
    suspect = suspect.groupBy(ID).agg(F.first("p").alias("p"), F.first("gap").alias("gap"))
    bills = deliveries(spark, tables_dir).select(ID, "Supplier_Name", LABEL).join(suspect.select(ID), ID, "left_semi")
    bills = bills.groupBy(ID).agg(F.first("Supplier_Name").alias("Supplier_Name"), F.first(LABEL).alias(LABEL))
    return bills.join(suspect, ID).select(ID, "Supplier_Name", LABEL, inverse_log1p(F.col("p"), 0.0).alias("expected_cost"), "gap")
