"""The standard feature preparation for shipment cost models.

Steps, in order (the order changes the result):

1. stack training and scoring rows with an ``is_train`` flag; keep training rows whose cost
   is positive and replace the cost by ``ln(1 + cost)``;
2. learn, from the kept training rows only, the median of five measures and the mode of three
   categories, and fill both tables with them (NaN counts as missing);
3. parse both dates (month/day/two-digit year), swap pairs entered the wrong way round, and
   derive ``Days_to_Delivery`` (nullable), order month, year and weekday (0, 0, -1 when the
   order date is missing) and ``Equipment_Area`` = height x width;
4. drop ids, names, address, reliability, raw dates, height and width;
5. map Yes/No flags to 1/0, and one-hot encode equipment type, transport method, hospital
   class and order year over the levels of both tables, dropping the first level.

``ShipmentPreparation`` is an ``Estimator`` over the stacked table; its ``Model`` carries only
model-sized state (fill values and levels), is saved with ``pyspark.ml`` persistence and
replays the same projection on any table.  All work is projections plus a few aggregates.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens import storage
from cargolens.functions.dates import calendar_parts, parse_date, repaired_pair
from cargolens.functions.missing import is_missing, present
from cargolens.functions.scalars import binary_encode
from cargolens.operators.impute import fit_modes
from cargolens.operators.clean import union_tagged
from cargolens.operators.quantiles import exact_quantiles
from cargolens.operators.stages import FittedState
from cargolens.sources.tables import (FLAGS, ID, LABEL, MEDIAN_FILLED, MODE_FILLED,
                                      deliveries, requests)

ONE_HOT = ["Equipment_Type", "Transport_Method", "Hospital_Info", "Order_Year_Num"]
ENGINEERED = ["Days_to_Delivery", "Order_Month_Num", "Order_Weekday", "Equipment_Area"]
BASE_FEATURES = ["Equipment_Weight", "Equipment_Value", "Base_Transport_Fee", *FLAGS,
                 "Rural_Hospital", *ENGINEERED]


def keep_labelled_positive(tagged: DataFrame) -> DataFrame:
    """Training rows need a positive, non-missing cost; scoring rows all stay."""
    cost = F.col(LABEL)
    ok = cost.isNotNull() & ~F.isnan(cost) & (cost > 0)
    return tagged.where((F.col("is_train") == 0) | ok)


def _derived(df: DataFrame, medians: dict, modes: dict) -> DataFrame:
    """Fill, parse and derive; every step is one projection."""
    cols = {}
    for c in MEDIAN_FILLED:
        cols[c] = F.when(is_missing(df, c), F.lit(medians[c])).otherwise(F.col(c))
    for c in MODE_FILLED:
        cols[c] = F.coalesce(F.col(c), F.lit(modes[c]))
    out = df.withColumns(cols)
    start, end, _ = repaired_pair(parse_date("Order_Placed_Date"), parse_date("Delivery_Date"))
    month, year, weekday = calendar_parts(start)
    return out.withColumns({
        "Days_to_Delivery": F.datediff(end, start).cast("int"),
        "Order_Month_Num": month.cast("int"),
        "Order_Year_Num": year.cast("int"),
        "Order_Weekday": weekday.cast("int"),
        "Equipment_Area": F.coalesce(F.col("Equipment_Height"), F.lit(1.0))
        * F.coalesce(F.col("Equipment_Width"), F.lit(1.0)),
    })


def _level_name(col: str, level) -> str:
    return f"{col}_{level}"


class ShipmentPreparation(Estimator, FittedState, DefaultParamsReadable, DefaultParamsWritable):
    """Learns fill values and one-hot levels from a table stacked by ``union_tagged``."""

    @keyword_only
    def __init__(self):
        super().__init__()

    def _fit(self, dataset: DataFrame) -> "ShipmentPreparationModel":
        kept = keep_labelled_positive(dataset)
        train = kept.where(F.col("is_train") == 1)
        medians = {}
        long = train.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("k"), present(train, c).cast("double").alias("v"))
            for c in MEDIAN_FILLED])).alias("kv")).select("kv.k", "kv.v")
        for key, _p, q, _n in exact_quantiles(long, "v", [0.5], by=["k"]):
            medians[key[0]] = q
        for c in MEDIAN_FILLED:
            medians.setdefault(c, None)
        modes = fit_modes(train, MODE_FILLED)
        derived = _derived(kept, medians, modes)
        levels = _fit_levels(derived)
        state = {"medians": medians, "modes": modes, "levels": levels}
        return ShipmentPreparationModel(state=json.dumps(state))


def _fit_levels(derived: DataFrame) -> dict:
    stacked = derived.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in ONE_HOT
    ])).alias("kv")).select("kv.k", "kv.v").where(F.col("v").isNotNull()).distinct()
    rows = stacked.collect()
    levels = {c: [] for c in ONE_HOT}
    for r in rows:
        levels[r["k"]].append(r["v"])
    for c in ONE_HOT:
        if c == "Order_Year_Num":
            levels[c] = [str(v) for v in sorted(int(x) for x in levels[c])]
        else:
            levels[c] = sorted(levels[c])
    return levels


class ShipmentPreparationModel(Model, FittedState, DefaultParamsReadable, DefaultParamsWritable):
    """Replays the fitted preparation; output is id, is_train, features, log label."""

    @keyword_only
    def __init__(self, state: str | None = None):
        super().__init__()
        if state is not None:
            self._set(state=state)

    def feature_columns(self) -> list[str]:
        levels = self.fitted()["levels"]
        return BASE_FEATURES + [_level_name(c, lv) for c in ONE_HOT for lv in levels[c][1:]]

    def readable(self, tagged: DataFrame) -> DataFrame:
        """Id, is_train, log label and features of a stacked table, with categories not yet encoded."""
        st = self.fitted()
        rows = _derived(keep_labelled_positive(tagged), st["medians"], st["modes"])
        rows = rows.withColumns({c: binary_encode(F.col(c)) for c in FLAGS + ["Rural_Hospital"]})
        label = F.when(F.col("is_train") == 1, F.log1p(LABEL)).alias(LABEL)
        return rows.select(ID, "is_train", label, *BASE_FEATURES, *ONE_HOT)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.fitted()
        if "is_train" not in dataset.columns:
            dataset = dataset.withColumn("is_train", F.lit(0))
        if LABEL not in dataset.columns:
            dataset = dataset.withColumn(LABEL, F.lit(None).cast("double"))
        kept = keep_labelled_positive(dataset)
        d = _derived(kept, st["medians"], st["modes"])
        out = [F.col(ID), F.col("is_train").cast("int").alias("is_train")]
        out += [F.col(c) for c in ["Equipment_Weight", "Equipment_Value", "Base_Transport_Fee"]]
        out += [binary_encode(F.col(c)).alias(c) for c in FLAGS + ["Rural_Hospital"]]
        out += [F.col(c) for c in ENGINEERED]
        for c in ONE_HOT:
            src = F.col(c).cast("string")
            for lv in st["levels"][c][1:]:
                out.append(F.coalesce((src == F.lit(lv)).cast("int"), F.lit(0))
                           .alias(_level_name(c, lv)))
        label = F.when(F.col("is_train") == 1, F.log1p(F.col(LABEL)))
        out.append(label.cast("double").alias(LABEL))
        return d.select(*out)


def fit_preparation(train: DataFrame, score: DataFrame) -> ShipmentPreparationModel:
    return ShipmentPreparation().fit(union_tagged(train, score))


def prepare_features(train: DataFrame, score: DataFrame,
                     model: ShipmentPreparationModel | None = None) -> tuple[DataFrame, list[str]]:
    """Prepared rows of both tables and the ordered feature names."""
    tagged = union_tagged(train, score)
    model = model or ShipmentPreparation().fit(tagged)
    return model.transform(tagged), model.feature_columns()


def preparation_save_reload(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the preparation on both tables, save it, reload it in a new session and apply it
    to the scoring table alone; equals the scoring rows of ``prepare_features``."""
    path = model_dir or storage.run_folder(spark, "preparation") + "/model"
    fit_preparation(deliveries(spark, tables_dir), requests(spark, tables_dir)).save(path)
    fresh = spark.newSession()
    model = ShipmentPreparationModel.read().session(fresh).load(path)
    return model.transform(requests(fresh, tables_dir)).drop("is_train")
