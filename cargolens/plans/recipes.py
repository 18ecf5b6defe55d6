"""Feature preparations for different models, side by side.

Every job stacks labelled shipments (``is_train`` 1) and requests (0), treats NaN as missing, and
returns id, ``is_train``, cost and readable features.  It also writes these rows and a model table, in
which each text column is replaced by 0/1 columns, below ``out_dir`` or else the job's run folder.  The jobs differ in which
rows they learn from and in the order of filling, deriving and trimming; that order changes the result.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens import storage
from cargolens.functions import dates as D
from cargolens.functions.missing import present
from cargolens.functions.scalars import HOSPITAL_CLASS, binary_encode, flag_score
from cargolens.operators import clean, encode, impute, profile
from cargolens.operators.stages import ColumnTransform, FittedState, Ridge
from cargolens.plans.prepare import fit_preparation
from cargolens.sources.files import predictions_sink, write_table
from cargolens.sources.tables import (DELIVERY_DATE, FLAGS, ID, LABEL, MEASURES, MODE_FILLED, ORDER_DATE,
                                      deliveries, requests)

KEYS = [ID, "is_train", LABEL]
TEXTS = ["Equipment_Type", *FLAGS, "Transport_Method", "Hospital_Info", "Rural_Hospital"]
TEXTS_WITHOUT_CLASS = [c for c in TEXTS if c != "Hospital_Info"]


def _stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    both = clean.union_tagged(deliveries(spark, tables_dir), requests(spark, tables_dir))
    return both.withColumns({c: present(both, c) for c in [*MEASURES, LABEL]})


def _train(rows: DataFrame) -> DataFrame:
    return rows.where("is_train = 1")


def _keep_train(rows: DataFrame, condition) -> DataFrame:
    """Training rows that meet the condition, and every request."""
    return rows.where((F.col("is_train") == 0) | condition)


def _trim(rows: DataFrame, lo: float, hi: float) -> DataFrame:
    """Training rows whose cost lies within two percentiles of the training costs."""
    low, high = clean.percentile_bounds(_train(rows), LABEL, lo, hi)
    return _keep_train(rows, F.col(LABEL).between(F.lit(low), F.lit(high)))


def _fill_from_train(rows: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """Missing numbers become the training median, missing texts the most frequent training value."""
    train = _train(rows)
    fills = impute.fit_medians(train, numbers)
    if texts:
        fills |= impute.fit_modes(train, texts)
    return impute.fill_missing(rows, fills)


def _correlated(train: DataFrame, columns: list[str], threshold: float) -> list[str]:
    """Columns whose correlation with any earlier one exceeds the threshold in absolute value."""
    pairs = profile.correlation_pairs(train, columns).where(F.abs("r") > threshold).collect()
    high = {(p["col_a"], p["col_b"]) for p in pairs}
    return [c for i, c in enumerate(columns) if any((earlier, c) in high for earlier in columns[:i])]


def _days_after_repair():
    start, end, _ = D.repaired_pair(D.parse_date(ORDER_DATE), D.parse_date(DELIVERY_DATE))
    return start, D.duration_days(start, end)


def _levels(rows: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    found = impute.stack_values(rows, columns, cast="string").where("v is not null").distinct().collect()
    return {c: sorted(r["v"] for r in found if r["k"] == c) for c in columns}


def _saved(rows: DataFrame, path: str) -> DataFrame:
    write_table(rows, path)
    return rows.sparkSession.read.parquet(path)


def _with_model_table(rows: DataFrame, run: str, levels: dict[str, list[str]] | None = None,
                      dropped: list[str] = (), null_level: bool = False, by_name: bool = False) -> DataFrame:
    """Write the prepared rows and their model table; returns the prepared rows as written.

    Without ``levels``, each text column gets a 0/1 column per level of the training rows but the
    smallest, so that a level seen only in requests gives zeros.
    """
    rows = _saved(rows, f"{run}/prepared")
    if levels is None:
        texts = clean.select_by_type(rows, "categorical", exclude=(ID,))
        levels = {c: found[1:] for c, found in _levels(_train(rows), texts).items()}
    plain = [c for c in rows.columns if c not in levels and c not in dropped]
    model = rows.select(*plain, *[i for c, names in levels.items()
                                  for i in encode.one_hot(rows, c, names, null_level=null_level)])
    if by_name:
        model = model.select(*KEYS, *[f"`{c}`" for c in sorted(set(model.columns) - set(KEYS))])
    write_table(model, f"{run}/model")
    return rows


# ---------------------------------------------------------------- the standard preparation

def _standard(spark: SparkSession, tables_dir: str):
    train, score = deliveries(spark, tables_dir), requests(spark, tables_dir)
    model = fit_preparation(train, score)
    return model, model.readable(clean.union_tagged(train, score))


def prepared_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The standard features of both tables, with categories as text; also writes how many values were
    missing per column before and after filling."""
    run = out_dir or storage.run_folder(spark, "prepared_features")
    model, rows = _standard(spark, tables_dir)
    fills = model.fitted()["medians"] | model.fitted()["modes"]
    counts = [row for name, table in (("deliveries", deliveries), ("delivery_requests", requests))
              for row in impute.imputation_counts(table(spark, tables_dir), fills, name)]
    write_table(spark.createDataFrame(counts, "source string, column_name string, fill_value string, "
                                              "missing_before bigint, missing_after bigint"), f"{run}/missing")
    return _with_model_table(rows, run, {c: found[1:] for c, found in model.fitted()["levels"].items()})


def cyclical_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The standard features with order month and weekday also on a circle; missing dates keep their
    month 0 and weekday -1 there."""
    model, rows = _standard(spark, tables_dir)
    for column, period in (("Order_Month_Num", 12), ("Order_Weekday", 7)):
        sine, cosine = D.cyclical(F.col(column), period)
        rows = rows.withColumns({f"{column}_sine": sine, f"{column}_cosine": cosine})
    return _with_model_table(rows, out_dir or storage.run_folder(spark, "cyclical_features"),
                             {c: found[1:] for c, found in model.fitted()["levels"].items()})


# ---------------------------------------------------------------- plain fills

def minimal_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Measures and categories without dates.  Costs at or beyond the 2.5th and 97.5th percentile go, then
    measures take the median; missing categories stay and are a level of their own in the model table."""
    whole = _stacked(spark, tables_dir)
    low, high = clean.percentile_bounds(_train(whole), LABEL, 2.5, 97.5)
    rows = _keep_train(whole, (F.col(LABEL) > F.lit(low)) & (F.col(LABEL) < F.lit(high)))
    rows = _fill_from_train(rows, MEASURES, []).select(*KEYS, *MEASURES, *TEXTS)
    return _with_model_table(rows, out_dir or storage.run_folder(spark, "minimal_features"), _levels(whole, TEXTS),
                             null_level=True, by_name=True)


def median_mode_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Medians and most frequent values of shipments with a cost of 0 or more; the cost stays as it is."""
    rows = _keep_train(_stacked(spark, tables_dir), F.col(LABEL) >= 0)
    _, days = _days_after_repair()
    return _from_stages(rows.withColumn("Delivery_Time_in_Days", days),
                        [*MEASURES, "Delivery_Time_in_Days", *TEXTS_WITHOUT_CLASS], [[MEASURES, ["median"]]],
                        TEXTS_WITHOUT_CLASS, out_dir or storage.run_folder(spark, "median_mode_features"))


def _from_stages(rows: DataFrame, columns: list[str], numbers: list, texts: list[str], run: str) -> DataFrame:
    """Numbers through their steps, most frequent values for texts, then 0/1 columns for the model table: one
    pipeline, learned from the training rows and saved as ``learned`` for tables that come later."""
    routed = {c for group, _ in numbers for c in group} | set(texts)
    fill = ColumnTransform(routes=[*numbers, [texts, ["mode"]]], keep=[*KEYS, *[c for c in columns if c not in routed]],
                           where="is_train = 1")
    encode_texts = ColumnTransform(routes=[[texts, ["one_hot"]]], keep=[*KEYS, *[c for c in columns if c not in texts]],
                                   where="is_train = 1")
    model = Pipeline(stages=[fill, encode_texts]).fit(rows)
    model.save(f"{run}/learned")
    prepared = _saved(model.stages[0].transform(rows).select(*KEYS, *columns), f"{run}/prepared")
    write_table(model.stages[1].transform(prepared), f"{run}/model")
    return prepared


class MeanModeModel(Model, FittedState, DefaultParamsReadable, DefaultParamsWritable):
    """Means and most frequent values learned once, applied to complete rows of any table."""

    MEANS = ["Supplier_Reliability", "Equipment_Height", "Equipment_Width", "Equipment_Weight"]

    @keyword_only
    def __init__(self, state: str | None = None):
        super().__init__()
        if state is not None:
            self._set(state=state)

    @classmethod
    def learn(cls, train: DataFrame) -> "MeanModeModel":
        return cls(state=json.dumps(impute.fit_means(train, cls.MEANS) | impute.fit_modes(train, MODE_FILLED)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Rows with no missing value; a request needs no cost."""
        start, days = _days_after_repair()
        rows = impute.fill_missing(dataset, self.fitted()).withColumns({
            "Delivery_Time_in_Days": days, "order_year": F.year(start),
            **{c: binary_encode(F.col(c)) for c in FLAGS},
            "Hospital_Info": binary_encode(F.col("Hospital_Info"), HOSPITAL_CLASS)})
        features = [*MEASURES, *FLAGS, "Hospital_Info", "Delivery_Time_in_Days", "order_year",
                    "Equipment_Type", "Transport_Method", "Rural_Hospital"]
        return _keep_train(rows, F.col(LABEL).isNotNull()).select(*KEYS, *features).dropna(subset=features)


def mean_mode_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete rows of both tables, filled with means and most frequent values of all labelled shipments;
    what was learned is saved with the tables."""
    run = out_dir or storage.run_folder(spark, "mean_mode_features")
    rows = _stacked(spark, tables_dir)
    model = MeanModeModel.learn(_train(rows))
    model.save(f"{run}/learned")
    return _with_model_table(model.transform(rows), run)


# ---------------------------------------------------------------- logs and densities

def _with_log_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments with a cost, logged without its sign, and requests; with an inclusive duration."""
    days = D.duration_days(D.parse_date(ORDER_DATE), D.parse_date(DELIVERY_DATE))
    return _keep_train(_stacked(spark, tables_dir), F.col(LABEL).isNotNull()).withColumns({
        LABEL: F.log1p(F.abs(LABEL)), "Delivery_Duration_Days": D.duration_days_inclusive(days).cast("double")})


SKEWED = ["Equipment_Weight", "Equipment_Value", "Base_Transport_Fee", "Delivery_Duration_Days"]


def log_skew_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logs of the skewed measures and of the absolute cost, taken after all gaps are filled."""
    even = [c for c in MEASURES if c not in SKEWED]
    return _from_stages(_with_log_cost(spark, tables_dir), [*MEASURES, "Delivery_Duration_Days", *TEXTS],
                        [[even, ["median"]], [SKEWED, ["median", "log1p"]]], TEXTS,
                        out_dir or storage.run_folder(spark, "log_skew_features"))


def density_recipe_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Size, value and weight per size, and a count of services; all but height and width logged twice."""
    derived = ["Equipment_Volume", "Value_Density", "Weight_Density"]
    rows = _fill_from_train(_with_log_cost(spark, tables_dir), [*MEASURES, "Delivery_Duration_Days"], TEXTS)
    rows = clean.replace_zero(rows, ["Equipment_Height", "Equipment_Width"])
    rows = rows.withColumn("Equipment_Volume", F.col("Equipment_Height") * F.col("Equipment_Width"))
    rows = rows.withColumns({
        "Value_Density": F.try_divide("Equipment_Value", "Equipment_Volume"),
        "Weight_Density": F.try_divide("Equipment_Weight", "Equipment_Volume"),
        "Service_Level_Score": flag_score(["Urgent_Shipping", "Installation_Service", "CrossBorder_Shipping"])})
    rows = clean.replace_infinite(rows).withColumns({c: F.log1p(F.log1p(c)) for c in SKEWED + derived})
    return _with_model_table(rows.select(*KEYS, *MEASURES, "Delivery_Duration_Days", *derived,
                                         "Service_Level_Score", *TEXTS),
                             out_dir or storage.run_folder(spark, "density_recipe_features"))


# ---------------------------------------------------------------- supplier history

def supplier_history_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Supplier statistics and calendar parts, without features that repeat an earlier one (correlation
    above 0.95; null in every row).  The cost is trimmed last, so statistics see all labelled rows."""
    run = out_dir or storage.run_folder(spark, "supplier_history_features")
    order, delivery = D.parse_date(ORDER_DATE), D.parse_date(DELIVERY_DATE)
    derived = {"Delivery_Duration_Days": D.duration_days(order, delivery)}
    for name, date in (("Order", order), ("Delivery", delivery)):
        month, _, weekday = D.calendar_parts(date, sentinels=False)
        derived |= {f"{name}_Month": month, f"{name}_Weekday": weekday}
    rows = _stacked(spark, tables_dir).withColumns({c: v.cast("double") for c, v in derived.items()})
    train = _train(rows)
    rows = encode.group_mean_encode(train, rows, "Supplier_Name", "Supplier_Reliability", "Supplier_Reliability_Mean")
    rows = encode.frequency_encode(train, rows, "Supplier_Name", "Supplier_Frequency")
    numbers = [*MEASURES, *derived, "Supplier_Reliability_Mean", "Supplier_Frequency"]
    rows = _saved(rows.select(*KEYS, *[F.col(c).cast("double").alias(c) for c in numbers],
                              *[F.coalesce(c, F.lit("Unknown")).alias(c) for c in TEXTS]), f"{run}/derived")
    dropped = _correlated(_train(rows), numbers, 0.95)
    filled = _fill_from_train(rows, [c for c in numbers if c not in dropped], [])
    filled = filled.withColumns({c: F.lit(None).cast("double") for c in dropped})
    return _with_model_table(_trim(filled, 2.5, 97.5), run, _levels(rows, TEXTS), dropped)


def trimmed_history_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everything learned from shipments whose cost is 0 or more and within the 2.5th to 97.5th percentile:
    measures that repeat an earlier one (correlation above 0.90; null in every row), supplier means in place
    of the reliability, and medians."""
    run = out_dir or storage.run_folder(spark, "trimmed_history_features")
    rows = _saved(_trim(_keep_train(_stacked(spark, tables_dir), F.col(LABEL) >= 0), 2.5, 97.5), f"{run}/trimmed")
    dropped = _correlated(_train(rows), MEASURES, 0.90)
    rows = _fill_from_train(rows, [c for c in MEASURES if c not in dropped and c != "Supplier_Reliability"], [])
    rows = encode.group_mean_encode(_train(rows), rows, "Supplier_Name", "Supplier_Reliability", "Supplier_Reliability")
    _, days = _days_after_repair()
    rows = rows.withColumns({
        **{c: F.lit(None).cast("double") for c in dropped},
        **{c: F.coalesce(c, F.lit("Unknown")) for c in MODE_FILLED},
        "Delivery_Time_in_Days": F.coalesce(days, F.lit(10))})
    return _with_model_table(rows.select(*KEYS, *MEASURES, "Delivery_Time_in_Days", *TEXTS_WITHOUT_CLASS), run,
                             dropped=dropped)


def pooled_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete rows, filled with statistics of both tables together; the cost is trimmed to its 5th to 95th
    percentile after incomplete rows are gone."""
    run = out_dir or storage.run_folder(spark, "pooled_features")
    rows = impute.impute_group_mean(_stacked(spark, tables_dir), "Supplier_Reliability", "Supplier_Name")
    rows = impute.fill_missing(rows, impute.fit_means(rows, ["Equipment_Height"]) | dict.fromkeys(MODE_FILLED, "Unknown"))
    order, delivery = D.parse_date(ORDER_DATE), D.parse_date(DELIVERY_DATE)
    derived = {"Delivery_Duration": D.duration_days(order, delivery)}
    for name, date in ((ORDER_DATE, order), (DELIVERY_DATE, delivery)):
        derived |= {f"{name}_Day": F.dayofmonth(date), f"{name}_Month": F.month(date), f"{name}_Year": F.year(date)}
    features = ["Supplier_Reliability", "Equipment_Height", "Equipment_Value", "Base_Transport_Fee", *derived, *TEXTS]
    rows = _keep_train(rows.withColumns(derived), F.col(LABEL).isNotNull()).select(*KEYS, *features)
    complete = _saved(rows.dropna(subset=features), f"{run}/complete")
    return _with_model_table(_trim(complete, 5, 95), run)


def score_requests_pooled(spark: SparkSession, tables_dir: str, alpha: float = 0.8) -> DataFrame:
    """Ridge on the pooled preparation: scaling, encoding and weights are learned from the shipments, saved as one
    unit, loaded again, and price every request that the preparation keeps.  Predicted costs may be negative."""
    rows, run = pooled_features(spark, tables_dir), storage.run_folder(spark, "score_requests_pooled")
    texts = clean.select_by_type(rows, "categorical", exclude=(ID,))
    numbers = [c for c in rows.columns if c not in (*KEYS, *texts)]
    Pipeline(stages=[
        ColumnTransform(routes=[[numbers, ["standard"]], [texts, ["one_hot"]]], keep=KEYS, where="is_train = 1"),
        Ridge(label=LABEL, alpha=alpha, keep=["is_train"], where="is_train = 1"),
    ]).fit(rows).save(f"{run}/model")
    asked = rows.where("is_train = 0").drop(LABEL)
    scored = PipelineModel.load(f"{run}/model").transform(asked).select(ID, F.col("prediction").alias(LABEL))
    return predictions_sink(scored, f"{run}/predictions", ID, LABEL)
