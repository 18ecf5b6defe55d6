"""Fitted stages for ``pyspark.ml.Pipeline``: column groups sent through steps of their own, and a ridge fit.

A pipeline is a free list of such stages and of Spark's own.  ``Pipeline(stages=[...]).fit(rows)`` learns them
in order, each from what the ones before it return, and the fitted pipeline is saved and loaded as one unit.
Stages learn from the rows that meet ``where`` and hold model-sized state only: a few values per column.

Steps of a column group:

==============  ==========================================================================
``median``      missing numbers become the median
``mean``        missing numbers become the mean
``mode``        missing texts become the most frequent text
``standard``    subtract the mean, divide by the population standard deviation (constant: by 1)
``minmax``      map the learned range to 0..1 (constant: 0)
``log1p``       ln(1 + x)
``one_hot``     a 0/1 column per level but the smallest; a level not learned gives zeros
``one_hot_all`` a 0/1 column per level and one for missing values
==============  ==========================================================================
"""

from __future__ import annotations

import json

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import NumericType

from cargolens.operators import encode, impute, linear


class FittedState(Params):
    """What a stage has learned, kept as JSON so that it is saved with the model."""

    state = Param(Params._dummy(), "state", "fitted state as JSON", TypeConverters.toString)

    def fitted(self) -> dict:
        if not self.isSet(self.state):
            raise ValueError("the preparation is not fitted")
        return json.loads(self.getOrDefault(self.state))


def _learn(step: str, rows: DataFrame, columns: list[str]) -> dict:
    """State of one step, per column."""
    if step in ("one_hot", "one_hot_all"):
        found = impute.stack_values(rows, columns, cast="string").where("v is not null").distinct().collect()
        levels = {c: sorted(r["v"] for r in found if r["k"] == c) for c in columns}
        return {c: found[1:] for c, found in levels.items()} if step == "one_hot" else levels
    learn = {"median": impute.fit_medians, "mean": impute.fit_means, "mode": impute.fit_modes,
             "standard": encode.fit_standard, "minmax": encode.fit_minmax, "log1p": lambda rows, columns: {}}
    return learn[step](rows, columns)


def _apply(step: str, state: dict, rows: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    """The rows after one step, and the columns that it leaves in place of ``columns``."""
    if step in ("one_hot", "one_hot_all"):
        made = {c: encode.one_hot(rows, c, state[c], null_level=step == "one_hot_all") for c in columns}
        names = {c: [f"{c}_{level}" for level in state[c] + ["nan"] * (step == "one_hot_all")] for c in columns}
        rows = rows.select(*[f"`{c}`" for c in rows.columns if c not in columns], *[i for c in columns for i in made[c]])
        return rows, [name for c in columns for name in names[c]]
    if step == "standard":
        return encode.standard_scale(rows, state), columns
    if step == "minmax":
        return encode.minmax_scale(rows, state), columns
    if step == "log1p":
        return rows.withColumns({c: F.log1p(c) for c in columns}), columns
    return impute.fill_missing(rows, state), columns


class _Routes(Params):
    keep = Param(Params._dummy(), "keep", "columns passed on as they are", TypeConverters.toListString)
    where = Param(Params._dummy(), "where", "SQL condition of the rows to learn from", TypeConverters.toString)


class ColumnTransform(Estimator, _Routes, DefaultParamsReadable, DefaultParamsWritable):
    """Sends groups of columns through different steps.

    ``routes`` is a list of (columns, steps).  The result has the columns ``keep``, then those that each
    route leaves, in order; any other column is dropped.
    """

    routes = Param(Params._dummy(), "routes", "column groups and their steps as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, routes: list | None = None, keep: list[str] = (), where: str = "true"):
        super().__init__()
        self._set(routes=json.dumps(routes or []), keep=list(keep), where=where)

    def _fit(self, dataset: DataFrame) -> "ColumnTransformModel":
        keep, learned = self.getOrDefault(self.keep), []
        routes = json.loads(self.getOrDefault(self.routes))
        named = [c for columns, _ in routes for c in columns] + keep
        if twice := {c for c in named if named.count(c) > 1}:
            raise ValueError(f"columns in more than one group: {sorted(twice)}")
        train = dataset.where(self.getOrDefault(self.where))
        for columns, steps in routes:
            rows, now, done = train.select(*[f"`{c}`" for c in columns]), columns, []
            for step in steps:
                done.append([step, _learn(step, rows, now)])
                rows, now = _apply(*done[-1], rows, now)
            learned.append([columns, done])
        return ColumnTransformModel(state=json.dumps({"routes": learned, "keep": keep}))


class ColumnTransformModel(Model, FittedState, DefaultParamsReadable, DefaultParamsWritable):
    """Applies what ``ColumnTransform`` learned; ``keep`` columns that a table lacks are left out."""

    @keyword_only
    def __init__(self, state: str | None = None):
        super().__init__()
        if state is not None:
            self._set(state=state)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state, rows = self.fitted(), dataset
        out = [c for c in state["keep"] if c in dataset.columns]
        for columns, steps in state["routes"]:
            for step, learned in steps:
                rows, columns = _apply(step, learned, rows, columns)
            out += columns
        return rows.select(*[f"`{c}`" for c in out])


class Ridge(Estimator, _Routes, DefaultParamsReadable, DefaultParamsWritable):
    """Least squares with ``alpha`` times the squared weights; the intercept is free.

    Features are all number columns but ``label`` and ``keep``.  The model adds the column ``prediction``.
    """

    label = Param(Params._dummy(), "label", "column to predict", TypeConverters.toString)
    alpha = Param(Params._dummy(), "alpha", "penalty on squared weights", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, label: str = "label", alpha: float = 1.0, keep: list[str] = (), where: str = "true"):
        super().__init__()
        self._set(label=label, alpha=alpha, keep=list(keep), where=where)

    def _fit(self, dataset: DataFrame) -> "RidgeModel":
        label, keep = self.getOrDefault(self.label), self.getOrDefault(self.keep)
        names = [f.name for f in dataset.schema.fields if isinstance(f.dataType, NumericType) and f.name not in [label, *keep]]
        short = [f"x{i}" for i in range(len(names))]  # level names may hold dots and other marks
        rows = dataset.where(self.getOrDefault(self.where)).select(
            *[F.col(f"`{c}`").alias(s) for c, s in zip(names, short)], F.col(label).alias("y"))
        moments = linear.gram_moments(rows, short, "y")
        if not moments:
            raise ValueError("no rows to learn from")
        fit = linear.ridge(names, moments[None], self.getOrDefault(self.alpha))
        return RidgeModel(state=json.dumps({"features": names, "weights": fit.weights.tolist(), "intercept": fit.intercept}))


class RidgeModel(Model, FittedState, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction`` to any table that has the features."""

    @keyword_only
    def __init__(self, state: str | None = None):
        super().__init__()
        if state is not None:
            self._set(state=state)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.fitted()
        fit = linear.LinearFit([f"`{c}`" for c in state["features"]], state["intercept"], np.array(state["weights"]))
        return dataset.withColumn("prediction", fit.prediction())
