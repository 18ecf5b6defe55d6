"""Exact quantiles of groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargolens.operators import quantiles


def test_values_stay_in_their_tasks(spark):
    """Only counts per bin are shuffled, whatever Spark thinks of the size of the brackets."""
    values = spark.range(1000).select((F.col("id") % 2).cast("string").alias("k"), F.col("id").cast("double").alias("_v"))
    brackets = spark.createDataFrame([("0", 0, 10.0, 20.0), ("1", 1, 5.0, 9.0)], "k string, _tid long, _lo double, _hi double")
    for by in (["k"], []):
        small = brackets if by else brackets.drop("k")
        plan = quantiles._bin_counts(values, small, by, 8)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_quantiles_per_group_equal_numpy(spark):
    x = np.random.default_rng(4).exponential(5, 3000).round(3)
    rows = spark.createDataFrame([("a" if i % 3 else "b", float(v)) for i, v in enumerate(x)], "k string, v double")
    for (key,), p, q, n in quantiles.exact_quantiles(rows, "v", [0.1, 0.5, 0.975], by=["k"], bins=4, accuracy=50):
        own = x[[i for i in range(3000) if (i % 3 > 0) == (key == "a")]]
        assert (q, n) == (pytest.approx(np.quantile(own, p), rel=1e-12), len(own))
