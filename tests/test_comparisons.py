"""Drift between tables and the comparison of preparations, against pandas and NumPy on made-up shipments."""

import numpy as np
import pandas as pd
import pytest

from cargolens.operators.drift import column_drift
from cargolens.plans import report_jobs
from cargolens.sources.tables import DELIVERY_DATE, ID, LABEL, ORDER_DATE


def _dates(texts):
    found = pd.to_datetime(texts, format="%m/%d/%y", errors="coerce")
    return (found - pd.Timestamp("1970-01-01")).dt.days.astype(float)


def test_request_drift_equals_pandas(spark, mixed):
    folder, shipments, asked = mixed
    shipments = shipments[shipments[LABEL] > 0]
    got = {r["column_name"]: r for r in report_jobs.request_drift(spark, folder).collect()}
    assert set(got) == set(asked.columns) - {ID, "Hospital_Location"}
    for name, row in got.items():
        a, b = shipments[name], asked[name]
        if name in (ORDER_DATE, DELIVERY_DATE):
            a, b = _dates(a), _dates(b)
        assert row["train_missing"] == pytest.approx(a.isna().mean()) and row["request_missing"] == pytest.approx(b.isna().mean())
        a, b = a.dropna(), b.dropna()
        if a.dtype == object:
            shares = pd.concat([a.value_counts(normalize=True), b.value_counts(normalize=True)], axis=1).fillna(0)
            distance, unseen = (shares.iloc[:, 0] - shares.iloc[:, 1]).abs().sum() / 2, (~b.isin(a)).mean()
        else:
            points = np.union1d(a, b)
            distance = max(abs((a.to_numpy() <= p).mean() - (b.to_numpy() <= p).mean()) for p in points)
            unseen = (~b.between(a.min(), a.max())).mean()
        assert row["distance"] == pytest.approx(distance) and row["unseen_share"] == pytest.approx(unseen), name


def test_drift_of_empty_tables_and_columns(spark, scratch):
    rows = spark.createDataFrame([(1.0, None), (float("nan"), None)], "x double, t string")
    got = {r["column_name"]: tuple(r)[1:] for r in column_drift(rows, rows.where("false"), ["x", "t"], f"{scratch}/a").collect()}
    assert got == {"x": (0.5, None, None, None), "t": (1.0, None, None, None)}
    got = column_drift(rows.where("false"), rows.where("false"), ["x"], f"{scratch}/b").collect()
    assert [tuple(r) for r in got] == [("x", None, None, None, None)]
