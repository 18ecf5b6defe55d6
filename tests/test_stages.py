"""Pipeline stages against pandas and NumPy.  All rows are made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from cargolens.operators.stages import ColumnTransform, ColumnTransformModel, Ridge, RidgeModel
from cargolens.plans import recipes
from cargolens.sources.tables import ID, LABEL


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    n = 60
    frame = pd.DataFrame({"id": range(n), "train": rng.integers(0, 4, n) > 0, "a": rng.normal(5, 2, n), "b": rng.exponential(3, n),
                          "flat": 2.0, "kind": rng.choice(["x.1", "y", "z"], n), "y": rng.normal(size=n)})
    frame.loc[frame.train & (frame.index % 7 == 0), "a"] = np.nan
    frame.loc[3, ["kind", "train"]] = [None, True]
    frame.loc[4, ["kind", "train"]] = ["only here", False]
    return spark.createDataFrame(frame).repartition(3), frame


def _stages():
    return [ColumnTransform(routes=[[["a", "flat"], ["median", "standard"]], [["b"], ["log1p", "minmax"]],
                                    [["kind"], ["mode", "one_hot"]]], keep=["id", "train", "y"], where="train"),
            Ridge(label="y", alpha=2.0, keep=["id"], where="train")]


def _by_hand(frame):
    train = frame[frame.train]
    a = frame.a.fillna(train.a.median())
    seen = a[frame.train]
    b = np.log1p(frame.b)
    kind = frame.kind.fillna(train.kind.mode().min())
    levels = sorted(train.kind.dropna().unique())[1:]
    return pd.DataFrame({"a": (a - seen.mean()) / seen.std(ddof=0), "flat": 0.0,
                         "b": (b - b[frame.train].min()) / (b[frame.train].max() - b[frame.train].min()),
                         **{f"kind_{v}": (kind == v).astype(int) for v in levels}})


def test_column_groups_and_ridge_learned_as_one_unit(spark, rows, scratch):
    table, frame = rows
    fitted = Pipeline(stages=_stages()).fit(table)
    fitted.save(f"{scratch}/model")
    loaded = PipelineModel.load(f"{scratch}/model")
    got = loaded.transform(table).toPandas().set_index("id").sort_index()
    want = _by_hand(frame)
    assert list(got.columns) == ["train", "y", *want.columns, "prediction"]
    assert np.allclose(got[want.columns], want)
    x, y = want[frame.train].to_numpy(float), frame.y[frame.train].to_numpy()
    centred = x - x.mean(0)
    weights = np.linalg.solve(centred.T @ centred + 2 * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    assert np.allclose(got.prediction, y.mean() + (want - x.mean(0)) @ weights)
    one = loaded.transform(table.where("id = 5").drop("y")).first()  # whatever rows are scored with it
    assert one.prediction == pytest.approx(got.prediction[5], rel=1e-12)


def test_use_before_fitting_is_an_error(rows):
    for model in (ColumnTransformModel(), RidgeModel()):
        with pytest.raises(ValueError, match="not fitted"):
            model.transform(rows[0])
    with pytest.raises(ValueError, match="more than one group"):
        ColumnTransform(routes=[[["a"], ["mean"]], [["a"], ["median"]]]).fit(rows[0])


def test_pooled_scores_equal_numpy(spark, tables_dir):
    rows = recipes.pooled_features(spark, tables_dir).toPandas()
    got = recipes.score_requests_pooled(spark, tables_dir).toPandas()
    train, asked = rows[rows.is_train == 1], rows[rows.is_train == 0]
    x = {True: [], False: []}
    for c in rows.columns.drop([ID, "is_train", LABEL]):
        if rows[c].dtype.kind in "if":
            spread = train[c].std(ddof=0) or 1.0
            columns = [lambda t, c=c, s=spread: (t[c] - train[c].mean()) / s]
        else:
            columns = [lambda t, c=c, v=v: (t[c] == v).astype(float) for v in sorted(train[c].unique())[1:]]
        for column in columns:
            x[True].append(column(train)), x[False].append(column(asked))
    learned, new = np.array(x[True]).T, np.array(x[False]).T
    centre, y = learned.mean(0), train[LABEL]
    weights = np.linalg.solve((learned - centre).T @ (learned - centre) + 0.8 * np.eye(learned.shape[1]),
                              (learned - centre).T @ (y - y.mean()))
    want = dict(zip(asked[ID], y.mean() + (new - centre) @ weights))
    assert len(got) == len(asked) > 0
    assert all(got.set_index(ID)[LABEL][i] == pytest.approx(v, rel=1e-8) for i, v in want.items())
