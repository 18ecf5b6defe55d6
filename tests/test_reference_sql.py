"""Jobs compared with the SQL statements that say what they return (run in DuckDB)."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from cargolens.plans import cleaning_jobs as cleaning
from cargolens.plans import feed_jobs as feed
from cargolens.plans import profile_jobs as profile

CASES = {
    "label_filter_log": (cleaning.label_filter_log, cleaning.POSITIVE_LOG_COST_SQL),
    "abs_repair": (cleaning.abs_repair, cleaning.ABS_REPAIRED_COST_SQL),
    "deduplicate": (cleaning.deduplicate, cleaning.DISTINCT_DELIVERY_ROWS_SQL),
    "frequency_encode": (cleaning.frequency_encode, cleaning.SUPPLIER_ROW_COUNT_SQL),
    "group_mean_encode": (cleaning.group_mean_encode, cleaning.SUPPLIER_MEAN_COST_SQL),
    "holdout_split": (cleaning.holdout_split, cleaning.HASH_HOLDOUT_SQL),
    "upsert_feed_latest": (feed.upsert_feed_latest, feed.LATEST_FEED_VERSION_SQL),
    "load_feed": (feed.load_feed, feed.TYPED_FEED_SQL),
    "impute_mean": (cleaning.impute_mean, cleaning.MEAN_IMPUTED_MEASURES_SQL),
    "negative_to_mean": (cleaning.negative_to_mean, cleaning.NEGATIVE_COST_TO_MEAN_SQL),
    "drop_null_rows": (cleaning.drop_null_rows, cleaning.COMPLETE_DELIVERY_ROWS_SQL),
    "top_suppliers": (profile.top_suppliers, profile.TOP_SUPPLIERS_SQL),
    "null_profile": (profile.null_profile, profile.NULL_PROFILE_SQL),
    "kfold_assign": (cleaning.kfold_assign, cleaning.HASH_FOLDS_SQL),
}
TABLES = ["deliveries", "delivery_requests", "delivery_feed"]


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.dt.tz_localize(None) if getattr(s.dt, "tz", None) is not None else s
            if len(s.dropna()) and (s.dropna().dt.normalize() == s.dropna()).all():
                s = s.map(lambda v: None if pd.isna(v) else v.date().isoformat())
                out[c] = s.astype(object).where(s.notna(), None)
                continue
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), np.nan).astype(object)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            s = s.map(lambda v: None if v is None or v is pd.NaT else v.isoformat())
        elif pd.api.types.is_float_dtype(s):
            s = s.round(9)
        out[c] = s.astype(object).where(s.notna(), None)
    key = out.astype(str)
    return out.iloc[np.lexsort([key[c].values for c in reversed(key.columns)])].reset_index(
        drop=True)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_its_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('"
                    f"{os.path.join(tables_dir, t + '.parquet')}')")
    want = con.execute(sql).df()
    got = job(spark, tables_dir).toPandas()
    assert list(got.columns) == list(want.columns)
    g, w = _normalise(got), _normalise(want)
    assert len(g) == len(w)
    for c in g.columns:
        gv, wv = g[c].tolist(), w[c].tolist()
        for a, b in zip(gv, wv):
            if isinstance(a, float) and isinstance(b, float):
                assert (np.isnan(a) and np.isnan(b)) or abs(a - b) <= 1e-6 * max(1, abs(b)), c
            else:
                assert a == b, (c, a, b)
