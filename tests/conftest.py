"""Shared Spark session for the tests.

The folder that holds the sf0.001, sf0.01 and sf0.1 tables comes from ``TEST_DATA_DIR``.
"""

import os
import sys
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cargolens-test-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cargolens-case-")


@pytest.fixture(scope="session")
def mixed(spark, tmp_path_factory):
    """Made-up shipments and requests with nulls, NaN, ties and repeats: their folder, and both as pandas."""
    from cargolens.sources.tables import DELIVERY_COLUMNS, FLAGS, LABEL, MEASURES

    folder, rng = str(tmp_path_factory.mktemp("mixed")), np.random.default_rng(5)
    texts = {"Supplier_Name": ["north", "South", "east", "west", None], "Equipment_Type": ["Bed", "Scanner", "bed", None],
             "Transport_Method": ["Air", "Road", "Sea", None], "Hospital_Info": ["Wealthy", "Working Class", "wealthy", None],
             "Rural_Hospital": ["Yes", "No", None], "Hospital_Location": ["x", "y"],
             "Order_Placed_Date": ["1/6/20", "02/29/20", "12/31/69", "TBD", None],
             "Delivery_Date": ["1/5/20", "03/01/20", "1/2/70", "2/30/20", None]} | {c: ["Yes", "No", "yes", None] for c in FLAGS}
    numbers = MEASURES + [LABEL]
    frames = []
    for name, n in (("deliveries", 90), ("delivery_requests", 25)):
        table = {c: rng.choice(np.array(v, object), n) for c, v in texts.items()}
        table |= {c: np.round(rng.exponential(5, n) * (1 + i), 1) for i, c in enumerate(numbers)}
        table[LABEL] = np.round(table[LABEL] - 6, 1)
        table["Equipment_Height"][:4] = 0.0
        frame = pd.DataFrame({"Hospital_Id": [f"{name[-3]}{i:03d}" for i in range(n)]} | table)
        for c in numbers:
            frame.loc[rng.random(n) < 0.12, c] = np.nan
        frame.loc[5, LABEL] = 0.0
        frame = pd.concat([frame, frame[10:14]], ignore_index=True)[DELIVERY_COLUMNS]
        rows = [tuple(None if v is None or (v != v and i % 2) else v for v in row)  # NaN in even rows, null in odd ones
                for i, row in enumerate(frame.astype(object).itertuples(index=False, name=None))]
        schema = ", ".join(f"{c} {'double' if c in numbers else 'string'}" for c in DELIVERY_COLUMNS)
        stored = spark.createDataFrame(rows, schema)
        if name != "deliveries":
            stored, frame = stored.drop(LABEL), frame.drop(columns=LABEL)
        stored.repartition(3).write.parquet(f"{folder}/{name}.parquet")
        frames.append(frame)
    return folder, *frames
