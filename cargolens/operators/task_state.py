"""Model-sized states folded over all rows: one per task, merged in stages.

A state is any NumPy array.  It must not grow with the rows.  Merging a few dozen states at a time keeps
both the tasks and the driver from holding one state per input partition.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def fold_rows(rows: DataFrame, fold: Callable, merge: Callable, fan_in: int = 32, dtype=np.float64,
              tasks: int | None = None) -> np.ndarray | None:
    """``fold(state, batch)`` over the Arrow batches of every task, then ``merge(states)``; both return a state.

    The first ``state`` is None.  States come back as flat arrays.  None if there are no rows.  ``tasks`` is the
    number of partitions, if known.
    """
    def run(batches):
        from pyspark import TaskContext

        state = None
        for batch in batches:
            if batch.num_rows:
                state = fold(state, batch)
        if state is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()),
                 pa.array([np.ascontiguousarray(state, dtype).tobytes()], pa.binary())], ["part", "state"])

    def join(found: pa.Table) -> pa.Table:
        state = merge([np.frombuffer(s.as_py(), dtype) for s in found["state"]])
        return pa.table({"part": found["part"][:1].cast(pa.int32()), "state": pa.array([state.tobytes()], pa.binary())})

    schema = "part int, state binary"
    parts, tasks = rows.mapInArrow(run, schema), tasks or rows.rdd.getNumPartitions()
    while tasks > fan_in:
        tasks = -(-tasks // fan_in)
        parts = parts.withColumn("part", F.col("part") % tasks).groupBy("part").applyInArrow(join, schema)
    found = [np.frombuffer(row.state, dtype) for row in parts.select("state").collect()]
    return merge(found) if found else None
