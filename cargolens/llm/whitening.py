"""Whitening of embeddings along their strongest directions, from a singular value decomposition.

1. Blocks of centred rows are reduced by QR to small triangles, which are stacked and reduced again.
2. Householder reflections turn the last triangle into a bidiagonal matrix.
3. The dqds iteration finds its singular values with high relative accuracy.
4. Twisted factorisations at the largest ones give the directions.

Components are held as whole numbers, ``floor(SCALE * c) + OFFSET``, so sums and deviations are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm.scratch import Scratch

SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0 ** 30  # vectors with a component beyond it take no part: their squares fit no 64-bit number
_EPS = np.finfo(float).eps
_FAN_IN = 32


def grid(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    flat = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    return np.floor(flat * SCALE).astype(np.int64) + OFFSET


def _gather(parts: DataFrame, merge) -> list[bytes]:
    """Merge one packed state per task in stages, so that no task and not the driver holds them all.

    ``parts`` has columns ``part`` (int) and ``state``; at most 32 states come back.
    """
    def join(rows: pa.Table) -> pa.Table:
        state = merge([s.as_py() for s in rows["state"]])
        return pa.table({"part": rows["part"][:1].cast(pa.int32()), "state": pa.array([state], pa.binary())})

    tasks = parts.rdd.getNumPartitions()
    while tasks > _FAN_IN:
        tasks = -(-tasks // _FAN_IN)
        parts = parts.withColumn("part", F.col("part") % tasks).groupBy("part").applyInArrow(join, "part int, state binary")
    return [row.state for row in parts.select("state").collect()]


def _per_task(rows: DataFrame, fold) -> DataFrame:
    """``fold(state, batch)`` over each task's batches; the last state is one row."""
    def run(batches):
        from pyspark import TaskContext

        state = None
        for batch in batches:
            if batch.num_rows:
                state = fold(state, batch)
        if state is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([state.tobytes()], pa.binary())],
                ["part", "state"])

    return rows.mapInArrow(run, "part int, state binary")


def reduce_rows(rows: np.ndarray, above: np.ndarray | None = None) -> np.ndarray:
    """Triangle R with R'R equal to the sum of the products of all rows, ``above`` included."""
    width = rows.shape[1]
    stacked = rows if above is None else np.vstack([above, rows])
    if len(stacked) < width:
        stacked = np.vstack([stacked, np.zeros((width - len(stacked), width))])
    return np.linalg.qr(stacked, mode="r")


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U'AV, and V, by Householder reflections from both sides."""
    a = matrix.astype(np.float64).copy()
    n = a.shape[1]
    right = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(v)
        return v / norm if norm else v

    for k in range(n):
        v = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 1 < n:
            v = mirror(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, by shifted quotient differences."""
    q, e = (diagonal ** 2).tolist(), (upper ** 2).tolist()
    found, shifted = [], 0.0
    small = (100 * _EPS) ** 2
    while q:
        if len(q) == 1 or e[-1] <= small * (shifted + q[-1]):
            found.append(shifted + q.pop())
            if e:
                e.pop()
            continue
        shift = _shift(q, e)
        while True:
            new = _transform(q, e, shift)
            if new:
                break
            shift = shift / 4 if shift > _EPS * q[-1] else 0.0  # it was above the smallest value
        (q, e), shifted = new, shifted + shift
    return np.sort(np.array(found))[::-1]


def _shift(q: list[float], e: list[float]) -> float:
    """The smaller eigenvalue of the last two rows, less how far it can be from one of the whole matrix."""
    first = q[-2] + (e[-2] if len(e) > 1 else 0.0)
    last, off = q[-1] + e[-1], math.sqrt(q[-2] * e[-1])
    half = (first - last) / 2
    root = math.hypot(half, off)
    low = last - off * off / (half + root) if half + root > 0 else min(first, last) - off
    above = math.sqrt(q[-3] * e[-2]) if len(q) > 2 else 0.0
    part = abs(low - last) / math.hypot(low - last, off) if off else 0.0
    return max(0.0, (low - above * part) * (1 - 4 * _EPS))


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One step of the iteration, or None if ``shift`` is above the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return None
        total = d + off
        if total == 0:  # a zero singular value splits the matrix here
            new_q.append(0.0), new_e.append(0.0)
            d = q[k + 1] - shift
            continue
        ratio = q[k + 1] / total
        new_q.append(total), new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def directions(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors (columns) of a bidiagonal matrix at squared singular values.

    The factorisations from the top and from the bottom meet at a twist, where the remainder is smallest.
    A vector that is too close to the ones before it is taken from the next best twist: values that are
    equal share a space of directions.
    """
    n, tiny = len(diagonal), _EPS ** 2 * max(np.abs(diagonal).max(), np.abs(upper).max(initial=0), 1e-100)
    a = np.where(np.abs(diagonal) < tiny, tiny, diagonal)
    d, l = a * a, upper / a[:-1]
    floor = tiny * tiny + 1e-290
    safe = lambda x: x if abs(x) > floor else floor
    out = np.zeros((n, len(values)))
    for j, value in enumerate(values):
        down, up = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
        s, p = np.full(n, -value), np.full(n, d[-1] - value)
        for i in range(n - 1):
            down[i] = d[i] * l[i] / safe(s[i] + d[i])
            s[i + 1] = down[i] * l[i] * s[i] - value
        for i in range(n - 2, -1, -1):
            if l[i] == 0:  # the matrix splits here
                p[i] = d[i] - value
                continue
            pivot = safe(p[i + 1] + d[i] * l[i] ** 2)
            up[i] = d[i] * l[i] / pivot
            p[i] = d[i] / pivot * p[i + 1] - value
        best = (0.0, np.zeros(n))
        for twist in np.argsort(np.abs(s + p + value), kind="stable"):
            z = np.zeros(n)
            z[twist] = 1
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= out[:, :j] @ (out[:, :j].T @ z)
            left = np.linalg.norm(z)
            if left > best[0]:
                best = (left, z / left)
            if left > 0.5:
                break
        out[:, j] = best[1]
    return out


def strongest(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a matrix, and its right singular vectors at the ``count`` largest.

    Values that are zero up to rounding have no direction.
    """
    diagonal, upper, right = bidiagonalise(triangle)
    values = squared_singular_values(diagonal, upper)
    real = values[:count][values[:count] > (len(values) * _EPS) ** 2 * values[0]]
    return values, right @ directions(diagonal, upper, real)


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """Every vector on the ``count`` strongest components of all vectors, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns for each vector and component: vec_id, component (from
    1), n (vectors that take part), deviation (sum over dimensions of (n * x - sum of x) squared; null if it exceeds
    64 bits), whitened, explained (the component's share of all variance) and identity_error (the largest entry
    by which the covariance of ``whitened`` differs from the identity).

    Left out are vectors that are null, empty, or hold null or non-finite components or such beyond 2^30, and those
    of another length than most.  Repeated rows count each time.  Components without variance give no rows.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    fine = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
              .where((F.size("v") > 0) & fine))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    sizes = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, n = sizes["size"], sizes["count"]
    rows = usable.where(F.size("v") == width)

    def add(total, batch):
        sums = grid(batch.column(1)).sum(0)
        return sums if total is None else total + sums

    merged = _gather(_per_task(rows, add), lambda states: sum(np.frombuffer(s, np.int64) for s in states).tobytes())
    sums = sum(np.frombuffer(s, np.int64) for s in merged)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        x = grid(batch.column(1))
        whole, rest = sums // n, sums % n  # x - S/n without forming n * x, which could exceed 64 bits
        return (x - whole) - rest / n

    def stack(states: list[bytes]) -> bytes:
        return reduce_rows(np.vstack([np.frombuffer(s).reshape(-1, width) for s in states])).tobytes()

    triangle = np.frombuffer(stack(_gather(_per_task(rows, lambda r, b: reduce_rows(centred(b), r)), stack))).reshape(-1, width)
    values, axes = strongest(triangle, count)
    found = axes.shape[1]
    scaled = axes / np.sqrt(values[:found] / n)

    def project(batches):
        for batch in batches:
            x, middle = grid(batch.column(1)), centred(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_deviations(x, sums, n), pa.int64()),
                 pa.FixedSizeListArray.from_arrays(pa.array((middle @ scaled).ravel()), found).cast(pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    done = scratch.save(rows.mapInArrow(project, "vec_id long, deviation long, whitened array<double>"))

    def spread(states: list[np.ndarray]) -> np.ndarray:
        """Count, means and centred products of several groups of rows, as one."""
        counts = np.array([s[0, 0] for s in states])
        means = np.array([s[1] for s in states])
        mean = counts @ means / counts.sum()
        out = np.vstack([np.full(found, counts.sum()), mean, sum(s[2:] for s in states)])
        out[2:] += (means - mean).T @ ((means - mean) * counts[:, None])
        return out

    def measure(state, batch):
        w = np.asarray(batch.column(1).flatten()).reshape(-1, found)
        mean = w.mean(0)
        own = np.vstack([np.full(found, float(len(w))), mean, (w - mean).T @ (w - mean)])
        return own if state is None else spread([state, own])

    unpack = lambda states: [np.frombuffer(s).reshape(-1, found) for s in states]
    total = spread(unpack(_gather(_per_task(done.select("vec_id", "whitened"), measure),
                                  lambda states: spread(unpack(states)).tobytes())))
    error = float(np.abs(total[2:] / n - np.eye(found)).max())
    share = F.array(*[F.lit(float(v)) for v in values[:found] / values.sum()])
    return (done.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    share[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))


def _deviations(x: np.ndarray, sums: np.ndarray, n: int) -> list[int | None] | np.ndarray:
    """Sum over dimensions of (n * x - S)^2 of every row, exactly."""
    far = np.abs(x - sums / n).max(initial=0) * n + 1
    if far * far * x.shape[1] < 2.0 ** 62 and float(np.abs(x).max(initial=0)) * n < 2.0 ** 62:
        return ((n * x - sums) ** 2).sum(1)
    exact = [sum((n * a - b) ** 2 for a, b in zip(row, sums.tolist())) for row in x.tolist()]
    return [d if d < 2 ** 63 else None for d in exact]


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on the eight strongest components."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), count=8)
