"""Whiten embeddings with a covariance that is exact until its last step.

Entries become whole numbers.  Spark adds up, for every dimension and for the
sum of every two dimensions, the squares of the centred values; all these sums
are exact.  Half of what the variance of a sum has over the two variances is
the covariance of the pair.  The matrix has a size set by the vectors' length
alone, so it fits the driver, which finds its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import read_table

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x) of the rows whose vector has entries, all of them finite; ``x`` holds them as longs."""
    finite = F.forall(F.col(vector_col), lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    x = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * float(SCALE)) + SHIFT)
    return vectors.where(finite & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), x.alias("x"))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one a row."""
    x = batch.column("x")
    return np.asarray(x.flatten()).reshape(len(x), -1)


def largest(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def wide(values: np.ndarray, most: int) -> np.ndarray:
    """The same whole numbers; as Python integers if ``most``, the largest result to come, overflows a long."""
    return values if most < 1 << 63 else values.astype(object)


def column_sums(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Add up what ``measure`` returns for the vectors of each batch: within the task, then over all tasks."""
    number = {"double": float, "decimal(38,0)": Decimal}[kind]

    def sums(batches):
        total = None
        for batch in batches:
            if len(batch):
                part = measure(matrix(batch)).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array([number(t) for t in total], pa.float64() if kind == "double" else pa.decimal128(38, 0))], ["at", "total"]
            )

    parts = rows.select("x").mapInArrow(sums, f"at int, total {kind}")
    return [r.total for r in parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()]


def squares(values: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of the sum of every two dimensions."""
    values = wide(values, 4 * len(values) * largest(values) ** 2)
    pairs = [((values[:, i : i + 1] + values[:, i + 1 :]) ** 2).sum(0) for i in range(values.shape[1] - 1)]
    return np.concatenate([(values**2).sum(0), *pairs])


def covariance(rows: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix of ``x``, divisor n.

    Values are centred on the whole part of their mean before they are squared.
    The rest of the mean, less than 1, is then taken off exactly."""
    whole, rest = np.array([s // n for s in sums]), [s % n for s in sums]
    totals = [int(t) for t in column_sums(rows, lambda x: squares(x - whole), "decimal(38,0)")]
    size = len(sums)
    pairs = [(i, j) for i in range(size) for j in range(i + 1, size)]
    # n * n times the variances, as whole numbers
    own = [n * t - r * r for t, r in zip(totals, rest)]
    out = np.diag([v / (n * n) for v in own])
    for (i, j), t in zip(pairs, totals[size:]):
        both = n * t - (rest[i] + rest[j]) ** 2
        out[i, j] = out[j, i] = (both - own[i] - own[j]) / (2 * n * n)
    return out


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error): a row for each vector and component.

    Rows are left out if their vector is null, empty, or holds null, NaN or
    infinite entries, or if it has another length than most vectors have (of
    equally frequent lengths the largest counts).  The rest keep null and
    repeated ids.  ``deviation`` is the exact sum over all dimensions of
    (n * x - sum of x)^2.  ``whitened`` is null for a component without
    variance.  ``identity_error`` is measured on the whitened values.  Without
    vectors the result is empty.
    """
    rows = whole_vectors(vectors, id_col, vector_col)
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    rows = rows.where(F.size("x") == size)
    n, *sums = map(int, column_sums(rows, lambda x: np.append(len(x), x.sum(0)), "decimal(38,0)")) if size else [0]

    axes, values, explained = np.zeros((size, 0)), np.zeros(0), np.zeros(0)
    if n:
        spread = covariance(rows, n, sums)
        values, axes = np.linalg.eigh(spread)
        values, axes = np.maximum(values[::-1], 0)[:components], axes[:, ::-1][:, :components]
        explained = values / max(np.trace(spread), np.finfo(float).tiny)
    whole, rest = np.array([s // n for s in sums], np.int64), np.array([s % n for s in sums], np.int64)
    real = values > size * np.finfo(float).eps * values.max(initial=0)
    scaled = axes[:, real] / np.sqrt(values[real])

    project = lambda x: (x - whole - rest / n) @ scaled
    products = column_sums(rows, lambda x: ((z := project(x)).T @ z).ravel(), "double") if real.any() else []
    error = float(np.abs(np.reshape(products, (real.sum(),) * 2) / n - np.eye(real.sum())).max()) if products else None
    count = len(values)

    def whitened(batches):
        for batch in batches:
            x = matrix(batch) if len(batch) else np.zeros((0, size), np.int64)
            out = np.full((len(x), count), np.nan)
            out[:, real] = project(x)
            near = x - whole
            far = wide(near, size * (n * (largest(near) + 1)) ** 2) * n - rest
            each = np.repeat(np.arange(len(x)), count)
            flat = out.ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                    pa.array([Decimal(int(d)) for d in (far**2).sum(1)], pa.decimal128(38, 0)).take(pa.array(each)),
                    pa.array(flat, mask=np.isnan(flat)),
                    pa.array(np.tile(explained, len(x)), pa.float64()),
                ],
                ["id", "component", "deviation", "whitened", "explained"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    result = rows.mapInArrow(whitened, f"id {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return result.select(F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of all embeddings; a deviation too large for a long is null."""
    return whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
