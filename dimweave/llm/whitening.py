"""Whitening of embeddings: leading components with mean 0, variance 1 and no correlation.

Entries are rounded to 1/256 first, so that sums over any number of vectors are exact whole numbers, whatever the
order in which tasks add them. Each different vector counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.llm.eigen_slices import leading_eigenpairs
from dimweave.sources.warehouse import durable

STEPS = 256
#: Groups in which the sums of tasks meet.
GROUPS = 32


@dataclass(frozen=True)
class Whitening:
    """The fitted turn: ``components`` as rows, each to be divided by the root of its variance."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.components.T / np.sqrt(self.variances)


def whole_vectors(rows: DataFrame, embedding: str) -> DataFrame:
    """``rows`` with ``x``, the rounded vector, without those whose vector is NULL or holds NULL or non-finite entries."""
    value = F.col(f"`{embedding}`").cast("array<double>")
    finite = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(F.coalesce(finite, F.lit(False))).withColumn("x", F.transform(value, lambda c: F.floor(c * STEPS).cast("bigint")))


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the array ``part``.

    Each task sends the sum of its own rows as one row. These meet in a bounded number of groups, so the driver adds
    up only a few arrays, however many tasks there are.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), 4096):
                found = part(matrix_of(batch.column(0).slice(start, 4096), width)).ravel()
                total = found if total is None else total + found
        if total is not None:
            group = TaskContext.get().partitionId() % GROUPS
            yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([total])], ["group", "sums"])

    def join_up(sums: pa.Table) -> pa.Table:
        total = sum(row.values.to_numpy() for row in sums.column("sums"))
        return pa.table({"sums": pa.array([total])})

    sums = vectors.select("x").mapInArrow(add, f"group bigint, sums array<{kind}>")
    found = sums.groupBy("group").applyInArrow(join_up, f"sums array<{kind}>").toArrow()
    return sum(row.values.to_numpy() for row in found.column("sums"))


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fits the whitening to ``vectors``, whose column ``x`` holds different vectors; None without any.

    The covariance is taken around the nearest whole vector to the mean, and what that leaves is put right in whole
    numbers, so its entries are right to the last digit.
    """
    largest = F.max(F.array_max(F.transform("x", lambda c: F.abs(c))))
    n, width, largest = vectors.agg(F.count("*"), F.max(F.size("x")), largest).first()
    if not n:
        return None
    sums = [int(s) for s in summed(vectors, width, lambda x: x.sum(axis=0), "bigint")]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        moved = x - centre
        if np.abs(moved).max(initial=0) < 1 << 20:  # then sums of 4,096 products are exact in floating point, which is faster
            moved = moved.astype(float)
        return (moved.T @ moved).astype(np.int64)

    if 4 * n * (largest or 0)**2 < 1 << 62:
        found = summed(vectors, width, products, "bigint")
    else:  # entries too large for whole sums; rounding is then far below them
        found = summed(vectors, width, lambda x: (m := (x - centre).astype(float)).T @ m, "double")
    left = [s - n * int(c) for s, c in zip(sums, centre)]
    covariance = np.array([[(n * int(found[i * width + j]) - left[i] * left[j]) / n**2 for j in range(width)] for i in range(width)])
    variances, axes = leading_eigenpairs(covariance, components)
    fitted = Whitening(n, sums, variances, axes, float(np.trace(covariance)))
    reached = summed(vectors, width, lambda x: (w := fitted.apply(x)).T @ w, "double") / n
    reached = reached.reshape(len(variances), len(variances))
    error = float(np.abs(reached - np.eye(len(variances))).max(initial=0))
    return Whitening(n, sums, variances, axes, fitted.total_variance, error)


def whiten(rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = 4) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, a row for each vector and component.

    ``n`` different vectors were fitted. ``deviation`` is the squared distance of ``n`` times the rounded vector from the
    sum of all, a whole number. ``whitened`` is the vector's value along the component, ``explained`` the
    component's share of the variance, and ``identity_error`` how far the whitened values' covariance is from
    the identity at most.

    Rows whose vector is NULL or holds NULL or non-finite entries are left out. Shorter vectors count as
    filled with zeros, repeated rows give repeated results, and components without variance do not appear, so
    that a table of equal vectors, like an empty one, gives no rows.
    """
    named = rows.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{embedding}`").alias("embedding"))
    whole = durable(whole_vectors(named, "embedding").select("vec_id", "x"))
    width = whole.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("x")))
    whole = whole.withColumn("x", filled)
    fitted = fit(durable(whole.select("x").distinct()), components)
    schema = "vec_id {}, x array<bigint>, component int, whitened double, explained double".format(whole.schema["vec_id"].dataType.simpleString())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = len(fitted.variances) if fitted else 0
            row = np.repeat(np.arange(len(batch)), count)
            values = fitted.apply(matrix_of(batch.column(1), width)).ravel() if count else np.zeros(0)
            shares = np.tile(fitted.variances / fitted.total_variance if count else np.zeros(0), len(batch) if count else 0)
            number = np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(number), pa.array(values), pa.array(shares)],
                                             ["vec_id", "x", "component", "whitened", "explained"])

    n, sums = (fitted.n, fitted.sums) if fitted else (0, [])
    total = F.array(*[F.lit(s).cast("decimal(38,0)") for s in sums]).cast("array<decimal(38,0)>")
    apart = F.zip_with("x", total, lambda a, s: (a.cast("decimal(38,0)") * n - s).cast("decimal(38,0)"))
    squared = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda t, d: (t + d * d).cast("decimal(38,0)"))
    return whole.mapInArrow(project, schema).select(
        "vec_id", "component", F.lit(n).cast("bigint").alias("n"), squared.alias("deviation"), "whitened", "explained",
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"))
