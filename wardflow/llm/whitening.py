"""Whitening of vectors of whole numbers by a covariance over copies.

Equal vectors are grouped first.  Each different vector enters the covariance once, weighted by its copies, and is
whitened once; the result is then joined back to all rows.  Sums are whole numbers and so exact, and the
covariance multiplies centred values only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import stored

#: Columns that whitening adds.
ADDED = ("n", "deviation", "whitened", "explained", "identity_error")

#: Largest sum of squares that surely fits into 64 bits, rounding included.
LARGEST = 9.2e18


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists have equal lengths."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` minus the mean, rounded once only."""
    return (n * x - sums) / n


def covariance(rows: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of a column of lists over rows with a ``weight``, divided by ``n``, centred before multiplying."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            c = centred(matrix(batch.column(0)), n, sums)
            total += (c * batch.column(1).to_numpy()[:, None]).T @ c
        i, j = np.triu_indices(len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "value"])

    parts = rows.select(column, "weight").mapInArrow(step, "i long, j long, value double")
    out = np.zeros((len(sums), len(sums)))
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        out[i, j] = out[j, i] = value / n
    return out


def exact_sums(rows: DataFrame, column: str, width: int) -> np.ndarray:
    """Weighted sum of each place of a column of lists of whole numbers."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += batch.column(1).to_numpy() @ matrix(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], names=["i", "total"])

    parts = rows.select(column, "weight").mapInArrow(step, "i long, total long").groupBy("i").agg(F.sum("total"))
    return np.array([total for _, total in sorted(parts.collect())], np.int64)


def whiten(rows: DataFrame, vector: str, components: int = 32, by_copies: bool = True) -> DataFrame:
    """Add the whitened form of a column of long lists to ``rows``.

    The fit counts every row, or each different vector once without ``by_copies``.  New columns: ``n`` (vectors in the
    fit), ``deviation`` (exact sum over places of ``(n * x - S) ** 2``, where ``S`` sums the fit; null where 64 bits can't
    hold it), ``whitened`` (values of the leading ``components``), ``explained`` (their shares of the variance) and
    ``identity_error`` (largest difference between the covariance of the whitened fit and the identity).

    Components follow falling variance.  Those without variance are left out, so the lists are shorter where the
    vectors span fewer dimensions, and empty where all are equal.  Rows whose vector is null, empty or not of the
    most frequent length (of equal ones the longest) are dropped; equal rows stay, and so do other columns, unless
    they have the name of a new one.
    """
    rows = rows.drop(*(name for name in ADDED if name != vector))
    sizes = rows.groupBy(F.size(vector).alias("width")).count().where("width > 0")
    usual = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 1
    rows = rows.where(F.size(vector) == width)
    distinct = rows.groupBy(F.col(vector).alias("x")).agg(F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("long")), "vectors")
    n, everything = distinct.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.coalesce(F.sum("copies"), F.lit(0))).first()
    sums = exact_sums(distinct, "x", width) if n else np.zeros(width, np.int64)
    variance, axes = np.linalg.eigh(covariance(distinct, "x", n, sums) if n else np.zeros((width, width)))
    order = np.argsort(-variance, kind="stable")[:components]
    order = order[variance[order] > variance.max() * width * np.finfo(float).eps]
    project = axes[:, order] / np.sqrt(variance[order])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(0))
            off = n * x - sums
            deviation = pa.array((off * off).sum(1), mask=(off.astype(float) ** 2).sum(1) > LARGEST)
            values = (off / n) @ project
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(order), values.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, deviation, lists],
                                             names=["x", "copies", "weight", "deviation", "whitened"])

    white = stored(distinct.mapInArrow(
        step, "x array<long>, copies long, weight long, deviation long, whitened array<double>"), "whitened")
    # The mean of whitened values is zero but for rounding.
    error = np.abs(covariance(white, "whitened", n, np.zeros(len(order))) - np.eye(len(order))).max() if len(order) else 0.0
    white = white.select(
        F.col("x").alias(vector), "copies", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit((variance[order] / variance.sum()).tolist() if len(order) else []).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"))
    # A vector with over a thousandth of all rows would burden one task.  There are a thousand of them at most.
    heavy = F.col("copies") > F.lit(everything) / 1000
    often = F.broadcast(white.where(heavy).drop("copies"))
    others = rows.join(F.broadcast(white.where(heavy).select(vector)), vector, "left_anti")
    return rows.join(often, vector).unionByName(others.join(white.where(~heavy).drop("copies"), vector))
