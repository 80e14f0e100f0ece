"""Whitening of embeddings: uncorrelated components of variance 1.

The vectors are whole numbers, so count, sums and centred products are exact
whatever the order in which tasks deliver them.  The covariance is split by a
Cholesky factorisation with pivoting, and one-sided Jacobi rotations make the
columns of that factor orthogonal: their squared lengths are the eigenvalues,
their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2 ** 53   # components beyond this are no longer whole numbers of their own


@dataclass
class Whitening:
    count: int
    sums: list[int]
    variances: np.ndarray    # eigenvalues of the covariance, falling
    components: np.ndarray   # one column each
    total: float             # variance over all dimensions

    @property
    def middle(self) -> np.ndarray:
        """The mean of each dimension, rounded to a whole number."""
        return np.array([(2 * s + self.count) // (2 * self.count) for s in self.sums], np.int64)

    @property
    def rest(self) -> list[int]:
        """What the sums hold beyond ``count`` times the rounded mean."""
        return [s - self.count * int(m) for s, m in zip(self.sums, self.middle)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of whole numbers without rounding, of whatever size."""
    bound = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if bound < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a.astype(object) @ b.astype(object)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with factor @ factor.T == matrix.  Its rows keep the order of the
    matrix, and it has as many columns as the matrix has rank."""
    left, factor = np.diag(matrix).copy(), np.zeros((len(matrix), 0))
    least = len(matrix) * np.finfo(float).eps * left.max(initial=0)
    while factor.shape[1] < len(matrix) and left.max() > least:
        pivot = int(left.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0
        left -= column ** 2
        left[pivot] = -np.inf
        factor = np.column_stack([factor, column])
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """One-sided Jacobi: columns are rotated in pairs until all are orthogonal.
    In each turn every column stands in one pair, as in a round-robin tournament."""
    width = factor.shape[1]
    columns = np.column_stack([factor, np.zeros((len(factor), width % 2))])
    places = np.arange(columns.shape[1])
    for _ in range(60):
        largest = 0.0
        for _ in range(len(places) - 1):
            left, right = places[:len(places) // 2], places[len(places) // 2:][::-1]
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            scale = np.sqrt(aa * bb)
            off = np.divide(np.abs(ab), scale, out=np.zeros_like(ab), where=scale > 0)
            largest = max(largest, off.max(initial=0))
            turn = off > 1e-16
            zeta = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            tangent = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, left], columns[:, right] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            places = np.concatenate([places[:1], places[-1:], places[1:-1]])
        if largest < 1e-15 * max(len(factor), 10):
            break
    return columns


def fit(vectors: DataFrame) -> Whitening | None:
    """Whitening of (id, v), all of one width; None without vectors."""
    width = vectors.select(F.size("v")).first()
    if width is None:
        return None
    width = width[0]
    found = vectors.agg(F.count("*"), *(F.sum(F.col("v")[i].cast("decimal(20,0)")) for i in range(width))).first()
    model = Whitening(found[0], [int(s) for s in found[1:]], np.zeros(0), np.zeros((width, 0)), 0.0)
    upper, middle = np.triu_indices(width), model.middle

    def products(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width), object)
        for rows in parts:
            if len(rows):
                centred = np.stack(rows.v.to_numpy()) - middle
                total += exact_product(centred.T, centred)
        yield pd.DataFrame({"i": upper[0], "j": upper[1], "total": [Decimal(int(x)) for x in total[upper]]})

    summed = (vectors.select("v").mapInPandas(products, "i int, j int, total decimal(38,0)")
              .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    covariance = np.zeros((width, width))
    for i, j, total in summed:
        exact = model.count * int(total) - model.rest[i] * model.rest[j]
        covariance[i, j] = covariance[j, i] = exact / model.count ** 2
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns ** 2).sum(0)
    order = np.argsort(-variances, kind="stable")[:np.count_nonzero(variances)]
    model.variances, model.total = variances[order], float(np.trace(covariance))
    model.components = columns[:, order] / np.sqrt(variances[order])
    return model


def whiten(vectors: DataFrame, model: Whitening, most: int) -> DataFrame:
    """(id, deviation, whitened): the first ``most`` components of every vector,
    and the sum over dimensions of (count * x - sum)^2, which is exact; it is null
    where a 64-bit number cannot hold it."""
    middle, rest, count = model.middle, model.rest, model.count
    onto = (model.components / np.sqrt(model.variances))[:, :most]

    def project(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fraction = np.array([r / count for r in rest])
        for rows in parts:
            if not len(rows):
                continue
            centred = np.stack(rows.v.to_numpy()) - middle
            largest = count * (int(np.abs(centred).max()) + 1)
            kind = np.int64 if largest ** 2 * len(middle) < 2 ** 63 else object
            apart = centred.astype(kind) * count - np.array(rest, kind)
            deviation = [int(x) if x < 2 ** 63 else None for x in (apart ** 2).sum(axis=1)]
            yield pd.DataFrame({"id": rows["id"], "deviation": pd.array(deviation, "Int64"),
                                "whitened": list((centred - fraction) @ onto)})

    return vectors.mapInPandas(project, "id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of whitened vectors is from the identity matrix, in
    its worst entry."""
    def products(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for rows in parts:
            if len(rows):
                w = np.column_stack([np.ones(len(rows)), np.stack(rows.whitened.to_numpy())])
                total = total + w.T @ w
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "total": total.ravel()})

    summed = (whitened.select("whitened").mapInPandas(products, "i int, j int, total double")
              .groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas())
    if not len(summed):
        return 0.0
    sums = summed.pivot(index="i", columns="j", values="total").to_numpy()
    mean = sums[0, 1:] / sums[0, 0]
    covariance = sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(len(mean))).max(initial=0))


def whitened_components(vectors: DataFrame, most: int = 32) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error): a row for
    each vector and component, numbered from 1 by falling variance.

    ``vectors`` holds (id, v) as whole numbers.  Vectors of another width than the
    most common one (of equally common ones the largest) take no part, nor do those
    with a component beyond 2**53.  Every row counts, also repeated ones.  Where all
    vectors are equal there is no component and so no row."""
    vectors = vectors.where(F.forall("v", lambda x: F.abs(x) < LARGEST))
    common = vectors.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    model = None if common is None else fit(vectors := vectors.where(F.size("v") == common.width))
    schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    projected = whiten(vectors, model, most)
    error = identity_error(projected)
    explained = F.array(*(F.lit(float(x)) for x in (model.variances / model.total)[:most]))
    return (projected.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))
