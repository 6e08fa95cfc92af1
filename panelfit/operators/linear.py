"""Least squares and elastic net from sufficient statistics.

A linear model on d features needs only the count, the means and the
co-moment matrix of (features, label). A Spark aggregation computes them per
group (for example per fold) from mean-shifted values, with map-side partial
aggregation; only O(d^2) numbers per group reach the driver, whatever the
number of rows.
Groups are merged with the pairwise update of Chan et al., so the statistics
of "all folds but f" never need another pass. Every candidate of a grid, on
every fold, is then solved from these small matrices, and its validation
error follows from the validation group's own statistics, so a whole k-fold
grid search reads the rows once.

The elastic net is the one MLlib's ``LinearRegression`` minimises with
``standardization=True``: with z_j = (x_j - mean_j)/sd_j and
u = (y - mean_y)/sd_y (population statistics),

    (1/2n) sum (u - sum_j b_j z_j)^2 + (reg/sd_y) (l1 sum |b_j| + (1 - l1)/2 sum b_j^2),

reported on the original scale as coefficient_j = b_j sd_y / sd_j. Because
the problem is solved in standardised form, rescaling a feature (such as
min-max scaling) does not change the fitted predictions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType


@dataclass(frozen=True)
class Moments:
    """Count, means and co-moments (sums of centred cross products) of features and label (last)."""

    n: int
    mean: np.ndarray
    comoment: np.ndarray

    def merge(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        comoment = self.comoment + other.comoment + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, comoment)

    @property
    def covariance(self) -> np.ndarray:
        return self.comoment / self.n

    def squared_error(self, model: "LinearModel") -> float:
        """Sum of squared errors of ``model`` over the rows these statistics describe.

        Exact algebra on the centred statistics: n (mean residual)^2 plus the
        residual co-moment, so scoring a model on a row group needs no scan.
        """
        d = len(model.coefficients)
        b = np.asarray(model.coefficients, dtype=float)
        mean_residual = self.mean[d] - model.intercept - b @ self.mean[:d]
        spread = self.comoment[d, d] - 2.0 * b @ self.comoment[:d, d] + b @ self.comoment[:d, :d] @ b
        return float(max(self.n * mean_residual**2 + spread, 0.0))


def merge_all(parts: Iterable[Moments]) -> Moments:
    total = None
    for part in parts:
        total = part if total is None else total.merge(part)
    if total is None:
        raise ValueError("no rows to fit")
    return total


def moments(
    df: DataFrame, features: Sequence[str], label: str, by: str | None = None, shift: Sequence[float] | None = None
) -> dict:
    """Sufficient statistics of (features, label), overall (key None) or per value of ``by``.

    Rows must be complete (no NULL). Two passes: the column means, used as a
    shift, then the sums of the shifted values and of their pairwise products.
    Each task multiplies whole batches of rows and sends on one vector per
    value of ``by``; MLlib's ``Summarizer`` adds these up. Shifting by the
    mean keeps the co-moments free of cancellation. Columns that lie around a
    known ``shift`` need no first pass.
    """
    cols = list(features) + [label]
    d = len(cols)
    values = [F.col(c).cast("double") for c in cols]
    if shift is None:
        means = df.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(values)]).first()
        shift = [means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(d)]
    shift = np.asarray(shift, dtype=float)
    group = F.col(by) if by else F.lit(True)
    rows = df.select(group.alias("_by"), *[v.alias(f"_x{i}") for i, v in enumerate(values)])
    schema = StructType([rows.schema["_by"], StructField("_sums", ArrayType(DoubleType()))])
    summary = Summarizer.metrics("sum").summary(array_to_vector("_sums")).alias("_s")
    out = {}
    for row in rows.mapInArrow(_batch_sums(shift), schema).groupBy("_by").agg(summary).collect():
        sums = row["_s"]["sum"].toArray()
        n = round(sums[0])
        mean_shifted = sums[1 : d + 1] / n
        comoment = sums[d + 1 :].reshape(d, d) - np.outer(mean_shifted, mean_shifted) * n
        out[row["_by"] if by else None] = Moments(n, shift + mean_shifted, comoment)
    return out


def _batch_sums(shift: np.ndarray):
    """Per group (first column): the number of rows, the sums of the other columns less ``shift``, and those of their products."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[object, np.ndarray] = {}
        kind = None
        for batch in batches:
            if not batch.num_rows:
                continue
            kind = batch.schema.field(0)
            groups = batch.column(0).dictionary_encode(null_encoding="encode")
            code = groups.indices.to_numpy(zero_copy_only=False)
            order = np.argsort(code, kind="stable")
            values = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], axis=1)[order] - shift
            at = np.searchsorted(code[order], np.arange(len(groups.dictionary)))
            for key, part in zip(groups.dictionary.to_pylist(), np.split(values, at[1:])):
                sums = np.concatenate([[len(part)], part.sum(axis=0), (part.T @ part).ravel()])
                totals[key] = totals[key] + sums if key in totals else sums
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), kind.type), pa.array(list(totals.values()), pa.list_(pa.float64()))], ["_by", "_sums"])

    return emit


@dataclass(frozen=True)
class LinearModel:
    features: tuple[str, ...]
    coefficients: np.ndarray
    intercept: float
    reg_param: float = 0.0
    elastic_net_param: float = 0.0

    def predict(self) -> Column:
        """Prediction as a column expression: intercept + sum of coefficient times feature."""
        expr = F.lit(float(self.intercept))
        for name, coef in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(coef)) * F.col(name).cast("double")
        return expr


def _standardised(m: Moments):
    cov = m.covariance
    d = cov.shape[0] - 1
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    sd_x, sd_y = sd[:d], sd[d]
    varying = sd_x > 0
    safe = np.where(varying, sd_x, 1.0)
    corr = cov[:d, :d] / np.outer(safe, safe)
    target = cov[:d, d] / (safe * sd_y) if sd_y > 0 else np.zeros(d)
    return corr, target, sd_x, sd_y, varying


def _soft_threshold_descent(A, r, gamma, b, sweeps=200):
    """Coordinate descent polish of min 1/2 b'Ab - b'r + gamma |b|_1."""
    for _ in range(sweeps):
        largest = 0.0
        for j in range(len(r)):
            if A[j, j] <= 0:
                continue
            rho = r[j] - A[j] @ b + A[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - gamma, 0.0) / A[j, j]
            largest = max(largest, abs(new - b[j]))
            b[j] = new
        if largest < 1e-15:
            break
    return b


def _objective(A: np.ndarray, r: np.ndarray, gamma: float, b: np.ndarray) -> float:
    return float(0.5 * b @ A @ b - b @ r + gamma * np.abs(b).sum())


# Greatest violation of the optimality conditions, in units of standardised features.
OPTIMALITY_TOLERANCE = 1e-8


def _lasso_quadratic(A: np.ndarray, r: np.ndarray, gamma: float) -> np.ndarray:
    """Minimiser of 1/2 b'Ab - b'r + gamma |b|_1 for a small positive semidefinite A.

    Feature-sign search (Lee et al., 2007): activate the zero coefficient
    with the largest optimality violation, solve the sign-fixed quadratic on
    the active set, and keep the best point (true objective) among that
    solution and every sign crossing on the way to it. Each step lowers the
    objective; a few coordinate-descent sweeps polish the result.
    """
    d = len(r)
    b = np.zeros(d)
    signs = np.zeros(d)
    tol = 1e-13 * max(1.0, float(np.abs(r).max()))
    for _ in range(50 * d):
        grad = A @ b - r
        zero = np.where(b == 0)[0]
        if zero.size:
            j = zero[np.argmax(np.abs(grad[zero]))]
            if abs(grad[j]) > gamma + tol:
                signs[j] = -np.sign(grad[j])
        active = np.where(signs != 0)[0]
        if active.size == 0:
            return b
        for _ in range(10 * d):
            sub = A[np.ix_(active, active)]
            new = np.linalg.lstsq(sub, r[active] - gamma * signs[active], rcond=None)[0]
            old = b[active].copy()
            candidates = [old, new]
            for k in range(active.size):
                if old[k] != 0 and np.sign(new[k]) != np.sign(old[k]):
                    t = old[k] / (old[k] - new[k])
                    point = old + t * (new - old)
                    point[k] = 0.0
                    candidates.append(point)

            def value(point):
                full = b.copy()
                full[active] = point
                return _objective(A, r, gamma, full)

            b[active] = min(candidates, key=value)
            signs = np.sign(b)
            active = np.where(signs != 0)[0]
            if active.size == 0:
                break
            g = (A @ b - r)[active]
            if np.all(np.abs(g + gamma * signs[active]) <= tol):
                break
        grad = A @ b - r
        zero = np.where(b == 0)[0]
        if zero.size == 0 or np.abs(grad[zero]).max() <= gamma + tol:
            break
    b = _soft_threshold_descent(A, r, gamma, b, sweeps=50)
    slope = r - A @ b
    off = np.where(b == 0, np.maximum(np.abs(slope) - gamma, 0.0), np.abs(slope - gamma * np.sign(b)))
    if off.max() > OPTIMALITY_TOLERANCE:
        raise ArithmeticError(f"the elastic net did not converge: {off.max():.2g} off its optimum")
    return b


def fit_linear(
    m: Moments, features: Sequence[str], reg_param: float = 0.0, elastic_net_param: float = 0.0
) -> LinearModel:
    """Least squares (reg_param = 0) or elastic net from sufficient statistics.

    Features that are constant over the fitting rows get coefficient 0.
    """
    corr, target, sd_x, sd_y, varying = _standardised(m)
    d = len(sd_x)
    b = np.zeros(d)
    idx = np.where(varying)[0]
    if idx.size and sd_y > 0:
        A = corr[np.ix_(idx, idx)]
        r = target[idx]
        lam = reg_param / sd_y
        ridge = lam * (1.0 - elastic_net_param)
        lasso = lam * elastic_net_param
        A = A + ridge * np.eye(idx.size)
        if lasso > 0:
            b[idx] = _lasso_quadratic(A, r, lasso)
        else:
            b[idx] = np.linalg.lstsq(A, r, rcond=None)[0]
    coefs = np.where(varying, b * sd_y / np.where(varying, sd_x, 1.0), 0.0)
    intercept = float(m.mean[d] - coefs @ m.mean[:d])
    return LinearModel(tuple(features), coefs, intercept, reg_param, elastic_net_param)


def grid_squared_errors(
    df: DataFrame, models: Sequence[LinearModel], label: str, by: str | None = None
) -> dict:
    """(n, SSE) of every model over ``df`` (per ``by`` group), in one scan.

    With ``by``, ``models`` may be a mapping group -> list of models, so that
    each group is scored by models fitted without it (cross-validation).
    """
    if isinstance(models, dict):
        groups = list(models)
        count = len(next(iter(models.values())))
        preds = []
        for c in range(count):
            expr = None
            for g in groups:
                p = models[g][c].predict()
                expr = F.when(F.col(by) == F.lit(g), p) if expr is None else expr.when(F.col(by) == F.lit(g), p)
            preds.append(expr)
    else:
        count = len(models)
        preds = [m.predict() for m in models]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum((p - y) * (p - y)).alias(f"s{i}") for i, p in enumerate(preds)]
    rows = (df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)).collect()
    return {
        (row[by] if by else None): (int(row["n"]), [float(row[f"s{i}"]) for i in range(count)]) for row in rows
    }


def save_linear(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Write the intercept and the coefficients, in order, as a small Parquet table."""
    rows = [(0, None, float(model.intercept)), *[(i + 1, f, float(c)) for i, (f, c) in enumerate(zip(model.features, model.coefficients))]]
    spark.createDataFrame(rows, "position int, feature string, weight double").coalesce(1).write.parquet(path)


def load_linear(spark: SparkSession, path: str) -> LinearModel:
    intercept, *terms = spark.read.parquet(path).orderBy("position").collect()
    return LinearModel(tuple(r.feature for r in terms), np.array([r.weight for r in terms]), intercept.weight)
