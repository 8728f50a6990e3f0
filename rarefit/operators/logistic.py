"""Unpenalised logistic regression, several models at once, and its reports.

Models that share their rows and features but weigh the rows differently are
fitted together: every iteration is one pass over the rows for all of them.
Rows are packed into matrices first, so a pass is a few matrix operations per task.

Each iteration is a Newton step (iteratively reweighted least squares).  The
curvature comes from a QR decomposition of the weighted rows, of which every
task keeps only the triangle, and triangles are merged in a tree.  Unlike sums of
products this does not square the condition number, so nearly collinear
features keep their standard errors.

A fit has converged when a step no longer moves it.  Two kinds of data have no single
finite optimum and are told apart early: features that are linear
combinations of each other, and classes that a model separates without
error, whose coefficients would grow for ever.  Where only some rows can be
separated, the coefficients still move when the iterations run out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit import INTERCEPT
from rarefit.functions.columns import as_col, guarded_logit, model_rows, sigmoid

MAX_ITERATIONS = 50
#: Squared length of the last step, in standard errors.
TOLERANCE = 1e-18
#: A feature with less than this share of its length outside the span of the others is collinear.
COLLINEAR = 1e-10
#: Partial results that are merged by one task.
MERGED = 256


class FitDidNotConverge(RuntimeError):
    """The likelihood has no single finite maximum, or the solver ran out of iterations."""


@dataclass
class LogisticFit:
    """A fitted model.  ``failure`` says why it has not converged; the deviance of
    separated classes is that of the limit, 0."""

    features: list[str]
    intercept: float
    coefficients: list[float]
    std_errors: list[float] | None
    iterations: int
    deviance: float
    null_deviance: float
    failure: str | None = None

    @property
    def converged(self) -> bool:
        return self.failure is None

    def require_convergence(self) -> LogisticFit:
        if self.failure:
            raise FitDidNotConverge(f"logistic fit did not converge: {self.failure}")
        return self

    def with_weights_times(self, factor: float) -> LogisticFit:
        """The fit to the same rows with all weights multiplied: the same
        coefficients with other standard errors and deviances."""
        errors = self.std_errors and [e / math.sqrt(factor) for e in self.std_errors]
        return replace(self, std_errors=errors, deviance=self.deviance * factor, null_deviance=self.null_deviance * factor)

    def terms(self) -> list[tuple[str, float]]:
        return [(INTERCEPT, self.intercept)] + list(zip(self.features, self.coefficients))

    def logit(self) -> Column:
        """The fitted linear predictor; null when any feature is null or NaN."""
        return guarded_logit(self.intercept, list(zip(self.features, self.coefficients)))

    def prob(self) -> Column:
        return sigmoid(self.logit())

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.terms(), "term string, estimate double")

    def summary_table(self, spark: SparkSession) -> DataFrame:
        """Estimate, standard error, z and two-sided p value of each term."""
        if self.std_errors is None:
            raise FitDidNotConverge("the information matrix is singular: no standard errors")
        rows = [(t, e, s, e / s, math.erfc(abs(e / s) / math.sqrt(2))) for (t, e), s in zip(self.terms(), self.std_errors)]
        return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double, p_value double")


def score_models(rows: DataFrame, fits: Mapping[str, LogisticFit], keep: Sequence[str]) -> DataFrame:
    """``keep``, ``type`` (the model's name) and ``prob`` for each row and model.

    The models share their features.  Their coefficients are columns, so one short expression scores
    them all; one expression for each model adds up to more code than the JVM compiles."""
    features = next(iter(fits.values())).features
    models = model_rows({name: [v for _, v in fit.terms()] for name, fit in fits.items()}, "_type", "_b")
    logit = guarded_logit("_b0", [(f, f"_b{i}") for i, f in enumerate(features, 1)])
    return rows.select(*keep, *[f for f in features if f not in keep], models).select(*keep, F.col("_type").alias("type"), sigmoid(logit).alias("prob"))


@dataclass
class _Sums:
    """What one pass gathers for one model.  Partial results of any rows can be merged."""

    triangle: np.ndarray  # R of the QR decomposition of the rows, scaled by the roots of their curvature
    gradient: np.ndarray
    deviance: float
    margin: float  # least logit on the side of the row's own class
    moved: float  # farthest that the last step moved a row's logit
    ones: float  # weight of each class
    zeros: float

    def merge(self, other: _Sums) -> _Sums:
        return _Sums(
            np.linalg.qr(np.vstack([self.triangle, other.triangle]), mode="r"), self.gradient + other.gradient, self.deviance + other.deviance,
            min(self.margin, other.margin), max(self.moved, other.moved), self.ones + other.ones, self.zeros + other.zeros,
        )

    def pack(self) -> list[float]:
        return [*self.triangle.ravel(), *self.gradient, self.deviance, self.margin, self.moved, self.ones, self.zeros]

    @staticmethod
    def unpack(values: Sequence[float], terms: int) -> _Sums:
        v = np.asarray(values)
        size = len(v) - terms - 5
        return _Sums(v[:size].reshape(-1, terms), v[size : size + terms], *map(float, v[-5:]))


def _measure(x: np.ndarray, y: np.ndarray, w: np.ndarray, b: np.ndarray, step: np.ndarray) -> _Sums:
    """One model's sums over rows with a leading column of ones."""
    logit = x @ b
    size = np.exp(-np.abs(logit))
    side = np.where(y > 0, logit, -logit)
    wrong = np.where(side >= 0, size, 1) / (1 + size)  # probability of the other class, exact where it is tiny
    loss = np.maximum(-side, 0) + np.log1p(size)
    triangle = np.linalg.qr(x * np.sqrt(w * size / (1 + size) ** 2)[:, None], mode="r")
    gradient = x.T @ (w * np.where(y > 0, wrong, -wrong))
    return _Sums(triangle, gradient, 2 * float(w @ loss), float(side.min()), float(np.abs(x @ step).max()), float(w @ y), float(w @ (1 - y)))


def _merged(parts: Iterable[tuple[int, _Sums]]) -> dict[int, _Sums]:
    total: dict[int, _Sums] = {}
    for model, sums in parts:
        total[model] = total[model].merge(sums) if model in total else sums
    return total


def _packed(rows: DataFrame, features: Sequence[str], label: Column, weights: Sequence[Column]) -> DataFrame:
    """Rows of matrices: x with a leading one, label and weights, one after the other."""
    columns = [F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]
    columns += [label.cast("double").alias("y")] + [w.cast("double").alias(f"w{i}") for i, w in enumerate(weights)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                block = np.column_stack([np.ones(b.num_rows), *(c.to_numpy(zero_copy_only=False) for c in b.columns)])
                yield pa.RecordBatch.from_arrays([pa.array([block.ravel()], pa.list_(pa.float64()))], names=["block"])

    return rows.select(*columns).mapInArrow(pack, "block array<double>")


def _pass(packed: DataFrame, parts: int, terms: int, models: int, at: dict[int, tuple[np.ndarray, np.ndarray]]) -> dict[int, _Sums]:
    """Every model's sums over all rows at its coefficients, given with the last step."""

    def table(part: int, total: dict[int, _Sums]) -> pd.DataFrame:
        return pd.DataFrame({"part": part, "model": list(total), "sums": [s.pack() for s in total.values()]})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def models_found() -> Iterator[tuple[int, _Sums]]:
            for b in batches:
                for values in b.column("block"):
                    block = values.values.to_numpy().reshape(-1, terms + 1 + models)
                    for model, (coefficients, step) in at.items():
                        used = block[block[:, terms + 1 + model] > 0]
                        if len(used):
                            yield model, _measure(used[:, :terms], used[:, terms], used[:, terms + 1 + model], coefficients, step)

        found = table(TaskContext.get().partitionId(), _merged(models_found()))
        yield pa.RecordBatch.from_pandas(found.astype({"part": "int64", "model": "int64"}), preserve_index=False)

    def merge(b: pd.DataFrame) -> pd.DataFrame:
        return table(int(b["part"].iloc[0]) // MERGED, _merged((m, _Sums.unpack(s, terms)) for m, s in zip(b["model"], b["sums"])))

    kind = "part long, model long, sums array<double>"
    found = packed.mapInArrow(measure, kind)
    while parts > MERGED:
        found, parts = found.groupBy(F.floor(F.col("part") / MERGED)).applyInPandas(merge, kind), -(-parts // MERGED)
    return _merged((r.model, _Sums.unpack(r.sums, terms)) for r in found.collect())


def _standard_errors(triangle: np.ndarray) -> list[float] | None:
    """Roots of the diagonal of the inverse information matrix."""
    if len(triangle) < triangle.shape[1] or not np.diag(triangle).all():
        return None
    return np.linalg.norm(np.linalg.inv(triangle), axis=1).tolist()


def _null_deviance(ones: float, zeros: float) -> float:
    return -2 * sum(v * math.log(v / (ones + zeros)) for v in (ones, zeros) if v > 0)


def fit_models(rows: DataFrame, features: Sequence[str], weights: Mapping[str, str | Column], label: str = "label") -> dict[str, LogisticFit]:
    """Fit ``label ~ intercept + features`` once for each of the named ``weights``.

    Rows with weight 0 take no part in that fit.  Features must be complete.
    Every fit is returned; those without a single finite optimum say so."""
    features, names = list(features), list(weights)
    terms = len(features) + 1
    packed = _packed(rows, features, F.col(label), [as_col(w) for w in weights.values()]).persist(StorageLevel.MEMORY_AND_DISK)
    zero = np.zeros(terms)
    active = {m: (zero, zero) for m in range(len(names))}
    last, fits = {}, {}

    def finish(m: int, b: np.ndarray, s: _Sums, iterations: int, failure: str | None = None, deviance: float | None = None) -> None:
        errors = None if failure else _standard_errors(s.triangle)
        values = [float(v) for v in b]
        deviance = s.deviance if deviance is None else deviance
        fits[names[m]] = LogisticFit(features, values[0], values[1:], errors, iterations, deviance, _null_deviance(s.ones, s.zeros), failure)
        del active[m]

    try:
        parts = packed.rdd.getNumPartitions()
        for iteration in range(MAX_ITERATIONS):
            found = _pass(packed, parts, terms, len(names), active)
            for m, (b, step) in list(active.items()):
                if m not in found:
                    active.pop(m)
                    fits[names[m]] = LogisticFit(features, math.nan, [math.nan] * len(features), None, 0, math.nan, math.nan, "no rows")
                    continue
                s = found[m]
                if not (s.ones and s.zeros):
                    finish(m, b, s, iteration, "only one class", 0.0)
                elif iteration == 0 and _collinear(s.triangle):
                    finish(m, b, s, iteration, "features are collinear")
                elif iteration and s.margin > 1e-9:
                    finish(m, b, s, iteration, "the classes are separable", 0.0)
                elif iteration and not s.deviance <= last[m] * (1 + 1e-9):
                    active[m] = (b - step / 2, step / 2)  # the step was too long
                else:
                    last[m] = s.deviance
                    new = _newton_step(s)
                    if new is None:
                        finish(m, b, s, iteration, "the information matrix is singular")
                    elif s.gradient @ new < TOLERANCE and s.moved < 0.1:
                        finish(m, b + new, s, iteration)
                    else:
                        active[m] = (b + new, new)
            if not active:
                break
        for m, (b, _) in list(active.items()):
            finish(m, b, found[m], MAX_ITERATIONS, "no finite optimum was reached")
    finally:
        packed.unpersist()
    return {name: fits[name] for name in names}


def _collinear(triangle: np.ndarray) -> bool:
    if len(triangle) < triangle.shape[1]:
        return True
    return bool((np.abs(np.diag(triangle)) <= COLLINEAR * np.linalg.norm(triangle, axis=0)).any())


def _newton_step(s: _Sums) -> np.ndarray | None:
    try:
        step = np.linalg.solve(s.triangle, np.linalg.solve(s.triangle.T, s.gradient))
    except np.linalg.LinAlgError:
        return None
    return step if np.isfinite(step).all() else None


def fit_logistic(train: DataFrame, features: Sequence[str], label: str = "label", weight_col: str | None = None, require_convergence: bool = True) -> LogisticFit:
    """Fit one model on complete rows, optionally weighted.  Raises
    ``FitDidNotConverge`` unless ``require_convergence`` is False."""
    fit = fit_models(train, features, {"fit": weight_col or F.lit(1.0)}, label)["fit"]
    return fit.require_convergence() if require_convergence else fit
