"""Fixed logistic scorers given as coefficient rows, and long-form scoring.

A scorer is ``logit = intercept + sum(value * feature)`` over its term rows;
a feature without a row has coefficient 0 and is not "used", so only missing
values in used features make the logit null.  The coefficient table is a
configuration table (at most one row per model and term), so it is read to
the Spark driver once and every model becomes one literal Column expression;
scoring all models is then a single projection plus an ``inline`` of one
struct per model, with no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit import FEATURES, INTERCEPT
from rarefit.functions.columns import guarded_logit, sigmoid


@dataclass(frozen=True)
class LinearScorer:
    """An intercept and (feature, coefficient) pairs in feature order."""

    tag: str
    intercept: float
    terms: tuple[tuple[str, float], ...]

    def logit(self) -> Column:
        return guarded_logit(self.intercept, list(self.terms))

    def prob(self) -> Column:
        return sigmoid(self.logit())

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        """The probabilities of a block of rows inside a task."""
        logit = self.intercept + rows[self.used()].to_numpy(np.float64) @ np.array([value for _, value in self.terms])
        with np.errstate(over="ignore"):  # e^-logit may be infinite; the probability is then 0
            return 1.0 / (1.0 + np.exp(-logit))

    def used(self) -> list[str]:
        return [name for name, _ in self.terms]

    def coefficient(self, feature: str) -> float:
        for name, value in self.terms:
            if name == feature:
                return value
        return 0.0


def load_scorers(terms: DataFrame, features: list[str] = FEATURES) -> dict[str, LinearScorer]:
    """Read the coefficient table into scorers (one job).  Repeated (model,
    term) rows are copies.  Only known terms are allowed, so what
    reaches the driver is at most (features + 1) rows per model."""
    rows = terms.dropDuplicates(["model_tag", "term"]).collect()
    by_model: dict[str, dict[str, float]] = {}
    for r in rows:
        by_model.setdefault(r["model_tag"], {})[r["term"].lower()] = float(r["value"])
    known = set(features) | {INTERCEPT}
    scorers = {}
    for tag, coefs in sorted(by_model.items()):
        unknown = set(coefs) - known
        if unknown:
            raise ValueError(f"scorer {tag} names unknown terms {sorted(unknown)}")
        ordered = tuple((f, coefs[f]) for f in features if f in coefs)
        scorers[tag] = LinearScorer(tag, coefs.get(INTERCEPT, 0.0), ordered)
    return scorers


def score_long(txns: DataFrame, scorers: dict[str, LinearScorer], keep: list[str], tag_col: str = "model_tag") -> DataFrame:
    """One row per (row of ``txns``, scorer): ``keep`` columns, tag, logit, prob."""
    structs = [
        F.struct(F.lit(tag).alias(tag_col), s.logit().alias("logit")) for tag, s in scorers.items()
    ]
    return txns.select(*keep, F.inline(F.array(*structs))).withColumn("prob", sigmoid("logit"))
