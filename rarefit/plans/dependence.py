"""Partial-dependence jobs for the fixed full scorer and for fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarefit import FEATURES
from rarefit.operators import dependence as pd
from rarefit.operators.logistic import fit_logistic
from rarefit.operators.sampling import class_totals
from rarefit.operators.scorers import load_scorers
from rarefit.plans.common import load_complete, load_feature_rows, output_dir, write_table
from rarefit.plans.evaluation import FULL_SCORER
from rarefit.plans.strategies import undersampled
from rarefit.session import keep_written
from rarefit.sources.tables import read_scorer_terms


def _full_scorer(spark: SparkSession, folder: str):
    return load_scorers(read_scorer_terms(spark, folder))[FULL_SCORER]


def feature_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Ten grid values per feature over mean +- 1.96 standard deviations."""
    return pd.feature_grid(load_feature_rows(spark, folder), FEATURES, 10)


def pd_point(spark: SparkSession, folder: str, feature: str = "time", value: float = 86400.0) -> DataFrame:
    """One PD point of the full scorer by overwriting the feature and rescoring."""
    s = _full_scorer(spark, folder)
    return pd.pd_point(load_feature_rows(spark, folder), s.prob(), feature, value)


def pd_point_approx(spark: SparkSession, folder: str, feature: str = "time", value: float = 86400.0) -> DataFrame:
    """The same point with approximate quantiles."""
    s = _full_scorer(spark, folder)
    return pd.pd_point(load_feature_rows(spark, folder), s.prob(), feature, value, approximate=True)


def _linear(spark, folder, explain, length, approximate=False):
    s = _full_scorer(spark, folder)
    rows = keep_written(load_feature_rows(spark, folder).select(*FEATURES), "feature-rows")  # for the passes that follow
    return pd.linear_partial_dependence(
        rows, s.intercept, list(s.terms), explain, length, approximate
    )


def pd_curve(spark: SparkSession, folder: str) -> DataFrame:
    """PD of time under the full scorer at 100 grid values."""
    return _linear(spark, folder, ["time"], 100)


def pd_all_features(spark: SparkSession, folder: str) -> DataFrame:
    """PD of every feature under the full scorer, ten values each."""
    return _linear(spark, folder, FEATURES, 10)


def pd_all_features_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As ``pd_all_features`` with approximate quantiles."""
    return _linear(spark, folder, FEATURES, 10, approximate=True)


def partial_dependence_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit the base model (it must converge) and write the PD of every
    feature over the complete rows, ten grid values each."""
    out = output_dir(spark, out_dir, "partial_dependence")
    complete = keep_written(load_complete(spark, folder), "modelling-rows")
    fit = fit_logistic(complete, FEATURES)
    table = pd.linear_partial_dependence(complete, fit.intercept, list(zip(fit.features, fit.coefficients)), FEATURES, 10)
    return write_table(table, f"{out}/partial_dependence")


def pd_resampled(spark: SparkSession, folder: str) -> DataFrame:
    """PD of amount for the model fitted on the undersampled training set,
    over that training set."""
    complete = load_complete(spark, folder)
    train = undersampled(complete, class_totals(complete))
    train = write_table(train, output_dir(spark, None, "undersampled"))
    fit = fit_logistic(train, FEATURES)
    return pd.linear_partial_dependence(train, fit.intercept, list(zip(fit.features, fit.coefficients)), ["amount"], 10)


