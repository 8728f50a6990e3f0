"""Reports on the six strategies' models beyond their training rows: held-out
metrics, calibration, an ensemble, and feeds that code the rare class as 0.

A strategy whose training set cannot be built, or whose fit has no single
finite optimum, is left out and named; the others keep their results.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.functions.columns import draw_hash, sigmoid
from rarefit.operators.curves import curve_summary, ranked_curve
from rarefit.operators.logistic import LogisticFit, score_models
from rarefit.operators.sampling import class_totals
from rarefit.plans.common import output_dir, write_modelling_rows, write_table
from rarefit.plans.strategies import STRATEGIES, strategy_fits

log = logging.getLogger(__name__)


def converged_fits(rows: DataFrame) -> tuple[dict[str, LogisticFit], dict[str, str]]:
    """Models of the strategies that can be fitted on ``rows``, and for each
    other strategy the reason why it is left out."""
    fits, left_out = strategy_fits(rows, class_totals(rows))
    left_out |= {s: fit.failure for s, fit in fits.items() if fit.failure}
    for s, reason in left_out.items():
        log.warning("strategy %s is left out: %s", s, reason)
    return {s: fit for s, fit in fits.items() if fit.converged}, left_out


def _write_left_out(spark: SparkSession, left_out: dict[str, str], path: str) -> None:
    write_table(spark.createDataFrame(list(left_out.items()), "type string, reason string"), path)


def _ranked(rows: DataFrame, fits: dict[str, LogisticFit]) -> DataFrame:
    return ranked_curve(score_models(rows, fits, ["txn_id", "label"]), "prob", "type")


def _with_metrics(types: DataFrame, rows: DataFrame, fits: dict[str, LogisticFit]) -> DataFrame:
    """Add each model's average precision and AUC over ``rows``; null without a model or without both classes."""
    if not fits:
        none = F.lit(None).cast("double")
        return types.withColumn("average_precision", none).withColumn("auc", none)
    summary = curve_summary(_ranked(rows, fits), "type")
    precision = F.when(F.col("positives") < F.col("rows"), F.col("average_precision"))
    return types.join(F.broadcast(summary.select("type", precision.alias("average_precision"), "auc")), "type", "left")


def strategy_holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision and AUC of each strategy on the three tenths of the
    transactions, drawn by a hash of the id, that no model was trained on."""
    rows = write_modelling_rows(spark, folder)
    held_out = F.pmod(draw_hash("holdout", "txn_id"), F.lit(10)) < 3
    test = rows.where(held_out)
    fits, _ = converged_fits(rows.where(~held_out))
    p, n = class_totals(test)
    types = spark.createDataFrame(
        [(s, p + n, p, s in fits) for s in STRATEGIES],
        "type string, test_rows bigint, test_positives bigint, converged boolean",
    )
    return _with_metrics(types, test, fits)


def compare_for_positive_class(rows: DataFrame, positive: int = 1) -> DataFrame:
    """Compare the six strategies on ``rows`` (txn_id, features, label 0/1) when
    ``positive`` is the rare label: all that is done with the positive class,
    from weights and draws to probabilities and metrics, is done with it."""
    feed = rows.withColumn("label", (F.col("label") == positive).cast("int"))
    fits, _ = converged_fits(feed)
    p, _ = class_totals(feed)
    types = rows.sparkSession.createDataFrame([(s, p, s in fits) for s in STRATEGIES], "type string, positives bigint, converged boolean")
    return _with_metrics(types, feed, fits)


def calibration_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Observed fraud rate beside the mean predicted probability in each tenth
    of every model's ranking, highest scores first.  Strategies without a
    model are listed in the table ``left_out``."""
    out = output_dir(spark, out_dir, "calibration")
    rows = write_modelling_rows(spark, folder)
    fits, left_out = converged_fits(rows)
    _write_left_out(spark, left_out, f"{out}/left_out")
    if not fits:
        return spark.createDataFrame(
            [], "type string, decile int, rows bigint, positives bigint, mean_prob double, observed_rate double"
        )
    decile = F.expr("CAST(10 * (rank - 1) div (_P + _N) + 1 AS INT)")
    return (
        _ranked(rows, fits)
        .groupBy("type", decile.alias("decile"))
        .agg(F.count("*").alias("rows"), F.sum("label").alias("positives"), F.avg("prob").alias("mean_prob"))
        .withColumn("observed_rate", F.col("positives") / F.col("rows"))
    )


def ensemble_evaluation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Average the models' logits and measure how well the ensemble ranks fraud.
    Writes the tables ``scores`` (txn_id, logit, prob) and ``left_out``."""
    out = output_dir(spark, out_dir, "ensemble")
    rows = write_modelling_rows(spark, folder)
    fits, left_out = converged_fits(rows)
    _write_left_out(spark, left_out, f"{out}/left_out")
    logit = reduce(add, (f.logit() for f in fits.values())) / len(fits) if fits else F.lit(None).cast("double")
    scored = rows.select("txn_id", "label", logit.alias("logit")).withColumn("prob", sigmoid("logit"))
    write_table(scored.select("txn_id", "logit", "prob"), f"{out}/scores")
    if not fits:
        p, n = class_totals(rows)
        return spark.createDataFrame(
            [(0, p + n, p, None, None, None)],
            "models int, rows bigint, positives bigint, mean_prob double, average_precision double, auc double",
        )
    curve = ranked_curve(scored.withColumn("type", F.lit("ensemble")), "prob", "type")
    summary = curve_summary(curve, "type", extra=[F.avg("prob").alias("mean_prob")])
    return summary.select(F.lit(len(fits)).alias("models"), "rows", "positives", "mean_prob", "average_precision", "auc")
