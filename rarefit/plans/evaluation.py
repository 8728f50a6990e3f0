"""Jobs that score transactions with fixed or outside models and evaluate them.

Fixed scorers come from ``scorer_terms``; every model becomes one literal
expression, so scoring all of them is one projection over the transactions.
Curves rank per model over range-partitioned rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.operators.curves import curve_buckets, curve_summary, ranked_curve, thin_curve, with_rates
from rarefit.operators.external import labelled_current_scores, latest_scores, missing_scores
from rarefit.operators.scorers import load_scorers, score_long
from rarefit.plans.common import load_transactions
from rarefit.sources.tables import read_scorer_terms, read_txn_scores

FULL_SCORER = "fraud_full_v3"


def scored_transactions(
    spark: SparkSession, folder: str, keep: list[str] | None = None, model: str | None = None
) -> DataFrame:
    """One row per (model_tag, distinct txn_id): keep columns, logit, prob.
    With ``model`` only that scorer is evaluated."""
    scorers = load_scorers(read_scorer_terms(spark, folder))
    if model is not None:
        scorers = {model: scorers[model]}
    txns = load_transactions(spark, folder)
    return score_long(txns, scorers, keep or ["txn_id"])


def labelled_scores(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Scored transactions with a label and a probability (the ranked rows)."""
    scored = scored_transactions(spark, folder, ["txn_id", "label"], model)
    return scored.filter(F.col("label").isNotNull() & F.col("prob").isNotNull()).select(
        "model_tag", "txn_id", "prob", "label"
    )


def fixed_curves(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Ranked curve with rates for every fixed scorer (or one)."""
    return with_rates(ranked_curve(labelled_scores(spark, folder, model), "prob", "model_tag"))


def linear_score(spark: SparkSession, folder: str) -> DataFrame:
    """The linear logit of every fixed scorer for every transaction."""
    return scored_transactions(spark, folder).select("model_tag", "txn_id", "logit")


def logit_to_prob(spark: SparkSession, folder: str) -> DataFrame:
    """Logit, odds and probability for every (scorer, transaction) with a logit;
    probabilities come from 1/(1+e^-logit), never odds/(1+odds)."""
    s = scored_transactions(spark, folder).filter(F.col("logit").isNotNull())
    return s.select("model_tag", "txn_id", "logit", F.exp("logit").alias("odds"), "prob")


def saturated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(scorer, transaction) pairs whose probability is exactly 0 or 1."""
    s = scored_transactions(spark, folder)
    return s.filter(F.col("prob").isin(0.0, 1.0)).select("model_tag", "txn_id", "logit", "prob")


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows scored and mean / max / sum of the probability per fixed scorer."""
    s = scored_transactions(spark, folder)
    p = F.col("prob")
    return s.groupBy("model_tag").agg(
        F.count(p).alias("scored_rows"), F.avg(p).alias("mean_prob"), F.max(p).alias("max_prob"), F.sum(p).alias("sum_prob")
    )


def pr_curve(spark: SparkSession, folder: str, model: str = FULL_SCORER) -> DataFrame:
    """Precision and recall at every rank of one fixed scorer."""
    c = fixed_curves(spark, folder, model)
    return c.select("txn_id", "prob", "label", "rank", "tp", "recall", "precision", "change_recall", "ap_term")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """True and false positive rates at every rank, per fixed scorer."""
    c = fixed_curves(spark, folder)
    return c.select(
        "model_tag", "txn_id", "rank", "label", "fp", F.col("recall").alias("tpr"), "fpr", "auc_term"
    )


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    c = ranked_curve(labelled_scores(spark, folder), "prob", "model_tag")
    return curve_summary(c, "model_tag", extra=[F.avg("prob").alias("mean_prob")])


def _all_models(spark: SparkSession, folder: str, summary: DataFrame) -> DataFrame:
    """Keep one row for every scorer, even one with no ranked rows."""
    tags = read_scorer_terms(spark, folder).select("model_tag").distinct()
    return tags.join(summary, "model_tag", "left").withColumn("rows", F.coalesce("rows", F.lit(0))).withColumn(
        "positives", F.coalesce("positives", F.lit(0)).cast("bigint")
    )


def _if_both_classes() -> Column:
    """The average precision, null if a model's rows are all of one class."""
    return F.when(F.col("positives") < F.col("rows"), F.col("average_precision")).alias("average_precision")


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Step-wise average precision per fixed scorer, ties not merged."""
    s = _all_models(spark, folder, _summary(spark, folder))
    return s.select("model_tag", F.col("rows").cast("bigint"), "positives", "average_precision")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Step-wise area under the ROC curve per fixed scorer, ties not merged."""
    s = _all_models(spark, folder, _summary(spark, folder))
    return s.select("model_tag", "auc")


def fixed_scorer_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positives, mean probability, average precision and AUC per scorer."""
    s = _all_models(spark, folder, _summary(spark, folder))
    return s.select("model_tag", F.col("rows").cast("bigint"), "positives", "mean_prob", _if_both_classes(), "auc")


def curve_bucket_job(spark: SparkSession, folder: str, model: str = FULL_SCORER) -> DataFrame:
    """Every curve point of one scorer with its interleaved chart bucket."""
    c = ranked_curve(labelled_scores(spark, folder, model), "prob", "model_tag")
    return curve_buckets(c).select("txn_id", "rank", "bucket")


def thinned_pr_curve(spark: SparkSession, folder: str, model: str = FULL_SCORER) -> DataFrame:
    """Every hundredth point of the full curve, plus the first and last."""
    c = fixed_curves(spark, folder, model)
    return thin_curve(c).select("rank", "txn_id", "prob", "recall", "precision")


def _round4(x: DataFrame | None):
    return F.regexp_replace(
        F.regexp_replace(F.format_string("%.4f", F.bround(x, 4)), r"0+$", ""), r"\.$", ""
    )


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the PR and ROC charts per scorer, titled with the rounded metric."""
    c = fixed_curves(spark, folder)
    summary = curve_summary(c, "model_tag").select("model_tag", "average_precision", "auc")
    c = c.join(F.broadcast(summary), "model_tag")
    pr = c.select(
        F.lit("pr").alias("chart"), F.col("model_tag").alias("colour"), "rank",
        F.col("recall").alias("x"), F.col("precision").alias("y"),
        F.concat(F.col("model_tag"), F.lit(": avg precision = "), _round4(F.col("average_precision"))).alias("title"),
    )
    roc = c.select(
        F.lit("roc").alias("chart"), F.col("model_tag").alias("colour"), "rank",
        F.col("fpr").alias("x"), F.col("recall").alias("y"),
        F.concat(F.col("model_tag"), F.lit(": auc = "), _round4(F.col("auc"))).alias("title"),
    )
    return pr.unionByName(roc)


def latest_external_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Current score per (transaction, outside model) and its delivery count."""
    return latest_scores(read_txn_scores(spark, folder))


def missing_external_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Outside score deliveries whose score is null or NaN."""
    return missing_scores(read_txn_scores(spark, folder))


def _external_curve(spark: SparkSession, folder: str) -> DataFrame:
    rows = labelled_current_scores(read_txn_scores(spark, folder), load_transactions(spark, folder))
    return ranked_curve(rows, "score", "model_tag")


def external_score_curve(spark: SparkSession, folder: str) -> DataFrame:
    """PR and ROC points at every rank of each outside model's current scores."""
    c = with_rates(_external_curve(spark, folder))
    return c.select("model_tag", "txn_id", "score", "label", "rank", "tp", "recall", "precision", "fpr")


def external_score_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision and AUC of each outside model, ties ranked by id."""
    s = curve_summary(_external_curve(spark, folder), "model_tag")
    return s.select("model_tag", F.col("rows").cast("bigint"), "positives", _if_both_classes(), "auc")
