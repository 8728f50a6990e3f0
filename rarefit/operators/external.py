"""Scores delivered by outside models.

Deliveries repeat (exact copies) and a transaction may be rescored later, so
the current score of each (transaction, model) is the one with the greatest
``scored_at``.  The reduction is one aggregate keyed by (txn_id, model_tag)
with ``max_by``; exact copies collapse first so each counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_scores(scores: DataFrame) -> DataFrame:
    """``txn_id, model_tag, score, scored_at, deliveries`` per pair."""
    distinct = scores.select("txn_id", "model_tag", "score", "scored_at").distinct()
    return distinct.groupBy("txn_id", "model_tag").agg(
        F.max_by(F.struct("score", "scored_at"), "scored_at").alias("_last"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select("txn_id", "model_tag", "_last.score", "_last.scored_at", "deliveries")


def missing_scores(scores: DataFrame) -> DataFrame:
    """Distinct deliveries whose score is null or NaN, with ``state``."""
    s = F.col("score")
    return (
        scores.select("txn_id", "model_tag", "scored_at", "score")
        .filter(s.isNull() | F.isnan(s))
        .distinct()
        .select("txn_id", "model_tag", "scored_at", F.when(s.isNull(), F.lit("null")).otherwise(F.lit("nan")).alias("state"))
    )


def labelled_current_scores(scores: DataFrame, txns: DataFrame) -> DataFrame:
    """Current scores that are numbers, joined to transactions with a label."""
    current = latest_scores(scores).filter(F.col("score").isNotNull() & ~F.isnan("score"))
    labels = txns.filter(F.col("label").isNotNull()).select("txn_id", "label")
    return current.join(labels, "txn_id").select("model_tag", "txn_id", "score", "label")
