"""Precision-recall and ROC curves where every row is its own threshold.

Rows are ranked per group by score descending, then id; ``tp`` counts the
positives in ranks 1..k.  Tied scores are not merged, so the order inside a
tie (by id) is part of the definition.  For the row at rank k with label y:

* recall = tp / P, precision = tp / k, false positive rate = (k - tp) / N
* average precision = sum over positives of precision / P
* AUC = sum over negatives of recall / N

Rates are null when their denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.operators.ranking import rank_rows


def _div(a, b):
    return F.try_divide(a.cast("double"), b.cast("double"))


def ranked_curve(
    scored: DataFrame,
    score_col: str,
    group_col: str,
    *,
    id_col: str = "txn_id",
    label_col: str = "label",
    ranges: int | None = None,
) -> DataFrame:
    """Rank, running positives and the group's P and N on every row.

    ``scored`` must already exclude rows with a missing score or label."""
    ranked = rank_rows(
        scored, score_col, id_col=id_col, group_col=group_col, running_col=label_col, group_totals=True, ranges=ranges
    )
    positives = F.col("group_sum")
    return ranked.withColumns({"_P": positives, "_N": F.col("group_rows") - positives}).drop("group_rows", "group_sum")


def with_rates(curve: DataFrame, label_col: str = "label") -> DataFrame:
    """recall, precision, fpr, ap_term, auc_term, change_recall on a ranked curve."""
    y = F.col(label_col)
    return curve.withColumns(
        {
            "recall": _div(F.col("tp"), F.col("_P")),
            "precision": _div(F.col("tp"), F.col("rank")),
            "fp": (F.col("rank") - F.col("tp")).cast("bigint"),
            "fpr": _div(F.col("rank") - F.col("tp"), F.col("_N")),
            "change_recall": _div(y, F.col("_P")),
            # Products of counts would pass 64 bits on large tables, so each factor is divided first.
            "ap_term": _div(F.col("tp"), F.col("rank")) * _div(y, F.col("_P")),
            "auc_term": _div(F.col("tp"), F.col("_P")) * _div(F.lit(1) - y, F.col("_N")),
        }
    )


def curve_summary(curve: DataFrame, group_col: str, label_col: str = "label", extra: list | None = None) -> DataFrame:
    """rows, positives, average_precision and auc per group of a ranked curve."""
    y = F.col(label_col)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.sum(y).cast("bigint").alias("positives"),
        F.sum(F.when(y == 1, F.col("tp") / F.col("rank"))).alias("_ap_sum"),
        F.sum(F.when(y == 0, F.col("tp").cast("decimal(19,0)"))).alias("_neg_tp"),
    ] + (extra or [])
    s = curve.groupBy(group_col).agg(*aggs)
    negatives = F.col("rows") - F.col("positives")
    return (
        s.withColumn(
            "average_precision",
            F.when(F.col("positives") > 0, F.coalesce(F.col("_ap_sum"), F.lit(0.0)) / F.col("positives")),
        )
        .withColumn(
            "auc",
            F.when(
                (F.col("positives") > 0) & (negatives > 0),
                F.coalesce(F.col("_neg_tp"), F.lit(0)).cast("double")
                / (F.col("positives").cast("double") * negatives.cast("double")),
            ),
        )
        .drop("_ap_sum", "_neg_tp")
    )


def curve_buckets(curve: DataFrame, buckets: int = 100) -> DataFrame:
    """Interleaved chart buckets: bucket = rank mod ``buckets``."""
    return curve.withColumn("bucket", F.pmod(F.col("rank"), F.lit(buckets)).cast("int"))


def thin_curve(curve: DataFrame, every: int = 100) -> DataFrame:
    """Keep ranks that are multiples of ``every``, plus the first and last rank.
    Values come from the full curve, which must be computed first."""
    last = F.col("_P") + F.col("_N")
    keep = (F.pmod(F.col("rank"), F.lit(every)) == 0) | (F.col("rank") == 1) | (F.col("rank") == last)
    return curve.filter(keep)
