"""Jobs that ask what a feature adds to the fraud model, or does to its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefit import FEATURES
from rarefit.functions.columns import if_finite, sigmoid
from rarefit.operators.curves import curve_summary, ranked_curve
from rarefit.operators.logistic import fit_logistic
from rarefit.operators.selection import kth_smallest, quantile_positions
from rarefit.plans.common import load_transactions, output_dir, write_modelling_rows, write_table

DAY = 86_400
DAY_PARTS = ["night", "morning", "afternoon", "evening"]


def card_history(transactions: DataFrame) -> DataFrame:
    """``txn_id, card_count, card_amount``: number and mean finite amount of the
    card's transactions in the day before each one, that moment left out.

    Time is in whole seconds, so the frame is a range of the ordering value.
    Transactions are first summed up by card and second, so copies of a
    moment are one row; a card's seconds of two days are at most 172,800."""
    amount = if_finite("amount")
    seconds = transactions.groupBy("card_id", "time").agg(F.count("*").alias("n"), F.count(amount).alias("amounts"), F.sum(amount).alias("total"))
    before = Window.partitionBy("card_id").orderBy("time").rangeBetween(-DAY, -1)
    summed = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("n", "amounts", "total")]
    history = seconds.select("card_id", "time", *summed)
    mean = F.when(F.col("amounts") > 0, F.col("total") / F.col("amounts")).otherwise(0.0)
    return transactions.select("txn_id", "card_id", "time").join(history, ["card_id", "time"]).select(
        "txn_id", F.col("n").cast("double").alias("card_count"), mean.alias("card_amount")
    )


def card_history_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whether a card's spending over the preceding day helps to rank fraud:
    type (without_history, with_history), converged, average_precision, auc.
    Writes the table ``history`` (txn_id, card_count, card_amount) of the modelling rows."""
    out = output_dir(spark, out_dir, "card_history")
    rows = write_modelling_rows(spark, folder)
    history = card_history(load_transactions(spark, folder)).join(rows.select("txn_id"), "txn_id", "left_semi")
    wide = write_table(rows.join(write_table(history, f"{out}/history"), "txn_id"), f"{out}/rows")
    fits = {
        "without_history": fit_logistic(wide, FEATURES, require_convergence=False),
        "with_history": fit_logistic(wide, [*FEATURES, "card_count", "card_amount"], require_convergence=False),
    }
    types = spark.createDataFrame([(t, f.converged) for t, f in fits.items()], "type string, converged boolean")
    scores = [F.struct(F.lit(t).alias("type"), f.logit().alias("logit")) for t, f in fits.items() if f.converged]
    if not scores:
        return types.selectExpr("*", "CAST(NULL AS DOUBLE) AS average_precision", "CAST(NULL AS DOUBLE) AS auc")
    curve = ranked_curve(wide.select("txn_id", "label", F.inline(F.array(*scores))), "logit", "type")
    return types.join(F.broadcast(curve_summary(curve, "type").select("type", "average_precision", "auc")), "type", "left")


def day_part_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """How predicted fraud changes if every transaction fell in the same part of
    the day: day_part, rows (that really have it), mean_prob, lower, upper.

    The model has one free level for each part that occurs in place of the time.
    Probabilities rise with the rest of the logit, whose order statistics therefore serve every part."""
    part = F.floor(F.col("time") / 21_600).cast("int") % 4
    rows = write_table(write_modelling_rows(spark, folder).withColumn("part", part), output_dir(spark, None, "day_parts"))
    counts = {r.part: r["count"] for r in rows.groupBy("part").count().collect()}
    kind = "day_part string, rows bigint, mean_prob double, lower double, upper double"
    parts, others = sorted(counts), [f for f in FEATURES if f != "time"]
    levels = [F.when(F.col("part") == p, 1.0).otherwise(0.0).alias(f"part_{p}") for p in parts[1:]]
    names = [f"part_{p}" for p in parts[1:]]
    fit = fit_logistic(rows.select(*others, *levels, "label"), others + names, require_convergence=False) if parts else None
    if fit is None or not fit.converged:
        return spark.createDataFrame([(DAY_PARTS[p], counts[p], None, None, None) for p in parts], kind)
    level = dict(zip(parts, [0.0, *fit.coefficients[len(others) :]]))
    fit.features, fit.coefficients = others, fit.coefficients[: len(others)]
    rest = rows.select(fit.logit().alias("rest"))
    means = rest.agg(*[F.avg(sigmoid(F.col("rest") + v)).alias(str(p)) for p, v in level.items()]).first()
    n = sum(counts.values())
    places = [quantile_positions(n, q) for q in (0.025, 0.975)]
    found = kth_smallest(rest, [F.col("rest")], [(0, k) for a, b, _ in places for k in (a, b)], [n])
    logits = [(p, r + level[p]) for p in parts for r in found]
    prob = [r.p for r in spark.createDataFrame([(i, v) for i, (_, v) in enumerate(logits)], "i int, v double").select("i", sigmoid("v").alias("p")).orderBy("i").collect()]
    out = []
    for i, p in enumerate(parts):
        ends = prob[4 * i : 4 * i + 4]
        lower, upper = (ends[2 * j] + w * (ends[2 * j + 1] - ends[2 * j]) for j, (_, _, w) in enumerate(places))
        out.append((DAY_PARTS[p], counts[p], means[str(p)], lower, upper))
    return spark.createDataFrame(out, kind)
