"""Mix sources to target weights that change over the course of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rarefit.llm.common import keep_written, text_key, word_count

ROWS_PER_RANGE = 200_000
#: Words per knot of a schedule, as (time from 0 to 1, weight relative to the source's mean).
EARLY = ((0.0, 1.5), (0.5, 1.0), (1.0, 0.5))
LATE = ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5))
STEADY = ((0.0, 1.0), (1.0, 1.0))


def source_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``sources`` (one row per source) with ``kind``, which counts 0, 1, ... and
    starts again after the last weight of ``cycle``, over the sources in
    code-point order, null last; and with ``weight``, the weight of that kind."""
    n = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in cycle))
    return sources.withColumn("kind", n % len(cycle)).withColumn("weight", F.element_at(weights, F.col("kind") + 1))


def fill_targets(sources: DataFrame, share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """Add ``target``: ``share`` times all sizes, divided by weight, with every
    target at most ``most_repeats`` times its source's size; what a full source
    leaves is shared out again by weight until no target is above its limit.

    ``sources`` has source, source_size and weight.  Only a few sums per pass
    reach the driver.
    """
    size, weight = F.col("source_size"), F.col("weight")
    budget = share * float(sources.agg(F.sum(size)).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = size * most_repeats <= weight * level
        used, left, n = sources.agg(
            F.coalesce(F.sum(F.when(capped, size * most_repeats)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~capped, weight)), F.lit(0.0)),
            F.count(F.when(capped, 1)),
        ).first()
        if n == full or left == 0:
            break
        full, level = n, max(level, (budget - used) / left)
    limit = size * most_repeats
    return sources.withColumn("target", F.least(limit, weight * level) if left else limit.cast("double"))


def _segments(schedule: tuple[tuple[float, float], ...]) -> Column:
    """The integral of a piecewise-linear schedule, scaled to end at 1: per
    segment its start, length, rates at both ends and the share before it."""
    area = sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))
    if area <= 0 or schedule[0][0] != 0 or schedule[-1][0] != 1 or min(w for _, w in schedule) < 0:
        raise ValueError("a schedule runs from time 0 to 1 with weights of 0 or more, not all 0")
    out, before = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        share = (t1 - t0) * (w0 + w1) / 2 / area
        if share > 0:
            values = {"t": t0, "len": t1 - t0, "a": w0 / area, "b": w1 / area, "before": before, "upto": before + share}
            out.append(F.struct(*(F.lit(float(v)).alias(k) for k, v in values.items())))
            before += share
    return F.array(*out)


def training_time(demand: Column, segments: Column) -> Column:
    """The time at which a source's cumulative demand reaches the share
    ``demand`` (0 to 1): the inverse of the schedule's integral."""
    inside = F.filter(segments, lambda s: s["upto"] > demand)
    s = F.when(F.size(inside) > 0, F.element_at(inside, 1)).otherwise(F.element_at(segments, -1))
    y = F.greatest(F.lit(0.0), demand - s["before"])
    slope = (s["b"] - s["a"]) / s["len"]
    root = s["a"] + F.sqrt(F.greatest(F.lit(0.0), s["a"] * s["a"] + 2 * slope * y))
    return s["t"] + F.when(root > 0, F.least(s["len"], 2 * y / root)).otherwise(F.lit(0.0))


def mix_documents(
    docs: DataFrame,
    cycle: tuple[float, ...] = (5.0, 2.0, 1.0),
    schedules: tuple[tuple[tuple[float, float], ...], ...] = (EARLY, STEADY, LATE),
    share: float = 1.5,
    most_repeats: int = 2,
) -> DataFrame:
    """How often each document is taken and when it is trained on.

    Returns one row per row of ``docs``: doc_id, text_key, source, size (words), source_size,
    target (words the mix wants of its source), copies, taken (size times
    copies), demand (the share of the source's words before the middle of the
    first copy), position (0 to 1, the training time of the first copy; null
    if not taken) and schedule (the number of its source's schedule).  A source of weight ``cycle[i]`` follows ``schedules[i]``.

    Each source's documents are put in an order that a hash of the id fixes.
    Whole passes over the source come first; the rest of its target takes the
    documents up to the one whose middle lies beyond it, so the sum is within
    half a document of the target.  Running sums are taken in ranges of the
    hash, so no task has to hold a source.  Null texts have size 0, a null source is a
    source of its own, repeated rows are rows of their own, and an empty table gives
    an empty result.
    """
    narrow = keep_written(
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("order")),
        "mix-sizes",
    )
    sources = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    kinds = F.array(*(_segments(s) for s in schedules))
    weighed = keep_written(source_weights(sources, cycle), "mix-sources")
    weighed = fill_targets(weighed, share, float(most_repeats))

    ranges = 64 + narrow.count() // ROWS_PER_RANGE
    # Equal widths of the upper 31 bits of the hash, so ranges keep its order.
    part = F.floor(F.shiftrightunsigned("order", 33) * F.lit(ranges) / F.lit(1 << 31)).cast("int")
    placed = narrow.withColumn("part", part)
    # The order of the hash as an unsigned number, to agree with the ranges.
    unsigned = F.col("order").bitwiseXOR(F.lit(-(1 << 63)))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("source", "part")
        .agg(F.sum("size").alias("words"))
        .select("source", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    )
    per_part = offsets.join(weighed, offsets["source"].eqNullSafe(weighed["source"])).select(
        offsets["source"].alias("s"), F.col("part").alias("p"), "offset", "source_size", "target", "kind"
    )
    within = Window.partitionBy("source", "part").orderBy(unsigned, "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumn("upto", F.sum("size").over(within))
    joined = summed.join(per_part, summed["source"].eqNullSafe(per_part["s"]) & (summed["part"] == per_part["p"]))

    size, all_words = F.col("size"), F.col("source_size")
    middle = F.col("offset") + F.col("upto") - size / 2
    passes = F.when(all_words > 0, F.floor(F.col("target") / all_words)).otherwise(0)
    rest = F.col("target") - passes * all_words
    copies = F.least(F.lit(most_repeats), passes + F.when((middle < rest) & (size > 0), 1).otherwise(0)).cast("int")
    demand = F.when(F.col("target") > 0, F.least(F.lit(1.0), middle / F.col("target"))).otherwise(F.lit(0.0))
    timed = joined.withColumn("copies", copies).withColumn("demand", demand)
    schedule = (F.col("kind") % len(schedules)).cast("int")
    segments = F.element_at(kinds, schedule + 1)
    return timed.select(
        "doc_id", "text_key", "source", "size", F.col("source_size").cast("long").alias("source_size"), F.col("target").cast("double").alias("target"),
        "copies", (F.col("copies") * size).cast("long").alias("taken"), "demand",
        F.when(F.col("copies") > 0, training_time(F.col("demand"), segments)).alias("position"),
        schedule.alias("schedule"),
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """Range-sort by training position; ties go by doc_id, rows never taken come last."""
    return mixed.orderBy(F.col("position").asc_nulls_last(), "doc_id")


def training_copies(docs: DataFrame, schedules: tuple[tuple[tuple[float, float], ...], ...] = (EARLY, STEADY, LATE), **mix) -> DataFrame:
    """The rows of ``docs`` as the mix trains on them, in training order: once
    per copy, at that copy's own position, without the rows it never takes.
    The columns are those of ``docs``."""
    mixed = mix_documents(docs, schedules=schedules, **mix)
    # Repeated rows share their number of copies evenly, so joining on the distinct keys is enough.
    # The plan has a row for nearly every document, too many to broadcast.
    plan = mixed.groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("source").alias("__source")).agg(
        F.max("copies").alias("__copies"), F.min("demand").alias("__demand"), F.max(F.col("source_size") / F.col("target")).alias("__pass"),
        F.max("schedule").alias("__schedule"),
    )
    same = docs["doc_id"].eqNullSafe(plan["__id"]) & (text_key(docs["text"]) == plan["__key"]) & docs["source"].eqNullSafe(plan["__source"])
    rows = docs.join(plan.hint("merge"), same).where("__copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
    segments = F.element_at(F.array(*(_segments(s) for s in schedules)), F.col("__schedule") + 1)
    time = training_time(F.col("__demand") + F.col("__copy") * F.col("__pass"), segments)
    return rows.withColumn("__time", time).orderBy("__time", "doc_id").select(*(docs[c] for c in docs.columns))
