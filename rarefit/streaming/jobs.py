"""Structured Streaming versions of the ingest, scoring and monitoring jobs.

Each job reads its table as a file stream with the table's schema (one file
per trigger), keeps its progress in a checkpoint folder, and writes through
``foreachBatch`` into a table partitioned by batch id with dynamic partition
overwrite.  A batch replayed after a failure rewrites exactly its own
partition, so restarts neither lose nor repeat rows.  Running totals are
snapshot tables: batch b writes totals(b) = totals(latest before b) +
counts(batch b), and readers take the latest snapshot.  The score upsert
instead keeps one table partitioned by a hash bucket of its key and rewrites
only the buckets a batch touches; its merge is idempotent.

Re-delivered transactions are dropped across batches with
``dropDuplicatesWithinWatermark`` on ``txn_id`` over ``ingested_at``.  Copies
carry the same ``ingested_at``, so a copy either meets its original in the
state store or arrives behind the watermark and is dropped as late; it
never counts twice.  The state holds only keys inside the watermark delay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.functions.columns import cast_label
from rarefit.operators.external import latest_scores
from rarefit.operators.lines import classify_lines, quarantine_rows, typed_rows
from rarefit.operators.prepare import lowercase_columns
from rarefit.operators.profile import FLOATING
from rarefit.operators.scorers import load_scorers, score_long
from rarefit.session import fresh_dir
from rarefit.sources.tables import SCHEMAS, read_scorer_terms

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(folder: str, name: str) -> str:
    """A path the file stream source accepts for one table: the table's file
    name written as a one-character glob, so it also matches a folder."""
    return f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_stream(
    spark: SparkSession, folder: str, name: str, source: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The files of a table as they arrive; a batch takes all new ones unless ``files_per_batch`` limits it."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source or stream_path(folder, name))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A written table, or an empty one if no batch has written it yet.  Any
    other trouble with the storage is an error: taking it for an empty table would
    reset what has been gathered."""
    schema += ", batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_snapshot(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest snapshot of a totals table (optionally older than a batch)."""
    t = _table(spark, path, schema)
    if before is not None:
        t = t.filter(F.col("batch_id") < before)
    last = t.agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return t.filter(F.col("batch_id") == last).drop("batch_id")


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process all that has arrived.  The keys seen so far are kept in RocksDB, on
    disk, as they grow with the stream."""
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or fresh_dir(spark, name)


def _deduped_transactions(spark: SparkSession, folder: str, source: str | None) -> DataFrame:
    """Each transaction once, however late it or its copies arrive."""
    return lowercase_columns(read_stream(spark, folder, "card_txn", source)).dropDuplicates(["txn_id"])


SCORES_SCHEMA = "model_tag string, txn_id bigint, logit double, prob double, ingested_at timestamp"


def stream_score_transactions(spark: SparkSession, folder: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Score arriving transactions with every fixed scorer, once per txn_id,
    into an append-only scores table."""
    out = _out(spark, out_dir, "stream_scores")
    scorers = load_scorers(read_scorer_terms(spark, folder))
    scored = score_long(_deduped_transactions(spark, folder, source), scorers, ["txn_id", "ingested_at"])
    scored = scored.select("model_tag", "txn_id", "logit", "prob", "ingested_at")
    _run(scored, lambda df, b: _write_batch(df, f"{out}/scores", b), f"{out}/_checkpoint")
    return _table(spark, f"{out}/scores", SCORES_SCHEMA).drop("batch_id")


BALANCE_SCHEMA = "label int, n bigint"


def stream_class_balance(spark: SparkSession, folder: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Running class balance of distinct arriving transactions."""
    out = _out(spark, out_dir, "stream_balance")
    path = f"{out}/counts"
    labelled = _deduped_transactions(spark, folder, source).select(cast_label(F.col("class")).alias("label"))

    def handle(df: DataFrame, batch_id: int) -> None:
        prev = latest_snapshot(spark, path, BALANCE_SCHEMA, before=batch_id)
        now = df.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        totals = prev.unionByName(now).groupBy("label").agg(F.sum("n").cast("bigint").alias("n"))
        _write_batch(totals, path, batch_id)

    _run(labelled, handle, f"{out}/_checkpoint")
    final = latest_snapshot(spark, path, BALANCE_SCHEMA)
    total = final.agg(F.sum("n")).first()[0]
    return final.withColumn("pcnt", F.col("n") / F.lit(float(total) if total else None))


MISSING_SCHEMA = "column string, rows bigint, missing bigint"


def stream_missing_counts(spark: SparkSession, folder: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Running per-column null (and NaN) counts of every arriving row."""
    out = _out(spark, out_dir, "stream_missing")
    path = f"{out}/counts"
    raw = read_stream(spark, folder, "card_txn", source)
    fields = raw.schema.fields

    def handle(df: DataFrame, batch_id: int) -> None:
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            c = F.col(f"`{f.name}`")
            miss = c.isNull() | F.isnan(c) if isinstance(f.dataType, FLOATING) else c.isNull()
            aggs.append(F.count_if(miss).alias(f"_m{i}"))
        stacked = df.agg(*aggs).select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(f.name.lower()).alias("column"), F.col("_rows").alias("rows"), F.col(f"_m{i}").alias("missing"))
                        for i, f in enumerate(fields)
                    ]
                )
            )
        )
        prev = latest_snapshot(spark, path, MISSING_SCHEMA, before=batch_id)
        totals = prev.unionByName(stacked).groupBy("column").agg(
            F.sum("rows").cast("bigint").alias("rows"), F.sum("missing").cast("bigint").alias("missing")
        )
        _write_batch(totals, path, batch_id)

    _run(raw, handle, f"{out}/_checkpoint")
    return latest_snapshot(spark, path, MISSING_SCHEMA)


TYPED_SCHEMA = (
    "file_name string, line_no bigint, "
    + ", ".join(f"{c} double" for c in ["time"] + [f"v{i}" for i in range(1, 29)] + ["amount"])
    + ", class int"
)


def stream_ingest_lines(spark: SparkSession, folder: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Validate arriving CSV lines: typed rows to one table, rejected lines
    with a reason to a quarantine table."""
    out = _out(spark, out_dir, "stream_ingest")
    classified = classify_lines(read_stream(spark, folder, "txn_lines", source))

    def handle(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        _write_batch(typed_rows(df), f"{out}/typed", batch_id)
        _write_batch(quarantine_rows(df), f"{out}/quarantine", batch_id)
        df.unpersist()

    _run(classified, handle, f"{out}/_checkpoint")
    return _table(spark, f"{out}/typed", TYPED_SCHEMA).drop("batch_id")


UPSERT_SCHEMA = "txn_id bigint, model_tag string, score double, scored_at timestamp"
UPSERT_BUCKETS = 64


def stream_score_upsert(
    spark: SparkSession, folder: str, out_dir: str | None = None, source: str | None = None,
    buckets: int = UPSERT_BUCKETS,
) -> DataFrame:
    """Merge arriving outside scores into a table keyed by (txn_id, model_tag)
    that keeps the latest score.

    The target is partitioned by a hash bucket of the key.  A batch reads the
    newest versions of the buckets it touches, merges (greatest
    ``scored_at`` wins) and writes new versions beside them.  So a batch that
    breaks off has changed nothing that an earlier one wrote, and its replay starts from the same versions."""
    out = _out(spark, out_dir, "stream_upsert")
    path = f"{out}/target"
    stream = read_stream(spark, folder, "txn_scores", source)
    bucket = F.pmod(F.xxhash64("txn_id", "model_tag"), F.lit(buckets)).cast("int")

    def newest(before: int | None = None) -> DataFrame:
        t = _table(spark, path, UPSERT_SCHEMA + ", bucket int")
        if before is not None:
            t = t.filter(F.col("batch_id") < before)
        versions = t.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
        return t.join(F.broadcast(versions), ["bucket", "batch_id"])  # one row per bucket

    def handle(df: DataFrame, batch_id: int) -> None:
        batch = df.select("txn_id", "model_tag", "score", "scored_at")
        touched = [r[0] for r in batch.select(bucket.alias("b")).distinct().collect()]
        if not touched:
            return
        old = newest(batch_id).filter(F.col("bucket").isin(touched)).select(*batch.columns)
        merged = latest_scores(old.unionByName(batch)).drop("deliveries")
        (
            merged.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "bucket": bucket})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "bucket")
            .parquet(path)
        )

    _run(stream, handle, f"{out}/_checkpoint")
    return newest().select("txn_id", "model_tag", "score", "scored_at")
