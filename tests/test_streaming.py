"""Streaming jobs equal their batch counterparts, also across restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rarefit.plans import evaluation, ingest
from rarefit.streaming import jobs


def _split(src, dest, parts):
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    dest.mkdir()
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), str(dest / f"part-{i:03d}.parquet"))
    return table


def _stage(src, stage_dir, files):
    stage_dir.mkdir(exist_ok=True)
    for f in files:
        (stage_dir / f.name).write_bytes(f.read_bytes())


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_scores_survive_a_restart(spark, folder, tmp_path):
    parts = tmp_path / "parts"
    _split(f"{folder}/card_txn.parquet", parts, 4)
    files = sorted(parts.iterdir())
    live = tmp_path / "live"
    out = str(tmp_path / "out")
    _stage(parts, live, files[:2])
    jobs.stream_score_transactions(spark, folder, out_dir=out, source=str(live))
    _stage(parts, live, files[2:])
    result = jobs.stream_score_transactions(spark, folder, out_dir=out, source=str(live))
    got = sorted((r.model_tag, r.txn_id, r.logit) for r in result.collect())
    batch = evaluation.scored_transactions(spark, folder, ["txn_id"]).select("model_tag", "txn_id", "logit").collect()
    assert got == sorted(tuple(r) for r in batch)


def test_ingest_and_upsert_stream(spark, folder, tmp_path):
    lines = tmp_path / "lines"
    _split(f"{folder}/txn_lines.parquet", lines, 3)
    got = jobs.stream_ingest_lines(spark, folder, str(tmp_path / "i"), str(lines)).collect()
    exp = ingest.csv_ingest_validate(spark, folder).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, exp))
    scores = tmp_path / "scores"
    _split(f"{folder}/txn_scores.parquet", scores, 6)
    up = jobs.stream_score_upsert(spark, folder, str(tmp_path / "u"), str(scores)).collect()
    latest = evaluation.latest_external_scores(spark, folder).drop("deliveries").collect()
    assert sorted(map(repr, up)) == sorted(map(repr, latest))


def test_late_transactions_and_copies_in_later_batches(spark, data_dir, tmp_path):
    """Files in any order of arrival time, with a restart, give the balance of the whole table."""
    whole = spark.read.parquet(f"{data_dir}/sf0.001/card_txn.parquet")
    source = tmp_path / "arriving"
    cut = whole.orderBy(F.desc("ingested_at")).withColumn("n", F.row_number().over(Window.orderBy(F.desc("ingested_at"))))
    rows = cut.count()
    first, late = cut.where(F.col("n") <= rows // 2).drop("n"), cut.where(F.col("n") > rows // 3).drop("n")
    first.coalesce(1).write.mode("append").parquet(str(source))
    jobs.stream_class_balance(spark, f"{data_dir}/sf0.001", str(tmp_path / "out"), str(source))
    late.coalesce(1).write.mode("append").parquet(str(source))
    got = jobs.stream_class_balance(spark, f"{data_dir}/sf0.001", str(tmp_path / "out"), str(source))
    assert got.agg(F.sum("n")).first()[0] == whole.select("txn_id").distinct().count()


def test_interrupted_upsert_is_replayed_without_loss(spark, data_dir, tmp_path):
    scores = spark.read.parquet(f"{data_dir}/sf0.001/txn_scores.parquet")
    source, out = tmp_path / "arriving", tmp_path / "out"
    early, rest = scores.randomSplit([0.5, 0.5], seed=3)
    early.coalesce(1).write.mode("append").parquet(str(source))
    jobs.stream_score_upsert(spark, "", str(out), str(source), buckets=4)
    rest.coalesce(1).write.mode("append").parquet(str(source))
    jobs.stream_score_upsert(spark, "", str(out), str(source), buckets=4)
    # As if the last batch had stopped before it was recorded, with one bucket written.
    for name in ("1", ".1.crc"):
        (out / "_checkpoint" / "commits" / name).unlink(missing_ok=True)
    got = jobs.stream_score_upsert(spark, "", str(out), str(source), buckets=4)
    keys = scores.select("txn_id", "model_tag").distinct().count()
    assert got.count() == keys == got.select("txn_id", "model_tag").distinct().count()
