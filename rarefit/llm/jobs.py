"""The corpus operators applied to a folder of tables: job(spark, folder) -> DataFrame.

Each job reads whole tables (``documents``, ``pages``, ``embeddings``,
``benchmark``, ``labels``) and returns one row per input row unless it says otherwise.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefit.llm import (
    bloom_lm,
    centroids,
    curriculum,
    decontaminate,
    embedding_dedup,
    html_wrapper,
    language,
    manifest,
    quality,
    rule_ledger,
    sharding,
    simhash,
    toxicity,
)
from rarefit.llm.common import fold, keep_written, table


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page: page_id, url, text, n_chars."""
    return html_wrapper.extract_main_text(table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards of near-equal bytes, equal texts together:
    doc_id, size, text_crc32, law, shard, slot, grown_shard.  The shards follow
    the sizes, so more shards would move rows between old ones and grown_shard is null."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups by SimHash: doc_id, fingerprint (16 hex digits), component_id."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside one fold of
    three: doc_id, held_out, score, predicted."""
    docs, labels, part = table(spark, folder, "documents"), table(spark, folder, "labels"), fold(F.col("doc_id"), 3)
    model = toxicity.fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")), part != 1)
    scored = toxicity.score_toxicity(docs, model, toxic_from=0.7)
    return scored.select("doc_id", (part == 1).alias("held_out"), "score", "predicted")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model that learned from six folds of
    seven: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score."""
    docs, part = table(spark, folder, "documents"), fold(F.col("doc_id"), 7)
    model, other_words = bloom_lm.fit_language_model(docs, part != 2)
    scored = bloom_lm.score_texts(docs, model, other_words)
    return scored.select("doc_id", (part == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training run takes of every document when sources weigh
    5, 2 and 1 in turn and share one and a half times all words: doc_id, size,
    source_size, target, taken, position (when the first copy is trained on, 0 to 1)."""
    mixed = curriculum.mix_documents(table(spark, folder, "documents"), cycle=(5.0, 2.0, 1.0), share=1.5, most_repeats=2)
    return curriculum.in_training_order(mixed).select("doc_id", "size", "source_size", "target", "taken", "position")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked by a cosine of 0.9 or more: vec_id, n_links, component_id, kept."""
    return embedding_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"), cosine=0.9)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside one fold of
    five: doc_id, held_out, score, predicted."""
    docs, labels, part = table(spark, folder, "documents"), table(spark, folder, "labels"), fold(F.col("doc_id"), 5)
    statistics = keep_written(quality.with_statistics(docs), "document-statistics")
    known = quality.labelled(statistics, labels.select("doc_id", F.col("quality").alias("label")), part != 0)
    scored = quality.score_quality(statistics, quality.fit_discriminant(known), good_from=0.3)
    return scored.select("doc_id", (part == 0).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row per pair: doc_id, item_id, cosine, common."""
    found = decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "cosine", "common")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned outside one fold of five: doc_id,
    held_out, lang_pred, score, accepted."""
    docs, part = table(spark, folder, "documents"), fold(F.col("doc_id"), 5)
    found = language.predict_language(docs, language.fit_dictionaries(docs, part != 0))
    return found.select("doc_id", (part == 0).alias("held_out"), "lang_pred", "score", "accepted")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of 64 components in 40 clusters after five rounds: vec_id, cluster,
    distance (squared, of the scaled vectors), cluster_inertia, inertia, centroid_sha256."""
    found = centroids.cluster_vectors(table(spark, folder, "embeddings"), k=40, size=64, rounds=5, seed=2)
    digests = [(i, centroids.centroid_digest(c)) for i, c in enumerate(found.history[-1])]
    digests = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = found.rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(F.broadcast(digests), "cluster")
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # one row a cluster
    return found.rows.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over every document: doc_id, the measurements, failed (one bit
    a rule), base_failed (policy 1) and kept (policy 2)."""
    ledger = keep_written(rule_ledger.rule_ledger(table(spark, folder, "documents")), "rule-ledger")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select("doc_id", *counts, (~rule_ledger.keeps(1)).alias("base_failed"), rule_ledger.keeps(2).alias("kept"), "failed", "n_lines", "n_letters", "n_capitals")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle tree over the documents of every source, and each document's proof
    checked against the root: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.
    In one document of five, drawn by its id, capitals A to Z are lowered first to show that the proof then fails."""
    docs = table(spark, folder, "documents")
    fields = [docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(fold(F.col("doc_id"), 5) == 0, manifest.row_digest(*fields, lowered))
    leaves = docs.select("doc_id", "source", manifest.row_digest(*fields, docs["text"]).alias("node"), changed.alias("changed"))
    proofs = manifest.prove_rows(leaves, "source", ["doc_id"], keep=["doc_id", "changed"])
    folded = proofs.select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
        manifest.fold(F.coalesce("changed", "node"), F.col("path")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
