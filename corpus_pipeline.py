"""Prepare a corpus for training: keep texts of a known language, one of each
group of near duplicates and none with benchmark items, mix the sources and
cut the result into shards.

    corpus_pipeline.run(spark, "/path/to/tables").write.parquet(...)

Every stage is a function of (spark, docs, folder) and works on all that the
stage before it kept; ``folder`` holds the side tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.llm import curriculum, decontaminate, language, sharding, simhash
from rarefit.llm.common import drop_rows, keep_written, table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear; texts without letters and mixtures of languages go."""
    found = language.predict_language(docs, language.fit_dictionaries(docs, F.lit(True)), least_margin=0.002)
    return drop_rows(docs, found.where("not accepted"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs, shingle_words=3, max_bits=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_rows(docs, decontaminate.find_leaks(docs, table(spark, folder, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often, and in the order, as they are trained on."""
    return curriculum.training_copies(docs, cycle=(5.0, 2.0, 1.0), share=1.5, most_repeats=2)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of every training document."""
    return sharding.shard_documents(docs, shards=24)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written once and read by the next stage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep_written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
