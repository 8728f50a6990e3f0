"""Helpers shared by the corpus operators: tables, folds, filters on rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.session import work_dir

#: A word is a maximal run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, k: int) -> Column:
    """The remainder of crc32(id as text) modulo ``k``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(k)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def keep_written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back, so
    that later passes and lost executors do not compute it again."""
    spark = df.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the session's shared folder."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def text_key(text: Column) -> Column:
    """A 64-bit key of the whole text; null and empty texts differ."""
    return F.when(text.isNull(), F.lit(0)).otherwise(F.xxhash64(text))


#: Listed rows that may be broadcast: each takes over 100 bytes of the driver's memory.
BROADCAST_ROWS = 100_000


def _listed(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with a list of (doc_id, text key); a null id equals a null id.

    A short list is broadcast; a longer one is joined by a shuffle, whatever size
    Spark estimates from its file, so the driver holds no more of it as tables grow.
    """
    r = rows.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    r = keep_written(r, "listed-rows")
    r = r.hint("broadcast" if r.count() <= BROADCAST_ROWS else "merge")
    return docs.join(r, docs["doc_id"].eqNullSafe(r["__id"]) & (text_key(docs["text"]) == r["__key"]), how)


def drop_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose (doc_id, text key) is in ``rejected``.

    ``rejected`` has the columns ``doc_id`` and ``text_key``.  A null id equals
    a null id.  The columns of ``docs`` stay as they are.
    """
    return _listed(docs, rejected, "left_anti")


def pick_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``drop_rows`` would drop."""
    return _listed(docs, wanted, "left_semi")
