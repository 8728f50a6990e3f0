"""Schemas of the delivered tables, and readers that apply them.

Tables are read with their schema given, never inferred, so a changed
delivery fails loudly instead of shifting types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_FEATURES = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]

CARD_TXN = T.StructType(
    [T.StructField("txn_id", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in RAW_FEATURES]
    + [
        T.StructField("Class", T.StringType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("descriptor", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

TXN_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCORER_TERMS = T.StructType(
    [
        T.StructField("model_tag", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

TXN_SCORES = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("model_tag", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

FRAUD_CASES = T.StructType(
    [T.StructField("case_id", T.LongType())] + [T.StructField(name.lower(), T.DoubleType()) for name in RAW_FEATURES]
)

SCHEMAS = {
    "card_txn": CARD_TXN,
    "txn_lines": TXN_LINES,
    "scorer_terms": SCORER_TERMS,
    "txn_scores": TXN_SCORES,
    "fraud_cases": FRAUD_CASES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one delivered Parquet table from ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_card_txn(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txn")


def read_scorer_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scorer_terms")


def read_txn_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_scores")


def read_txn_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_lines")


def read_fraud_cases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fraud_cases")
