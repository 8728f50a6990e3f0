"""Loading steps shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarefit import FEATURES
from rarefit.functions.columns import all_finite
from rarefit.operators.prepare import complete_rows, feature_rows, transactions
from rarefit.session import fresh_dir
from rarefit.sources.tables import read_card_txn


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions of ``card_txn``: lower-case names, int label."""
    return transactions(read_card_txn(spark, folder))


def load_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling rows: ``txn_id``, the 30 features, ``label`` (all present)."""
    return complete_rows(load_transactions(spark, folder), FEATURES)


def write_modelling_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling rows whose features are all finite, written once for the
    many passes of a job that fits several models."""
    rows = load_complete(spark, folder).where(all_finite(FEATURES))
    return write_table(rows, output_dir(spark, None, "modelling_rows"))


def load_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with all 30 features present, labels ignored."""
    return feature_rows(load_transactions(spark, folder), FEATURES)


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir if out_dir else fresh_dir(spark, name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (this also cuts
    the lineage of everything computed before)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
