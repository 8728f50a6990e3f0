"""Validate delivered CSV lines into typed rows and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.operators.lines import classify_lines, line_counts, quarantine_rows, typed_rows
from rarefit.plans.common import output_dir, write_table
from rarefit.sources.tables import read_txn_lines


def parse_and_quarantine(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Judge every line of ``txn_lines`` once, write the rejected ones with a
    reason to the table ``quarantine`` and return all judged lines."""
    judged = classify_lines(read_txn_lines(spark, folder))
    # A line is kept as text or as fields, whichever is needed later.
    judged = judged.withColumns({
        "line": F.when(F.col("kind") == "rejected", F.col("line")),
        "fields": F.when(F.col("kind") == "valid", F.col("fields")),
    })
    judged = write_table(judged, f"{out}/judged")
    write_table(quarantine_rows(judged), f"{out}/quarantine")
    return judged


def csv_ingest_validate(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse ``txn_lines``: write the valid lines as a typed table, the
    rejected ones with a reason to a quarantine table, and per-file counts
    of valid, skipped and rejected lines; return the typed table."""
    out = output_dir(spark, out_dir, "csv_ingest")
    judged = parse_and_quarantine(spark, folder, out)
    typed = write_table(typed_rows(judged), f"{out}/typed")
    write_table(line_counts(judged), f"{out}/counts")
    return typed
