"""Parse and validate raw lines of delivered transaction CSV files.

Each line is judged alone, so the work is a projection (no shuffle) and runs
the same in batch and streaming:

* one trailing carriage return is dropped;
* blank lines and header lines (first field, trimmed and unquoted, equal to
  'time' in any case) are skipped;
* otherwise the line is split on commas, each field trimmed and stripped of
  one pair of enclosing double quotes;
* a valid line has exactly 31 fields, the first 30 decimal numbers (optional
  sign, digits, point, exponent) or 'NA' for missing, the last '0' or '1'.

Other lines are rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit import FEATURES

N_FIELDS = len(FEATURES) + 1
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (cleaned), ``kind`` ('valid', 'skipped', 'rejected') and ``reason``."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    df = lines.withColumn("_text", text).withColumn(
        "fields",
        F.expr(
            "transform(transform(split(_text, ',', -1), f -> btrim(f, ' \\t\\r\\n')), x -> "
            "CASE WHEN length(x) >= 2 AND startswith(x, '\"') AND endswith(x, '\"') "
            "THEN substring(x, 2, length(x) - 2) ELSE x END)"
        ),
    )
    numbers = F.slice(F.col("fields"), 1, N_FIELDS - 1)
    n_ok = F.forall(numbers, lambda x: x.rlike(NUMBER) | (x == F.lit("NA")))
    label = F.try_element_at(F.col("fields"), F.lit(N_FIELDS))
    blank = F.btrim(F.col("_text"), F.lit(" \t")) == ""
    header = F.lower(F.element_at(F.col("fields"), 1)) == "time"
    kind = (
        F.when(blank | header, F.lit("skipped"))
        .when((F.size("fields") == N_FIELDS) & n_ok & label.isin("0", "1"), F.lit("valid"))
        .otherwise(F.lit("rejected"))
    )
    reason = (
        F.when(blank, F.lit("blank"))
        .when(header, F.lit("header"))
        .when(F.size("fields") != N_FIELDS, F.concat(F.lit("expected 31 fields, found "), F.size("fields").cast("string")))
        .when(~n_ok, F.lit("field is not a number"))
        .when(~label.isin("0", "1"), F.lit("label is not 0 or 1"))
    )
    return df.withColumn("kind", kind).withColumn("reason", reason).drop("_text")


def typed_rows(classified: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """``keep``, then ``time, v1..v28, amount, class`` for valid lines."""
    valid = classified.filter(F.col("kind") == "valid")
    values = [
        F.when(F.element_at("fields", i + 1) == "NA", F.lit(None).cast("double"))
        .otherwise(F.element_at("fields", i + 1).cast("double"))
        .alias(name)
        for i, name in enumerate(FEATURES)
    ]
    return valid.select(
        *keep, *values, F.element_at("fields", N_FIELDS).cast("int").alias("class")
    )


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """``file_name, line_no, line, reason`` for rejected lines."""
    return classified.filter(F.col("kind") == "rejected").select("file_name", "line_no", "line", "reason")


def line_counts(classified: DataFrame) -> DataFrame:
    """Valid, skipped and rejected lines per file."""
    k = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.count_if(k == "valid").alias("valid"),
        F.count_if(k == "skipped").alias("skipped"),
        F.count_if(k == "rejected").alias("rejected"),
    )
