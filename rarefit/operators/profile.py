"""First look at a delivered table: shape, missing values, means, class balance.

Every per-column report is one aggregate over the table (one pass, map-side
partial aggregation), reshaped to one row per column.  A value is missing
when it is null, or NaN in a floating-point column; empty strings are not
missing.  Means are null when the column holds any missing value, as a mean
over partial data would mislead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarefit.functions.columns import cast_label

NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)
FLOATING = (T.DoubleType, T.FloatType)


def _missing(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def schema_profile(df: DataFrame) -> DataFrame:
    """``position, column, data_type, rows``: one row per column, names as stored."""
    spark = SparkSession.getActiveSession()
    n = df.count()
    data = [(i + 1, f.name, f.dataType.simpleString(), n) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(data, "position int, column string, data_type string, rows bigint")


def column_report(df: DataFrame) -> list[dict]:
    """Per column: position, lower-case name, type, rows, missing, mean."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(_missing(f)).alias(f"_m{i}"))
        if isinstance(f.dataType, NUMERIC):
            aggs.append(F.avg(F.col(f"`{f.name}`").cast("double")).alias(f"_a{i}"))
    r = df.agg(*aggs).first()
    out = []
    for i, f in enumerate(df.schema.fields):
        missing = int(r[f"_m{i}"])
        numeric = isinstance(f.dataType, NUMERIC)
        mean = float(r[f"_a{i}"]) if numeric and missing == 0 and r[f"_a{i}"] is not None else None
        out.append(
            {
                "position": i + 1,
                "column": f.name.lower(),
                "data_type": f.dataType.simpleString(),
                "rows": int(r["_rows"]),
                "missing": missing,
                "mean": mean,
                "numeric": numeric,
            }
        )
    return out


def missing_counts(df: DataFrame) -> DataFrame:
    """``column, missing`` for every column of ``df``."""
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(
        [(c["column"], c["missing"]) for c in column_report(df)], "column string, missing bigint"
    )


def column_means(df: DataFrame) -> DataFrame:
    """``column, mean, rows`` for every numeric column."""
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(
        [(c["column"], c["mean"], c["rows"]) for c in column_report(df) if c["numeric"]],
        "column string, mean double, rows bigint",
    )


def class_counts(txns: DataFrame, label: str = "label") -> DataFrame:
    """``label, n``: rows per label value (null is its own group)."""
    return txns.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def class_balance(txns: DataFrame, label: str = "label") -> DataFrame:
    """``label, n, pcnt``: rows per label and their share of all rows.  The
    total comes from the grouped counts (a handful of rows), not a second
    pass over the table."""
    counts = class_counts(txns, label)
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("pcnt", F.col("n") / total)


def data_quality_profile(raw: DataFrame, class_col: str = "Class") -> DataFrame:
    """Per column: type, rows, missing and mean; then one ``class_balance:<label>``
    row per trimmed class value ('0', '1' or 'null'), with its share as mean."""
    spark = SparkSession.getActiveSession()
    lowered = [f.name.lower() for f in raw.schema.fields]
    if len(set(lowered)) != len(lowered):
        raise ValueError("column names collide once lower-cased")
    cols = column_report(raw)
    rows = [(c["column"], c["position"], c["data_type"], c["rows"], c["missing"], c["mean"]) for c in cols]
    label = cast_label(F.col(f"`{class_col}`")).cast("string")
    balance = raw.groupBy(F.coalesce(label, F.lit("null")).alias("k")).count().collect()
    total = sum(r["count"] for r in balance)
    for r in sorted(balance, key=lambda r: r["k"]):
        rows.append((f"class_balance:{r['k']}", None, None, int(r["count"]), None, r["count"] / total))
    return spark.createDataFrame(
        rows, "column string, position int, data_type string, rows bigint, missing bigint, mean double"
    )
