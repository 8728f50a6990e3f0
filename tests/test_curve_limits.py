"""Curves and line rules at the edges: counts near 64 bits, one class only, padded fields."""

from pyspark.sql import functions as F

from rarefit.operators.curves import curve_summary, with_rates
from rarefit.operators.lines import classify_lines


def test_rates_of_very_large_tables(spark):
    """The last negative of 600 million positives and 29.4 billion negatives."""
    point = spark.sql("SELECT 'm' AS model_tag, 0 AS label, 30000000000L AS rank, 600000000L AS tp, 600000000L AS _P, 29400000000L AS _N")
    r = with_rates(point).first()
    assert r.recall == 1.0 and r.fpr == 1.0
    assert abs(r.auc_term * 29_400_000_000 - 1) < 1e-9
    many = spark.sql("SELECT 'm' AS model_tag, id % 2 AS label, 4000000000000000000L AS rank, 4000000000000000000L AS tp FROM range(10)")
    assert curve_summary(many, "model_tag").first().auc > 0


def test_fields_padded_with_tabs(spark):
    line = ",".join(["\t1.5 "] * 30 + ['"0"\t'])
    got = classify_lines(spark.createDataFrame([("f", 2, line)], "file_name string, line_no long, line string")).select("kind", F.col("fields")[0].alias("x")).first()
    assert (got.kind, got.x) == ("valid", "1.5")
