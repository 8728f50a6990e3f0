"""CSV round trip and line validation."""

import datetime as dt

from pyspark.sql import types as T

from rarefit.operators.lines import classify_lines, typed_rows


def test_line_rules(spark):
    good = ",".join(["1.0"] * 30 + ["0"])
    # Made-up delivery lines covering each rule.
    lines = [
        ("f", 1, '"Time","V1"'), ("f", 2, good), ("f", 3, good + "\r"), ("f", 4, "   "),
        ("f", 5, ",".join(["NA"] * 30 + ['"1"'])), ("f", 6, ",".join(["1e5"] * 30 + ["2"])),
        ("f", 7, ",".join(["x"] * 30 + ["1"])), ("f", 8, "1,2,3"), ("f", 9, ",".join([" -.5 "] * 30 + [" 1 "])),
        ("f", 10, "time,v1"),
    ]
    df = spark.createDataFrame([(i, *l) for i, l in enumerate(lines)], "line_id long, file_name string, line_no long, line string")
    kinds = {r.line_no: r.kind for r in classify_lines(df).collect()}
    assert kinds == {1: "skipped", 2: "valid", 3: "valid", 4: "skipped", 5: "valid", 6: "rejected",
                     7: "rejected", 8: "rejected", 9: "valid", 10: "skipped"}
    typed = {r.line_no: r for r in typed_rows(classify_lines(df)).collect()}
    assert typed[5]["time"] is None and typed[5]["class"] == 1
    assert typed[9]["v1"] == -0.5
