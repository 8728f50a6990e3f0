"""Column expressions shared by every job.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^52: the hash draws below are integers in [0, 2^52).
TWO_POW_52 = 4503599627370496.0


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_label(raw: str | Column) -> Column:
    """Label text to 0/1: '1' is 1 and '0' is 0 once leading and trailing
    spaces and tabs are removed; anything else (null, '', 'NA', '2') is null."""
    trimmed = F.btrim(as_col(raw), F.lit(" \t"))
    return F.when(trimmed == "1", F.lit(1)).when(trimmed == "0", F.lit(0)).cast("int")


def is_missing(c: str | Column) -> Column:
    """True when a numeric value is null or NaN."""
    col = as_col(c)
    return col.isNull() | F.isnan(col)


def any_missing(cols: Iterable[str | Column]) -> Column:
    cols = list(cols)
    if cols and all(isinstance(c, str) for c in cols):
        names = ["`" + c.replace("`", "``") + "`" for c in cols]
        return F.expr(" OR ".join(f"({n} IS NULL OR isnan({n}))" for n in names))
    cond = F.lit(False)
    for c in cols:
        cond = cond | is_missing(c)
    return cond


def all_present(cols: Iterable[str | Column]) -> Column:
    return ~any_missing(cols)


def if_finite(c: str | Column) -> Column:
    """The value, or null if it is NaN or infinite."""
    return F.when(F.abs(as_col(c)) < F.lit(math.inf), as_col(c))


def all_finite(names: Iterable[str]) -> Column:
    """True when every named column holds a finite number."""
    return F.expr(" AND ".join(f"coalesce(abs({_name(n)}) < double('Infinity'), false)" for n in names))


def draw_hash(seed: str, *key_parts: str | Column) -> Column:
    """H(seed, key): the first 13 hex digits of md5(seed || ':' || key) as an
    integer below 2^52.  Several key parts are joined with ':'.  Numbers are
    written in decimal, so the draw repeats on any engine with md5."""
    parts: list[Column] = [F.lit(seed + ":")]
    for i, p in enumerate(key_parts):
        if i:
            parts.append(F.lit(":"))
        parts.append(as_col(p).cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def sigmoid(logit: str | Column) -> Column:
    """1 / (1 + e^-logit) in double precision: exactly 0 far below zero,
    exactly 1 above about 37, never NaN for a finite logit."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-as_col(logit)))


def _double(value: float) -> str:
    """A Spark SQL double literal that parses back to exactly ``value``."""
    return f"({float(value)!r}D)"


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def model_rows(models: Mapping[str, Sequence[float]], tag: str, prefix: str) -> Column:
    """Generates one row for each model: its name as ``tag`` and its numbers as ``prefix`` 0, 1, ..."""
    structs = [
        f"named_struct('{tag}', {_string(name)}, {', '.join(f"'{prefix}{i}', {_double(v)}" for i, v in enumerate(values))})"
        for name, values in models.items()
    ]
    return F.expr(f"inline(array({', '.join(structs)}))")


def linear_logit(intercept: float, coefficients: Sequence[tuple[str, float]]) -> Column:
    """intercept + sum of value * feature, summed in the given order, as one
    expression with literal coefficients (no join, no UDF).  It is written as
    one SQL expression, which Spark parses once on the driver."""
    text = _double(intercept)
    for name, value in coefficients:
        text = f"({text} + {_double(value)} * {_name(name)})"
    return F.expr(text)


def guarded_logit(intercept: float | str, coefficients: Sequence[tuple[str, float | str]]) -> Column:
    """The linear logit, null when a feature it uses is null or NaN.  Coefficients
    are numbers or the names of columns that hold them."""
    number = lambda v: _name(v) if isinstance(v, str) else _double(v)
    text = number(intercept)
    for name, value in coefficients:
        text = f"({text} + {number(value)} * {_name(name)})"
    used = [_name(name) for name, _ in coefficients]
    if not used:
        return F.expr(text)
    missing = " OR ".join(f"({c} IS NULL OR isnan({c}))" for c in used)
    return F.expr(f"CASE WHEN {missing} THEN CAST(NULL AS DOUBLE) ELSE {text} END")
