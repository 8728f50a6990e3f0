"""Reference DuckDB SQL for the profiling and preparation jobs in ``profiling``."""

from __future__ import annotations

from rarefit.plans.sql_parts import COMPLETE, FEATURE_LIST, TXN, nan_sql, with_
from rarefit.sources.tables import CARD_TXN

_SPARK_TYPE = {"bigint": "bigint", "double": "double", "string": "string", "timestamp": "timestamp"}


def _missing_expr(name: str, dtype: str) -> str:
    q = f'"{name}"'
    return f"({q} IS NULL OR {nan_sql(q)})" if dtype == "double" else f"{q} IS NULL"


_FIELDS = [(f.name, f.dataType.simpleString()) for f in CARD_TXN.fields]
_NUMERIC = [(n, t) for n, t in _FIELDS if t in ("bigint", "double")]

CAST_LABEL_SQL = with_(TXN) + "SELECT txn_id, class_raw, label FROM txn"

CLASS_COUNTS_SQL = with_(TXN) + "SELECT label, CAST(count(*) AS BIGINT) AS n FROM txn GROUP BY label"

CLASS_BALANCE_SQL = with_(TXN) + """
SELECT label, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS pcnt FROM txn GROUP BY label"""

_TOTALS = """totals AS (
  SELECT CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS p, CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n
  FROM complete
)"""

CLASS_ODDS_SQL = with_(TXN, COMPLETE, _TOTALS) + """
SELECT p AS positives, n AS negatives,
       CASE WHEN n > 0 THEN CAST(p AS DOUBLE) / n END AS odds_positive,
       CASE WHEN p > 0 THEN CAST(n AS DOUBLE) / p END AS odds_negative
FROM totals"""

_WEIGHTED = """weighted AS (
  SELECT c.txn_id, c.label,
         CASE WHEN c.label = 0 THEN (CASE WHEN t.n > 0 THEN CAST(t.p AS DOUBLE) / t.n END) ELSE 1.0 END AS weight_down,
         CASE WHEN c.label = 1 THEN (CASE WHEN t.p > 0 THEN CAST(t.n AS DOUBLE) / t.p END) ELSE 1.0 END AS weight_up
  FROM complete c CROSS JOIN totals t
)"""

CLASS_WEIGHTS_SQL = with_(TXN, COMPLETE, _TOTALS, _WEIGHTED) + "SELECT txn_id, label, weight_down, weight_up FROM weighted"

WEIGHT_TOTALS_SQL = with_(TXN, COMPLETE, _TOTALS, _WEIGHTED) + """
SELECT label, CAST(count(*) AS BIGINT) AS n, sum(weight_down) AS weight_down_sum, sum(weight_up) AS weight_up_sum
FROM weighted GROUP BY label"""

FILTER_CLASS_SQL = with_(TXN, COMPLETE) + "SELECT txn_id FROM complete WHERE label = 1"

SELECT_FEATURES_SQL = with_(TXN, COMPLETE) + f"SELECT txn_id, {FEATURE_LIST}, label FROM complete"

MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n.lower()}' AS column, CAST(count(*) FILTER (WHERE {_missing_expr(n, t)}) AS BIGINT) AS missing FROM card_txn"
    for n, t in _FIELDS
)

COLUMN_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n.lower()}' AS column, "
    f"CASE WHEN count(*) FILTER (WHERE {_missing_expr(n, t)}) = 0 THEN avg(CAST(\"{n}\" AS DOUBLE)) END AS mean, "
    f"CAST(count(*) AS BIGINT) AS rows FROM card_txn"
    for n, t in _NUMERIC
)

SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{n}' AS column, '{t}' AS data_type, CAST(count(*) AS BIGINT) AS rows FROM card_txn"
    for i, (n, t) in enumerate(_FIELDS)
)

LOWERCASE_COLUMNS_SQL = "SELECT " + ", ".join(f'"{n}" AS {n.lower()}' for n, _ in _FIELDS) + " FROM card_txn"

ROW_ID_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at, txn_id) AS BIGINT) AS row_id, txn_id, ingested_at FROM card_txn"""

_PROFILE_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{n.lower()}' AS column, {i + 1} AS position, '{t}' AS data_type, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {_missing_expr(n, t)}) AS BIGINT) AS missing, "
    + (
        f"CASE WHEN count(*) FILTER (WHERE {_missing_expr(n, t)}) = 0 THEN avg(CAST(\"{n}\" AS DOUBLE)) END AS mean"
        if t in ("bigint", "double")
        else "CAST(NULL AS DOUBLE) AS mean"
    )
    + " FROM card_txn"
    for i, (n, t) in enumerate(_FIELDS)
)

DATA_QUALITY_PROFILE_SQL = _PROFILE_ROWS + """
UNION ALL
SELECT 'class_balance:' || k, NULL, NULL, CAST(count(*) AS BIGINT), NULL, count(*) / sum(count(*)) OVER ()
FROM (SELECT coalesce(CAST(CASE trim(Class, ' ' || chr(9)) WHEN '1' THEN 1 WHEN '0' THEN 0 END AS VARCHAR), 'null') AS k
      FROM card_txn)
GROUP BY k"""

CSV_SCAN_SQL = "SELECT * FROM card_txn"
