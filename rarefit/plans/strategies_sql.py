"""Reference DuckDB SQL for the resampling and SMOTE jobs in ``strategies``.

Fitted models have no SQL here; their tests solve the fit with NumPy."""

from __future__ import annotations

from rarefit import FEATURES
from rarefit.plans.sql_parts import COMPLETE, FEATURE_LIST, TXN, hash_sql, with_

_TOTALS = """totals AS (
  SELECT CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS p, CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n
  FROM complete
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY txn_id) - 1 AS pos_index FROM complete WHERE label = 1
), draws AS (
  SELECT r.range AS draw, """ + hash_sql("over", "CAST(r.range AS VARCHAR)") + """ % t.p AS pos_index
  FROM totals t, range((SELECT n FROM totals)) r
  WHERE t.p > 0
), chosen AS (
  SELECT txn_id, """ + hash_sql("under", "CAST(txn_id AS VARCHAR)") + """ AS draw_hash
  FROM complete WHERE label = 0
  QUALIFY row_number() OVER (ORDER BY draw_hash, txn_id) <= (SELECT least(p, n) FROM totals)
)"""

_BASE = with_(TXN, COMPLETE, _TOTALS)

SAMPLE_WITH_REPLACEMENT_SQL = _BASE + "SELECT d.draw, p.txn_id FROM draws d JOIN numbered p USING (pos_index)"

SAMPLE_WITHOUT_REPLACEMENT_SQL = _BASE + "SELECT txn_id, draw_hash FROM chosen"

OVERSAMPLE_SQL = _BASE + f"""
SELECT txn_id, CAST(NULL AS BIGINT) AS draw, {FEATURE_LIST}, label FROM complete WHERE label = 0
UNION ALL
SELECT p.txn_id, d.draw, {", ".join("p." + f for f in FEATURES)}, p.label FROM draws d JOIN numbered p USING (pos_index)"""

UNDERSAMPLE_SQL = _BASE + f"""
SELECT txn_id, {FEATURE_LIST}, label FROM complete WHERE label = 1
UNION ALL
SELECT c.txn_id, {", ".join("c." + f for f in FEATURES)}, c.label FROM complete c JOIN chosen USING (txn_id)"""

_DIST = "sqrt(" + " + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in FEATURES) + ")"

_KNN = f"""knn AS (
  SELECT a.txn_id, b.txn_id AS neighbour_id, {_DIST} AS distance,
         row_number() OVER (PARTITION BY a.txn_id ORDER BY {_DIST}, b.txn_id) AS rank
  FROM complete a JOIN complete b ON a.label = 1 AND b.label = 1 AND a.txn_id <> b.txn_id
  QUALIFY rank <= 5
)"""

MINORITY_KNN_SQL = with_(TXN, COMPLETE, _KNN) + "SELECT txn_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance FROM knn"

_SYN = with_(TXN, COMPLETE, _KNN) + f""", copies AS (
  SELECT c.*, r.range AS copy
  FROM complete c,
       range((SELECT greatest(0, (count(*) FILTER (WHERE label = 0) - count(*) FILTER (WHERE label = 1))
                     // count(*) FILTER (WHERE label = 1)) FROM complete)) r
  WHERE c.label = 1
), picked AS (
  SELECT x.*, {hash_sql("nbr", "CAST(x.txn_id AS VARCHAR) || ':' || CAST(x.copy AS VARCHAR)")} % 5 + 1 AS pick,
         CAST({hash_sql("gap", "CAST(x.txn_id AS VARCHAR) || ':' || CAST(x.copy AS VARCHAR)")} AS DOUBLE)
           / 4503599627370496.0 AS gap
  FROM copies x
), synthetic AS (
  SELECT x.txn_id AS source_id, CAST(x.copy AS INTEGER) AS copy, k.neighbour_id, x.gap,
         {", ".join(f"x.{f} + x.gap * (q.{f} - x.{f}) AS {f}" for f in FEATURES)}, 1 AS label
  FROM picked x JOIN knn k ON k.txn_id = x.txn_id AND k.rank = x.pick
       JOIN complete q ON q.txn_id = k.neighbour_id
)
"""

SMOTE_SYNTHETIC_SQL = _SYN + f"SELECT source_id, copy, neighbour_id, gap, {FEATURE_LIST}, label FROM synthetic"

SMOTE_SQL = _SYN + f"""
SELECT txn_id, CAST(NULL AS INTEGER) AS copy, false AS is_synthetic, {FEATURE_LIST}, label FROM complete
UNION ALL
SELECT source_id, copy, true, {FEATURE_LIST}, label FROM synthetic"""

RESAMPLE_CLASS_COUNTS_SQL = with_(TXN, COMPLETE) + """, t AS (
  SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM complete
), per_label AS (
  SELECT 1 AS label, p AS k, n AS other FROM t UNION ALL SELECT 0, n, p FROM t
)
SELECT type, label, CAST(n AS BIGINT) AS n, weight_sum FROM (
  SELECT 'base' AS type, label, k AS n, CAST(k AS DOUBLE) AS weight_sum FROM per_label
  UNION ALL SELECT 'weight_down', label, k, CASE WHEN label = 0 THEN k * (CAST(other AS DOUBLE) / k) ELSE k END FROM per_label
  UNION ALL SELECT 'weight_up', label, k, CASE WHEN label = 1 THEN k * (CAST(other AS DOUBLE) / k) ELSE k END FROM per_label
  UNION ALL SELECT 'oversample', label, CASE WHEN (SELECT p FROM t) > 0 THEN (SELECT n FROM t) ELSE 0 END,
                   CAST(CASE WHEN (SELECT p FROM t) > 0 THEN (SELECT n FROM t) ELSE 0 END AS DOUBLE) FROM per_label
  UNION ALL SELECT 'undersample', label, CASE WHEN label = 1 THEN k ELSE least(k, other) END,
                   CAST(CASE WHEN label = 1 THEN k ELSE least(k, other) END AS DOUBLE) FROM per_label
  UNION ALL SELECT 'smote', label,
                   CASE WHEN label = 1 THEN k + k * greatest(0, (other - k) // k) ELSE k END,
                   CAST(CASE WHEN label = 1 THEN k + k * greatest(0, (other - k) // k) ELSE k END AS DOUBLE)
            FROM per_label
) WHERE n > 0"""
