"""Pieces of DuckDB SQL shared by the reference SQL of the jobs.

The reference SQL states, without Spark, what a job returns.  It runs over
views named after the delivered tables (``card_txn``, ``scorer_terms``,
``txn_scores``, ``txn_lines``).  Scores are summed in the same order as the
Spark expressions (intercept first, then time, v1..v28, amount; a feature
without a term adds exactly 0.0), so both sides produce the same doubles.
"""

from __future__ import annotations

from rarefit import FEATURES

FEATURE_LIST = ", ".join(FEATURES)


def nan_sql(x: str) -> str:
    """NaN test for DuckDB.  Its text form is used because ``isnan`` can miss
    NaN values read from Parquet once filters apply."""
    return f"lower(CAST({x} AS VARCHAR)) LIKE '%nan'"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {nan_sql(x)})"


def hash_sql(seed: str, key: str) -> str:
    """H(seed, key) in DuckDB: first 13 hex digits of md5(seed:key) as an integer."""
    return f"CAST('0x' || substr(md5('{seed}:' || {key}), 1, 13) AS BIGINT)"


LABEL = "CASE trim(Class, ' ' || chr(9)) WHEN '1' THEN 1 WHEN '0' THEN 0 END"

# Distinct transactions with lower-case names and the 0/1 label.
TXN = f"""txn AS (
  SELECT txn_id, {", ".join(f'"{raw}" AS {low}' for raw, low in zip(["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"], FEATURES))},
         Class AS class_raw, {LABEL} AS label, ingested_at
  FROM (SELECT DISTINCT ON (txn_id) * FROM card_txn)
)"""

COMPLETE_WHERE = "label IS NOT NULL AND " + " AND ".join(f"NOT {_missing(f)}" for f in FEATURES)
FEATURES_WHERE = " AND ".join(f"NOT {_missing(f)}" for f in FEATURES)

COMPLETE = f"""complete AS (
  SELECT txn_id, {FEATURE_LIST}, label FROM txn WHERE {COMPLETE_WHERE}
)"""

_PIVOT = ",\n         ".join(f"max(CASE WHEN lower(term) = '{f}' THEN value END) AS b_{f}" for f in FEATURES)

COEF = f"""coef AS (
  SELECT model_tag,
         coalesce(max(CASE WHEN lower(term) = '(intercept)' THEN value END), 0.0) AS b0,
         {_PIVOT}
  FROM (SELECT DISTINCT model_tag, term, value FROM scorer_terms)
  GROUP BY model_tag
)"""

_SUM = "b0" + "".join(f" + CASE WHEN b_{f} IS NULL THEN 0.0 ELSE b_{f} * t.{f} END" for f in FEATURES)
_USED_MISSING = " OR ".join(f"(b_{f} IS NOT NULL AND {_missing('t.' + f)})" for f in FEATURES)

# One row per (scorer, distinct transaction): logit and prob.
SCORED = f"""scored AS (
  SELECT c.model_tag, t.txn_id, t.label, t.ingested_at,
         CASE WHEN {_USED_MISSING} THEN NULL ELSE {_SUM} END AS logit
  FROM txn t CROSS JOIN coef c
), probs AS (
  SELECT *, 1.0 / (1.0 + exp(-logit)) AS prob FROM scored
)"""

# Ranked fixed-scorer rows with P and N per model.
RANKED = """ranked AS (
  SELECT model_tag, txn_id, prob, label,
         row_number() OVER (PARTITION BY model_tag ORDER BY prob DESC, txn_id) AS rank,
         sum(label) OVER (PARTITION BY model_tag ORDER BY prob DESC, txn_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(label) OVER (PARTITION BY model_tag) AS p_total,
         count(*) OVER (PARTITION BY model_tag) - sum(label) OVER (PARTITION BY model_tag) AS n_total
  FROM probs WHERE label IS NOT NULL AND prob IS NOT NULL
)"""


def with_(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"
