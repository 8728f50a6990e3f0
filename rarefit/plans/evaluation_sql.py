"""Reference DuckDB SQL for the scoring and evaluation jobs in ``evaluation``."""

from __future__ import annotations

from rarefit.plans.sql_parts import COEF, RANKED, SCORED, TXN, with_

_BASE = with_(TXN, COEF, SCORED)
_RANKED = with_(TXN, COEF, SCORED, RANKED)

LINEAR_SCORE_SQL = _BASE + "SELECT model_tag, txn_id, logit FROM scored"

LOGIT_TO_PROB_SQL = _BASE + "SELECT model_tag, txn_id, logit, exp(logit) AS odds, prob FROM probs WHERE logit IS NOT NULL"

SATURATED_SCORES_SQL = _BASE + "SELECT model_tag, txn_id, logit, prob FROM probs WHERE prob = 0.0 OR prob = 1.0"

SCORE_SUMMARY_SQL = _BASE + """
SELECT model_tag, count(prob) AS scored_rows, avg(prob) AS mean_prob, max(prob) AS max_prob, sum(prob) AS sum_prob
FROM probs GROUP BY model_tag"""

_RATES = """
  CAST(rank AS BIGINT) AS rank, CAST(tp AS BIGINT) AS tp,
  CAST(tp AS DOUBLE) / CAST(p_total AS DOUBLE) AS recall,
  CAST(tp AS DOUBLE) / CAST(rank AS DOUBLE) AS precision,
  CAST(rank - tp AS DOUBLE) / CAST(n_total AS DOUBLE) AS fpr,
  CAST(tp * label AS DOUBLE) / CAST(rank * p_total AS DOUBLE) AS ap_term,
  CAST(tp * (1 - label) AS DOUBLE) / CAST(p_total * n_total AS DOUBLE) AS auc_term"""

PR_CURVE_SQL = _RANKED + f"""
SELECT txn_id, prob, label, rank, tp, recall, precision,
       CAST(label AS DOUBLE) / CAST(p_total AS DOUBLE) AS change_recall, ap_term
FROM (SELECT txn_id, prob, label, p_total, {_RATES} FROM ranked WHERE model_tag = 'fraud_full_v3')"""

ROC_CURVE_SQL = _RANKED + f"""
SELECT model_tag, txn_id, rank, label, CAST(rank - tp AS BIGINT) AS fp, recall AS tpr, fpr, auc_term
FROM (SELECT model_tag, txn_id, label, p_total, n_total, {_RATES} FROM ranked)"""

_SUMMARY = """summary AS (
  SELECT model_tag, count(*) AS rows, CAST(sum(label) AS BIGINT) AS positives, avg(prob) AS mean_prob,
         CASE WHEN sum(label) > 0 THEN sum(CASE WHEN label = 1 THEN CAST(tp AS DOUBLE) / rank END) / sum(label) END
           AS average_precision,
         CASE WHEN sum(label) > 0 AND count(*) > sum(label)
              THEN CAST(sum(CASE WHEN label = 0 THEN tp END) AS DOUBLE)
                   / (CAST(sum(label) AS DOUBLE) * CAST(count(*) - sum(label) AS DOUBLE)) END AS auc
  FROM ranked GROUP BY model_tag
), per_model AS (
  SELECT c.model_tag, CAST(coalesce(s.rows, 0) AS BIGINT) AS rows, coalesce(s.positives, 0) AS positives,
         s.mean_prob, s.average_precision, s.auc
  FROM coef c LEFT JOIN summary s USING (model_tag)
)
"""

AVERAGE_PRECISION_SQL = _RANKED + ", " + _SUMMARY + "SELECT model_tag, rows, positives, average_precision FROM per_model"

ROC_AUC_SQL = _RANKED + ", " + _SUMMARY + "SELECT model_tag, auc FROM per_model"

FIXED_SCORER_EVALUATION_SQL = _RANKED + ", " + _SUMMARY + (
    "SELECT model_tag, rows, positives, mean_prob, average_precision, auc FROM per_model"
)

CURVE_BUCKETS_SQL = _RANKED + """
SELECT txn_id, CAST(rank AS BIGINT) AS rank, CAST(rank % 100 AS INTEGER) AS bucket
FROM ranked WHERE model_tag = 'fraud_full_v3'"""

THINNED_PR_CURVE_SQL = _RANKED + """
SELECT CAST(rank AS BIGINT) AS rank, txn_id, prob,
       CAST(tp AS DOUBLE) / CAST(p_total AS DOUBLE) AS recall, CAST(tp AS DOUBLE) / CAST(rank AS DOUBLE) AS precision
FROM ranked
WHERE model_tag = 'fraud_full_v3' AND (rank % 100 = 0 OR rank = 1 OR rank = p_total + n_total)"""

_TITLE = "rtrim(rtrim(printf('%.4f', round_even({x}, 4)), '0'), '.')"

CHART_SERIES_SQL = _RANKED + ", " + _SUMMARY + f"""
SELECT 'pr' AS chart, r.model_tag AS colour, CAST(r.rank AS BIGINT) AS rank,
       CAST(r.tp AS DOUBLE) / CAST(r.p_total AS DOUBLE) AS x, CAST(r.tp AS DOUBLE) / CAST(r.rank AS DOUBLE) AS y,
       r.model_tag || ': avg precision = ' || {_TITLE.format(x="s.average_precision")} AS title
FROM ranked r JOIN summary s USING (model_tag)
UNION ALL
SELECT 'roc', r.model_tag, CAST(r.rank AS BIGINT),
       CAST(r.rank - r.tp AS DOUBLE) / CAST(r.n_total AS DOUBLE), CAST(r.tp AS DOUBLE) / CAST(r.p_total AS DOUBLE),
       r.model_tag || ': auc = ' || {_TITLE.format(x="s.auc")}
FROM ranked r JOIN summary s USING (model_tag)"""

_LATEST = """latest AS (
  SELECT txn_id, model_tag, score, scored_at, deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id, model_tag ORDER BY scored_at DESC) AS rn,
           count(*) OVER (PARTITION BY txn_id, model_tag) AS deliveries
    FROM (SELECT DISTINCT txn_id, model_tag, score, scored_at FROM txn_scores)
  ) WHERE rn = 1
)"""

LATEST_EXTERNAL_SCORES_SQL = with_(_LATEST) + "SELECT txn_id, model_tag, score, scored_at, CAST(deliveries AS BIGINT) AS deliveries FROM latest"

MISSING_SCORES_SQL = """
SELECT DISTINCT txn_id, model_tag, scored_at, CASE WHEN score IS NULL THEN 'null' ELSE 'nan' END AS state
FROM txn_scores WHERE score IS NULL OR lower(CAST(score AS VARCHAR)) LIKE '%nan'"""

_EXT_RANKED = with_(TXN, _LATEST) + """, ext AS (
  SELECT l.model_tag, l.txn_id, l.score, t.label
  FROM latest l JOIN txn t USING (txn_id)
  WHERE l.score IS NOT NULL AND NOT lower(CAST(l.score AS VARCHAR)) LIKE '%nan' AND t.label IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_tag ORDER BY score DESC, txn_id) AS rank,
         sum(label) OVER (PARTITION BY model_tag ORDER BY score DESC, txn_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(label) OVER (PARTITION BY model_tag) AS p_total,
         count(*) OVER (PARTITION BY model_tag) - sum(label) OVER (PARTITION BY model_tag) AS n_total
  FROM ext
)
"""

EXTERNAL_SCORE_CURVE_SQL = _EXT_RANKED + """
SELECT model_tag, txn_id, score, label, CAST(rank AS BIGINT) AS rank, CAST(tp AS BIGINT) AS tp,
       CASE WHEN p_total > 0 THEN CAST(tp AS DOUBLE) / CAST(p_total AS DOUBLE) END AS recall,
       CAST(tp AS DOUBLE) / CAST(rank AS DOUBLE) AS precision,
       CASE WHEN n_total > 0 THEN CAST(rank - tp AS DOUBLE) / CAST(n_total AS DOUBLE) END AS fpr
FROM ranked"""

EXTERNAL_SCORE_EVALUATION_SQL = _EXT_RANKED + """
SELECT model_tag, CAST(count(*) AS BIGINT) AS rows, CAST(sum(label) AS BIGINT) AS positives,
       CASE WHEN sum(label) > 0 THEN sum(CASE WHEN label = 1 THEN CAST(tp AS DOUBLE) / rank END) / sum(label) END
         AS average_precision,
       CASE WHEN sum(label) > 0 AND count(*) > sum(label)
            THEN CAST(sum(CASE WHEN label = 0 THEN tp END) AS DOUBLE)
                 / (CAST(sum(label) AS DOUBLE) * CAST(count(*) - sum(label) AS DOUBLE)) END AS auc
FROM ranked GROUP BY model_tag"""
