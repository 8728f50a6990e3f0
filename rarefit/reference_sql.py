"""Registry of the reference DuckDB SQL, keyed by query name.

Each statement runs over views named after the delivered tables and states,
without Spark, what the query of the same name returns."""

from rarefit.plans import dependence_sql as d
from rarefit.plans import evaluation_sql as e
from rarefit.plans import ingest_sql as i
from rarefit.plans import profiling_sql as p
from rarefit.plans import strategies_sql as s

ORACLE_SQL: dict[str, str] = {
    "linear_score": e.LINEAR_SCORE_SQL,
    "logit_to_prob": e.LOGIT_TO_PROB_SQL,
    "saturated_scores": e.SATURATED_SCORES_SQL,
    "score_summary": e.SCORE_SUMMARY_SQL,
    "pr_curve": e.PR_CURVE_SQL,
    "roc_curve": e.ROC_CURVE_SQL,
    "average_precision": e.AVERAGE_PRECISION_SQL,
    "roc_auc": e.ROC_AUC_SQL,
    "fixed_scorer_evaluation": e.FIXED_SCORER_EVALUATION_SQL,
    "curve_buckets": e.CURVE_BUCKETS_SQL,
    "thinned_pr_curve": e.THINNED_PR_CURVE_SQL,
    "chart_series": e.CHART_SERIES_SQL,
    "latest_external_scores": e.LATEST_EXTERNAL_SCORES_SQL,
    "missing_scores": e.MISSING_SCORES_SQL,
    "external_score_curve": e.EXTERNAL_SCORE_CURVE_SQL,
    "external_score_evaluation": e.EXTERNAL_SCORE_EVALUATION_SQL,
    "sample_with_replacement": s.SAMPLE_WITH_REPLACEMENT_SQL,
    "sample_without_replacement": s.SAMPLE_WITHOUT_REPLACEMENT_SQL,
    "oversample": s.OVERSAMPLE_SQL,
    "undersample": s.UNDERSAMPLE_SQL,
    "minority_knn": s.MINORITY_KNN_SQL,
    "smote_synthetic": s.SMOTE_SYNTHETIC_SQL,
    "smote": s.SMOTE_SQL,
    "resample_class_counts": s.RESAMPLE_CLASS_COUNTS_SQL,
    "feature_grid": d.FEATURE_GRID_SQL,
    "pd_curve": d.PD_CURVE_SQL,
    "pd_all_features": d.PD_ALL_FEATURES_SQL,
    "pd_point": d.PD_POINT_SQL,
    "csv_ingest_validate": i.CSV_INGEST_VALIDATE_SQL,
    "stream_score_transactions": None,
}
ORACLE_SQL = {k: v for k, v in ORACLE_SQL.items() if v is not None}
