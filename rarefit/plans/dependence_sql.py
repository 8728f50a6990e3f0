"""Reference DuckDB SQL for the partial-dependence jobs of the fixed full
scorer in ``dependence``: every grid point rescored row by row, with exact
interpolated quantiles (``quantile_cont``)."""

from __future__ import annotations

from rarefit import FEATURES
from rarefit.plans.sql_parts import COEF, FEATURES_WHERE, TXN, with_

_ROWS = f"""rows_ AS (SELECT * FROM txn WHERE {FEATURES_WHERE})"""

_STATS = "stats AS (SELECT " + ", ".join(
    f"avg({f}) AS m_{f}, coalesce(stddev_samp({f}), 0.0) AS s_{f}" for f in FEATURES
) + " FROM rows_)"


def _grid(length: int, features) -> str:
    parts = [
        f"SELECT '{f}' AS var_name, CAST(i.range AS INTEGER) AS grid_index, m_{f} AS mean, s_{f} AS sd, "
        f"(m_{f} - 1.96 * s_{f}) + i.range * (3.92 * s_{f} / {length - 1}) AS var_value "
        f"FROM stats, range({length}) i"
        for f in features
    ]
    return "grid AS (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _overwritten_logit(var: str, value: str) -> str:
    terms = "".join(
        f" + CASE WHEN c.b_{f} IS NULL THEN 0.0 ELSE c.b_{f} * (CASE WHEN {var} = '{f}' THEN {value} ELSE r.{f} END) END"
        for f in FEATURES
    )
    return "c.b0" + terms


def _pd(length: int, features) -> str:
    return with_(TXN, COEF, _ROWS, _STATS, _grid(length, features)) + f""", points AS (
  SELECT g.var_name, g.grid_index, g.var_value,
         1.0 / (1.0 + exp(-({_overwritten_logit("g.var_name", "g.var_value")}))) AS prob
  FROM rows_ r CROSS JOIN grid g CROSS JOIN (SELECT * FROM coef WHERE model_tag = 'fraud_full_v3') c
)
SELECT var_name, grid_index, var_value, avg(prob) AS mean_prob,
       quantile_cont(prob, 0.025) AS lower, quantile_cont(prob, 0.975) AS upper
FROM points GROUP BY var_name, grid_index, var_value"""


FEATURE_GRID_SQL = with_(TXN, _ROWS, _STATS, _grid(10, FEATURES)) + "SELECT var_name, grid_index, mean, sd, var_value FROM grid"

PD_CURVE_SQL = _pd(100, ["time"])

PD_ALL_FEATURES_SQL = _pd(10, FEATURES)

PD_POINT_SQL = with_(TXN, COEF, _ROWS) + f""", points AS (
  SELECT 1.0 / (1.0 + exp(-({_overwritten_logit("'time'", "86400.0")}))) AS prob
  FROM rows_ r CROSS JOIN (SELECT * FROM coef WHERE model_tag = 'fraud_full_v3') c
)
SELECT CAST(count(*) AS BIGINT) AS rows, avg(prob) AS mean_prob,
       quantile_cont(prob, 0.025) AS lower, quantile_cont(prob, 0.975) AS upper
FROM points"""
