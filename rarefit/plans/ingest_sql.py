"""Reference DuckDB SQL for ``csv_ingest_validate``: the typed valid lines."""

from __future__ import annotations

from rarefit import FEATURES

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_FIELDS = (
    "list_transform(string_split(regexp_replace(line, '\\r$', ''), ','), "
    "lambda x: CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '\"') AND ends_with(trim(x), '\"') "
    "THEN substr(trim(x), 2, length(trim(x)) - 2) ELSE trim(x) END)"
)

CSV_INGEST_VALIDATE_SQL = f"""
WITH parsed AS (
  SELECT file_name, line_no, line, {_FIELDS} AS f FROM txn_lines
), judged AS (
  SELECT *,
         trim(regexp_replace(line, '\\r$', ''), ' ' || chr(9)) = '' OR lower(f[1]) = 'time' AS skipped,
         len(f) = {len(FEATURES) + 1}
           AND len(list_filter(f[1:{len(FEATURES)}], lambda x: NOT (regexp_matches(x, '{_NUMBER}') OR x = 'NA'))) = 0
           AND f[{len(FEATURES) + 1}] IN ('0', '1') AS ok
  FROM parsed
)
SELECT file_name, line_no,
       {", ".join(f"CASE WHEN f[{i + 1}] = 'NA' THEN NULL ELSE CAST(f[{i + 1}] AS DOUBLE) END AS {name}" for i, name in enumerate(FEATURES))},
       CAST(f[{len(FEATURES) + 1}] AS INTEGER) AS class
FROM judged WHERE NOT skipped AND ok"""
