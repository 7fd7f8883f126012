"""Reference SQL (DuckDB dialect) for the landing-file queries, used by the
tests: which listed ``*.json`` files are not readable match documents."""

from __future__ import annotations

INGEST_QUARANTINE_SQL = r"""
SELECT DISTINCT path, CAST(modification_time AS TIMESTAMP) AS modification_time,
  regexp_extract(path, '([^/]+)\.json$', 1) AS match_id, CAST(octet_length(content) AS BIGINT) AS length,
  CASE WHEN NOT coalesce(json_valid(decode(content)), false) OR json_type(decode(content)) <> 'OBJECT' THEN 'malformed_json'
       WHEN json_array_length(decode(content), '$.info.dates') = 0 THEN 'empty_dates' END AS reason
FROM match_files
WHERE path LIKE '%.json'
  AND (NOT coalesce(json_valid(decode(content)), false) OR json_type(decode(content)) <> 'OBJECT'
       OR json_array_length(decode(content), '$.info.dates') = 0)"""
