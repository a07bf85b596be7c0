WITH t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s,
  CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM time_entries),
h AS (SELECT *, CASE WHEN billable AND s >= TIMESTAMP '2025-03-01' AND s < TIMESTAMP '2025-04-01' AND e >= s THEN epoch_us(e) - epoch_us(s) ELSE 0 END AS us FROM t),
b AS (SELECT entry_id, workspace_id, project_id, us AS old, 0 AS new FROM h WHERE landed_at < TIMESTAMP '2025-04-05'
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1
  UNION ALL SELECT entry_id, workspace_id, project_id, 0, us FROM h QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1),
g AS (SELECT entry_id, workspace_id, project_id, sum(old) AS old, sum(new) AS new FROM b GROUP BY ALL)
SELECT workspace_id, project_id, count(*) FILTER (old <> new) AS changed_entries, sum(old) / 3600000000.0 AS billed_hours, sum(new) / 3600000000.0 AS current_hours
FROM g GROUP BY ALL HAVING count(*) FILTER (old <> new) > 0
