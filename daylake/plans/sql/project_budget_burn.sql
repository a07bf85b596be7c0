WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s, CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM cur)
, l AS (SELECT project_id, sum(coalesce((CASE WHEN s IS NOT NULL AND e IS NOT NULL AND e >= s THEN (epoch_us(e) - epoch_us(s)) / 3600000000.0 END), 0.0)) AS logged FROM t WHERE project_id IS NOT NULL GROUP BY ALL)
SELECT p.project_id, p.estimate_hours, coalesce(l.logged, 0.0) AS logged_hours,
  coalesce(l.logged, 0.0) / p.estimate_hours AS burn, coalesce(l.logged, 0.0) / p.estimate_hours > 1 AS over_budget
FROM projects p LEFT JOIN l ON l.project_id = p.project_id WHERE p.estimate_hours IS NOT NULL AND p.estimate_hours > 0
