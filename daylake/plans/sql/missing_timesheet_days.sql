WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s, CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM cur)
, a AS (SELECT DISTINCT user_id, workspace_id FROM members WHERE lower(trim(status)) = 'active'),
g AS (SELECT a.user_id, a.workspace_id, CAST(d AS DATE) AS day FROM a, generate_series(DATE '2025-03-01', DATE '2025-04-29', INTERVAL 1 DAY) s(d)
  WHERE isodow(d) <= 5)
SELECT g.* FROM g WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = g.user_id AND CAST(t.s AS DATE) = g.day)
