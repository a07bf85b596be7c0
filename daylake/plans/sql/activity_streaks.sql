WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s, CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM cur)
, d AS (SELECT DISTINCT user_id, CAST(s AS DATE) AS d FROM t WHERE s IS NOT NULL),
g AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS grp FROM d)
SELECT user_id, min(d) AS streak_start, max(d) AS streak_end, CAST(max(d) - min(d) + 1 AS INTEGER) AS days FROM g GROUP BY user_id, grp
