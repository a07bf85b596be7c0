WITH d AS (SELECT DISTINCT entry_id, ds, landed_at, start_at FROM time_entries),
x AS (SELECT *, CAST(CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS DATE) AS start_day FROM d)
SELECT entry_id, ds, landed_at, start_day, CAST(ds - start_day AS INTEGER) AS days_late FROM x WHERE start_day IS NOT NULL AND ds > start_day
