WITH d AS (SELECT DISTINCT entry_id, start_at FROM time_entries), x AS (SELECT *, CAST(CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS DATE) AS utc_day FROM d)
SELECT entry_id, start_at, utc_day, strftime(utc_day, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
  strftime(utc_day + 1, '%Y-%m-%dT%H:%M:%SZ') AS window_end, strftime(utc_day, '%Y-%m-%d') AS day_key FROM x
