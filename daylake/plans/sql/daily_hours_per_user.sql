WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s, CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM cur)
SELECT workspace_id, user_id, CAST(s AS DATE) AS day, count(*) AS entries,
  coalesce(sum((CASE WHEN s IS NOT NULL AND e IS NOT NULL AND e >= s THEN (epoch_us(e) - epoch_us(s)) / 3600000000.0 END)), 0.0) AS hours, coalesce(sum(CASE WHEN billable THEN (CASE WHEN s IS NOT NULL AND e IS NOT NULL AND e >= s THEN (epoch_us(e) - epoch_us(s)) / 3600000000.0 END) END), 0.0) AS billable_hours
FROM t WHERE s IS NOT NULL GROUP BY ALL
