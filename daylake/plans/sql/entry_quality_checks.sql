WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s, CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM cur)
, c AS (SELECT entry_id, user_id, list_sort(list_filter([
  CASE WHEN s IS NULL THEN 'bad_start' END,
  CASE WHEN end_at IS NULL THEN 'running' END,
  CASE WHEN end_at IS NOT NULL AND e IS NULL THEN 'bad_end' END,
  CASE WHEN e < s THEN 'end_before_start' END,
  CASE WHEN epoch_us(e) - epoch_us(s) > 86400000000 THEN 'over_24h' END,
  CASE WHEN CASE WHEN regexp_matches(duration, '^PT(\d+H)?(\d+M)?(\d+S)?$') AND duration <> 'PT' THEN
      coalesce(TRY_CAST(regexp_extract(duration, '(\d+)H', 1) AS BIGINT), 0) * 3600
    + coalesce(TRY_CAST(regexp_extract(duration, '(\d+)M', 1) AS BIGINT), 0) * 60
    + coalesce(TRY_CAST(regexp_extract(duration, '(\d+)S', 1) AS BIGINT), 0) END <> ((epoch_us(e) - epoch_us(s)) // 1000000) THEN 'duration_mismatch' END,
  CASE WHEN project_id IS NULL THEN 'no_project' END,
  CASE WHEN user_id NOT IN (SELECT user_id FROM members) THEN 'unknown_user' END,
  CASE WHEN project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM projects) THEN 'unknown_project' END
  ], lambda x: x IS NOT NULL)) AS issues FROM t)
SELECT * FROM c WHERE len(issues) > 0
