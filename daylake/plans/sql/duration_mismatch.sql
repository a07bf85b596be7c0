WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s, CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM cur)
, m AS (SELECT entry_id, duration, CASE WHEN regexp_matches(duration, '^PT(\d+H)?(\d+M)?(\d+S)?$') AND duration <> 'PT' THEN
      coalesce(TRY_CAST(regexp_extract(duration, '(\d+)H', 1) AS BIGINT), 0) * 3600
    + coalesce(TRY_CAST(regexp_extract(duration, '(\d+)M', 1) AS BIGINT), 0) * 60
    + coalesce(TRY_CAST(regexp_extract(duration, '(\d+)S', 1) AS BIGINT), 0) END AS duration_seconds, ((epoch_us(e) - epoch_us(s)) // 1000000) AS elapsed_seconds FROM t)
SELECT *, duration_seconds - elapsed_seconds AS difference FROM m
WHERE duration_seconds IS NOT NULL AND elapsed_seconds IS NOT NULL AND duration_seconds <> elapsed_seconds
