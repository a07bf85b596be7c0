WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s, CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM cur)
, k AS (SELECT entry_id, user_id, s, e FROM t WHERE s IS NOT NULL AND e IS NOT NULL AND e > s),
d AS (SELECT k.*, CAST(g AS DATE) AS day FROM k, generate_series(CAST(CAST(s AS DATE) AS TIMESTAMP), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY) r(g))
SELECT entry_id, user_id, day, greatest(s, CAST(day AS TIMESTAMP)) AS piece_start, least(e, CAST(day + 1 AS TIMESTAMP)) AS piece_end,
  (epoch_us(least(e, CAST(day + 1 AS TIMESTAMP))) - epoch_us(greatest(s, CAST(day AS TIMESTAMP)))) // 1000000 AS seconds FROM d
