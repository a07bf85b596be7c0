WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s, CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM cur)
, k AS (SELECT entry_id, user_id, s, e FROM t WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s),
p AS (SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY s, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM k),
n AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe + INTERVAL 0 SECOND THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY s, entry_id) AS isl FROM p)
SELECT user_id, min(s) AS busy_start, max(e) AS busy_end, count(*) AS entries,
  (epoch_us(max(e)) - epoch_us(min(s))) // 1000000 AS busy_seconds FROM n GROUP BY user_id, isl
