WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s, CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM cur)
, k AS (SELECT entry_id, user_id, s, e FROM t WHERE s IS NOT NULL AND e IS NOT NULL AND e > s),
pr AS (SELECT a.entry_id, a.user_id, b.entry_id AS oid, greatest(a.s, b.s) AS os, least(a.e, b.e) AS oe FROM k a JOIN k b
  ON a.user_id = b.user_id AND a.entry_id <> b.entry_id AND b.s < a.e AND b.e > a.s),
cnt AS (SELECT entry_id, user_id, count(*) AS overlaps FROM pr GROUP BY ALL),
pm AS (SELECT *, max(oe) OVER (PARTITION BY entry_id ORDER BY os, oe, oid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM pr),
pi AS (SELECT *, sum(CASE WHEN pe IS NULL OR os > pe THEN 1 ELSE 0 END) OVER (PARTITION BY entry_id ORDER BY os, oe, oid ROWS UNBOUNDED PRECEDING) AS isl FROM pm),
un AS (SELECT entry_id, sum(epoch_us(me) - epoch_us(ms)) AS us FROM (SELECT entry_id, isl, min(os) AS ms, max(oe) AS me FROM pi GROUP BY ALL) GROUP BY ALL)
SELECT cnt.entry_id, cnt.user_id, cnt.overlaps, un.us // 1000000 AS overlapped_seconds FROM cnt JOIN un USING (entry_id)
