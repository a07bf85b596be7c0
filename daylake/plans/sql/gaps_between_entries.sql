WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s, CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM cur)
, k AS (SELECT entry_id, user_id, s, e, CAST(s AS DATE) AS day FROM t WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s),
l AS (SELECT *, lead(s) OVER w AS ns, lead(entry_id) OVER w AS nid FROM k WINDOW w AS (PARTITION BY user_id, day ORDER BY s, entry_id))
SELECT user_id, day, entry_id AS after_entry_id, nid AS before_entry_id, (epoch_us(ns) - epoch_us(e)) // 1000000 AS gap_seconds
FROM l WHERE ns IS NOT NULL AND (epoch_us(ns) - epoch_us(e)) // 1000000 > 0
