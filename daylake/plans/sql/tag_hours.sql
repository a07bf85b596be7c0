WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s, CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM cur)
, x AS (SELECT DISTINCT entry_id, coalesce((CASE WHEN s IS NOT NULL AND e IS NOT NULL AND e >= s THEN (epoch_us(e) - epoch_us(s)) / 3600000000.0 END), 0.0) AS h, unnest(tag_ids) AS tag_id FROM t),
y AS (SELECT DISTINCT g.workspace_id, lower(trim(g.tag_name)) AS tag, x.entry_id, x.h FROM x JOIN tags g ON g.tag_id = x.tag_id)
SELECT workspace_id, tag, count(*) AS entries, coalesce(sum(h), 0.0) AS hours FROM y GROUP BY ALL
