WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s, CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM cur)
, b AS (SELECT t.workspace_id, (epoch_us(e) - epoch_us(s)) / 3600000000.0 AS h, coalesce(t.hourly_rate, p.hourly_rate) AS rate
  FROM t LEFT JOIN projects p ON p.project_id = t.project_id
  WHERE t.billable AND s IS NOT NULL AND e IS NOT NULL AND e >= s)
SELECT workspace_id, upper(trim(rate.currency)) AS currency, count(*) AS entries, coalesce(sum(h), 0.0) AS billable_hours,
  sum(h * rate.amount / 100.0) AS amount FROM b GROUP BY ALL
