WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), t AS (SELECT *, CASE WHEN regexp_matches(start_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(start_at, 'Z') AS TIMESTAMP) END AS s, CASE WHEN regexp_matches(end_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN TRY_CAST(rtrim(end_at, 'Z') AS TIMESTAMP) END AS e FROM cur)
, d AS (SELECT user_id, CAST(s AS DATE) AS day, sum((CASE WHEN s IS NOT NULL AND e IS NOT NULL AND e >= s THEN (epoch_us(e) - epoch_us(s)) / 3600000000.0 END)) AS hours FROM t WHERE (CASE WHEN s IS NOT NULL AND e IS NOT NULL AND e >= s THEN (epoch_us(e) - epoch_us(s)) / 3600000000.0 END) IS NOT NULL GROUP BY ALL),
st AS (SELECT user_id, avg(hours) AS m, stddev_pop(hours) AS sd, count(*) AS n FROM d GROUP BY ALL)
SELECT d.user_id, d.day, d.hours, st.m AS mean_hours, (d.hours - st.m) / st.sd AS z FROM d JOIN st USING (user_id)
WHERE st.n >= 5 AND st.sd > 0 AND abs(d.hours - st.m) / st.sd > 3
