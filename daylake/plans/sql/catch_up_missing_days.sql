WITH r AS (SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY fetched_at) = 1),
v0 AS (SELECT *, CASE WHEN status = 200 AND octet_length(encode(body)) > 0 THEN TRY_CAST(body AS JSON) END AS j FROM r),
v1 AS (SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') END AS items FROM v0),
v AS (SELECT *, CASE WHEN status <> 200 THEN 'http_error'
            WHEN octet_length(encode(body)) = 0 THEN 'empty_body'
            WHEN j IS NULL THEN 'not_json'
            WHEN items IS NULL THEN 'not_array'
            WHEN coalesce(list_bool_or(list_transform(items, lambda x: json_type(x) <> 'OBJECT')), false) THEN 'not_objects'
            ELSE 'ok' END AS verdict FROM v1),
vv AS (SELECT *, CASE WHEN verdict IN ('ok', 'not_objects') THEN CAST(len(items) AS INTEGER) END AS elements FROM v)
, o AS (SELECT DISTINCT workspace_id, user_id FROM members),
g AS (SELECT o.*, CAST(d AS DATE) AS ds FROM o, generate_series(DATE '2025-03-01', DATE '2025-04-29', INTERVAL 1 DAY) s(d))
SELECT g.* FROM g WHERE NOT EXISTS (SELECT 1 FROM vv WHERE vv.verdict IN ('ok', 'not_objects') AND vv.workspace_id = g.workspace_id
  AND vv.user_id = g.user_id AND vv.ds = g.ds)
