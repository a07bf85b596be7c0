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
, o AS (SELECT *, row_number() OVER (PARTITION BY workspace_id, user_id, ds ORDER BY fetched_at DESC, response_id DESC) AS rk FROM vv),
lastv AS (SELECT workspace_id, user_id, ds, verdict AS last_verdict FROM o WHERE rk = 1),
cnt AS (SELECT workspace_id, user_id, ds, count(*) AS responses FROM vv GROUP BY ALL),
pub AS (SELECT workspace_id, user_id, ds, response_id, elements, page_size FROM vv WHERE verdict = 'ok' AND elements > 0
  QUALIFY row_number() OVER (PARTITION BY workspace_id, user_id, ds ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT cnt.workspace_id, cnt.user_id, cnt.ds, cnt.responses, lastv.last_verdict, pub.response_id AS published_response_id,
  coalesce(pub.elements, 0) AS published_rows, CASE WHEN pub.page_size IS NOT NULL AND pub.elements IS NOT NULL THEN pub.elements >= pub.page_size END AS page_full
FROM cnt JOIN lastv USING (workspace_id, user_id, ds) LEFT JOIN pub USING (workspace_id, user_id, ds)
