WITH r AS (SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY fetched_at) = 1),
v0 AS (SELECT *, CASE WHEN status = 200 AND octet_length(encode(body)) > 0 THEN TRY_CAST(body AS JSON) END AS j FROM r),
v1 AS (SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') END AS items FROM v0),
v AS (SELECT *, CASE WHEN status <> 200 THEN 'http_error'
            WHEN octet_length(encode(body)) = 0 THEN 'empty_body'
            WHEN j IS NULL THEN 'not_json'
            WHEN items IS NULL THEN 'not_array'
            WHEN coalesce(list_bool_or(list_transform(items, lambda x: json_type(x) <> 'OBJECT')), false) THEN 'not_objects'
            ELSE 'ok' END AS verdict FROM v1),
vv AS (SELECT *, CASE WHEN verdict IN ('ok', 'not_objects') THEN CAST(len(items) AS INTEGER) END AS elements FROM v),
pick AS (SELECT * FROM (SELECT * FROM vv WHERE verdict = 'ok'
  QUALIFY row_number() OVER (PARTITION BY workspace_id, user_id, ds ORDER BY fetched_at DESC, response_id DESC) = 1)
  WHERE elements > 0),
el AS (SELECT ds, json_transform(unnest(items), '{"id":"VARCHAR","userId":"VARCHAR","description":"VARCHAR","billable":"BOOLEAN","timeInterval":{"start":"VARCHAR","end":"VARCHAR","duration":"VARCHAR"},"tagIds":["VARCHAR"],"hourlyRate":{"amount":"DOUBLE","currency":"VARCHAR"}}') AS e FROM pick)
SELECT e.id AS id, e.userId AS userId, e.description AS description, e.billable AS billable, e.timeInterval AS timeInterval,
  e.tagIds AS tagIds, e.hourlyRate AS hourlyRate, ds FROM el
