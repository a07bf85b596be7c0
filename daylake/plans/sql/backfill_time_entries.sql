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
pick AS (SELECT * FROM vv WHERE verdict = 'ok' AND elements > 0
  QUALIFY row_number() OVER (PARTITION BY workspace_id, user_id, ds ORDER BY fetched_at DESC, response_id DESC) = 1),
el AS (SELECT ds, json_transform(unnest(items), '{"billable":"BOOLEAN","customFieldValues":[{"customFieldId":"VARCHAR","value":"VARCHAR"}],"description":"VARCHAR","hourlyRate":{"amount":"DOUBLE","currency":"VARCHAR"},"id":"VARCHAR","isLocked":"BOOLEAN","kioskId":"VARCHAR","projectId":"VARCHAR","tagIds":["VARCHAR"],"taskId":"VARCHAR","timeInterval":{"duration":"VARCHAR","end":"VARCHAR","start":"VARCHAR"},"type":"VARCHAR","userId":"VARCHAR","workspaceId":"VARCHAR"}') AS e FROM pick)
SELECT e.billable AS billable, e.customFieldValues AS customFieldValues, e.description AS description, e.hourlyRate AS hourlyRate, e.id AS id, e.isLocked AS isLocked, e.kioskId AS kioskId, e.projectId AS projectId, e.tagIds AS tagIds, e.taskId AS taskId, e.timeInterval AS timeInterval, e.type AS type, e.userId AS userId, e.workspaceId AS workspaceId, ds FROM el
