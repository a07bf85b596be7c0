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
d AS (SELECT * FROM vv WHERE ds = DATE '2025-04-10' AND verdict = 'ok'
  QUALIFY row_number() OVER (PARTITION BY workspace_id, user_id ORDER BY fetched_at DESC, response_id DESC) = 1),
g AS (SELECT * FROM d WHERE elements > 0),
fresh AS (SELECT json_transform(unnest(items), '{"id":"VARCHAR","workspaceId":"VARCHAR","userId":"VARCHAR","projectId":"VARCHAR","taskId":"VARCHAR","description":"VARCHAR","billable":"BOOLEAN","type":"VARCHAR","timeInterval":{"start":"VARCHAR","end":"VARCHAR","duration":"VARCHAR"}}') AS e FROM g)
SELECT entry_id, workspace_id, user_id, project_id, task_id, description, billable, start_at, end_at, duration, entry_type, ds
FROM time_entries t WHERE ds <> DATE '2025-04-10'
  OR NOT EXISTS (SELECT 1 FROM g WHERE g.workspace_id = t.workspace_id AND g.user_id = t.user_id)
UNION ALL
SELECT e.id, e.workspaceId, e.userId, e.projectId, e.taskId, e.description, e.billable, e.timeInterval.start,
  e.timeInterval."end", e.timeInterval.duration, e.type, DATE '2025-04-10' FROM fresh
