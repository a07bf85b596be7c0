WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1), r AS (SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY fetched_at) = 1),
v0 AS (SELECT *, CASE WHEN status = 200 AND octet_length(encode(body)) > 0 THEN TRY_CAST(body AS JSON) END AS j FROM r),
v1 AS (SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') END AS items FROM v0),
v AS (SELECT *, CASE WHEN status <> 200 THEN 'http_error'
            WHEN octet_length(encode(body)) = 0 THEN 'empty_body'
            WHEN j IS NULL THEN 'not_json'
            WHEN items IS NULL THEN 'not_array'
            WHEN coalesce(list_bool_or(list_transform(items, lambda x: json_type(x) <> 'OBJECT')), false) THEN 'not_objects'
            ELSE 'ok' END AS verdict FROM v1),
vv AS (SELECT *, CASE WHEN verdict IN ('ok', 'not_objects') THEN CAST(len(items) AS INTEGER) END AS elements FROM v),
lr AS (SELECT * FROM vv WHERE verdict = 'ok' AND elements > 0
  QUALIFY row_number() OVER (PARTITION BY workspace_id, user_id, ds ORDER BY fetched_at DESC, response_id DESC) = 1),
el AS (SELECT response_id, fetched_at, unnest(items) AS x, generate_subscripts(items, 1) - 1 AS pos FROM lr),
ch AS (SELECT json_extract_string(x, '$.id') AS entry_id, json_extract_string(x, '$.workspaceId') AS workspace_id,
  json_extract_string(x, '$.userId') AS user_id, json_extract_string(x, '$.projectId') AS project_id,
  json_extract_string(x, '$.description') AS description,
  CASE json_type(x, '$.billable') WHEN 'BOOLEAN' THEN CAST(json_extract_string(x, '$.billable') AS BOOLEAN) END AS billable,
  json_extract_string(x, '$.timeInterval.start') AS start_at, json_extract_string(x, '$.timeInterval.end') AS end_at,
  fetched_at AS updated_at, 'api' AS source, response_id, pos FROM el WHERE json_type(x, '$.id') = 'VARCHAR'),
bz AS (SELECT entry_id, workspace_id, user_id, project_id, description, billable, start_at, end_at, landed_at AS updated_at,
  'bronze' AS source, CAST(NULL AS BIGINT) AS response_id, CAST(NULL AS BIGINT) AS pos FROM cur),
c AS (SELECT * FROM bz UNION ALL SELECT * FROM ch)
SELECT entry_id, workspace_id, user_id, project_id, description, billable, start_at, end_at, updated_at, source FROM c
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY updated_at DESC, (source = 'api') DESC, response_id DESC NULLS LAST, pos DESC NULLS LAST) = 1
