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
, l AS (SELECT *, lead(fetched_at) OVER w AS gone_at FROM vv WHERE verdict = 'ok' WINDOW w AS (PARTITION BY workspace_id, user_id, ds ORDER BY fetched_at, response_id)),
e AS (SELECT l.* EXCLUDE (items, j, body), unnest(items) AS item, unnest(range(len(items))) AS pos FROM l),
t AS (SELECT *, item->>'$.id' AS entry_id, item->>'$.description' AS description FROM e WHERE json_type(item, '$.id') = 'VARCHAR'),
seen AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY workspace_id, user_id, ds, entry_id ORDER BY fetched_at DESC, response_id DESC, pos) = 1)
SELECT s.workspace_id, s.user_id, s.ds, s.entry_id, s.description, s.fetched_at AS last_seen_at, s.gone_at FROM seen s
WHERE s.gone_at IS NOT NULL AND s.entry_id NOT IN (SELECT entry_id FROM seen WHERE gone_at IS NULL)
  AND NOT EXISTS (SELECT 1 FROM l WHERE l.gone_at IS NULL AND l.page_size > 0 AND l.elements >= l.page_size
    AND l.workspace_id = s.workspace_id AND l.user_id = s.user_id AND l.ds = s.ds)
