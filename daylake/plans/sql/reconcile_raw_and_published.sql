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
, lr AS (SELECT * FROM vv WHERE verdict = 'ok' AND elements > 0
  QUALIFY row_number() OVER (PARTITION BY workspace_id, user_id, ds ORDER BY fetched_at DESC, response_id DESC) = 1),
li AS (SELECT workspace_id, user_id, ds, list_sort(list_distinct(list(json_extract_string(x, '$.id')) FILTER (WHERE json_type(x, '$.id') = 'VARCHAR'))) AS l
  FROM (SELECT workspace_id, user_id, ds, unnest(items) AS x FROM lr) GROUP BY ALL),
pi AS (SELECT workspace_id, user_id, ds, list_sort(list_distinct(list(entry_id))) AS p FROM time_entries GROUP BY ALL),
j AS (SELECT workspace_id, user_id, ds, coalesce(l, []) AS l, coalesce(p, []) AS p FROM li FULL OUTER JOIN pi USING (workspace_id, user_id, ds))
SELECT workspace_id, user_id, ds, CAST(len(l) AS INTEGER) AS landed_count, CAST(len(p) AS INTEGER) AS published_count,
  list_sort(list_filter(l, lambda x: NOT list_contains(p, x))) AS missing_ids, list_sort(list_filter(p, lambda x: NOT list_contains(l, x))) AS extra_ids
FROM j WHERE len(list_filter(l, lambda x: NOT list_contains(p, x))) > 0 OR len(list_filter(p, lambda x: NOT list_contains(l, x))) > 0
