WITH o AS (SELECT DISTINCT workspace_id, user_id FROM members),
g AS (SELECT o.*, CAST(d AS DATE) AS ds FROM o, generate_series(DATE '2025-03-01', DATE '2025-04-29', INTERVAL 1 DAY) s(d)),
w AS (SELECT *, strftime(ds, '%Y-%m-%dT%H:%M:%SZ') AS window_start, strftime(ds + 1, '%Y-%m-%dT%H:%M:%SZ') AS window_end FROM g)
SELECT workspace_id, user_id, ds, window_start, window_end, 1000 AS page_size,
  'https://api.timetrack.example/v1/workspaces/' || workspace_id || '/user/' || user_id || '/time-entries?start='
  || replace(window_start, ':', '%3A') || '&end=' || replace(window_end, ':', '%3A') || '&page-size=1000' AS url
FROM w
