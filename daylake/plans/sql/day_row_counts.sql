SELECT ds, count(*) AS entries, count(DISTINCT workspace_id || '/' || user_id) AS owners FROM time_entries GROUP BY ALL
