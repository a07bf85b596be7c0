WITH o AS (SELECT workspace_id, user_id FROM time_entries GROUP BY ALL ORDER BY count(*) DESC, workspace_id, user_id LIMIT 1)
SELECT entry_id, t.workspace_id, t.user_id, start_at, ds, landed_at FROM time_entries t JOIN o USING (workspace_id, user_id)
