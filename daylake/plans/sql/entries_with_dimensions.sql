WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1)
SELECT c.entry_id, c.user_id, c.project_id, c.workspace_id, m.user_name, m.status AS member_status, p.project_name, p.client_name, w.workspace_name
FROM cur c LEFT JOIN members m ON m.user_id = c.user_id LEFT JOIN projects p ON p.project_id = c.project_id
LEFT JOIN workspaces w ON w.workspace_id = c.workspace_id
