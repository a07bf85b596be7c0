SELECT workspace_id, workspace_name, time_zone, currency, created_at FROM workspaces
