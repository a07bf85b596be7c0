WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1)
SELECT DISTINCT * FROM (
  SELECT entry_id, 'user' AS ref_type, user_id AS ref_value FROM cur WHERE user_id NOT IN (SELECT user_id FROM members)
  UNION ALL SELECT entry_id, 'project', project_id FROM cur WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM projects)
  UNION ALL SELECT entry_id, 'workspace', workspace_id FROM cur WHERE workspace_id NOT IN (SELECT workspace_id FROM workspaces)
  UNION ALL SELECT entry_id, 'tag', tag FROM (SELECT entry_id, unnest(tag_ids) AS tag FROM cur) WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag_id FROM tags))
