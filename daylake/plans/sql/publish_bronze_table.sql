SELECT entry_id, workspace_id, user_id, project_id, task_id, description, billable, start_at, end_at, duration, tag_ids, hourly_rate, is_locked, entry_type, custom_fields, ds, landed_at FROM time_entries
