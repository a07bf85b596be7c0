SELECT entry_id, user_id, description, ds, landed_at FROM time_entries
