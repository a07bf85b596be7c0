SELECT entry_id, user_id, description, start_at, ds, landed_at FROM time_entries
