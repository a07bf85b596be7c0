SELECT entry_id, ds, landed_at, user_id, description, start_at FROM time_entries ORDER BY entry_id, ds, landed_at LIMIT 20
