WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1)
SELECT c.entry_id, c.user_id, m.status, c.start_at, c.ds FROM cur c JOIN members m ON m.user_id = c.user_id
WHERE lower(trim(m.status)) <> 'active'
