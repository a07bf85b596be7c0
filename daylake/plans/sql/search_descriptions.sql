WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1)
SELECT entry_id, user_id, description FROM cur WHERE description IS NOT NULL
  AND contains(coalesce(nullif(trim(regexp_replace(lower(nfc_normalize(description)), '\s+', ' ', 'g')), ''), ''), 'quarterly report')
