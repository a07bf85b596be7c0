WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1)
SELECT nullif(trim(regexp_replace(lower(nfc_normalize(description)), '\s+', ' ', 'g')), '') AS description_key, count(*) AS est_count FROM cur WHERE nullif(trim(regexp_replace(lower(nfc_normalize(description)), '\s+', ' ', 'g')), '') IS NOT NULL GROUP BY ALL
ORDER BY est_count DESC, description_key LIMIT 20
