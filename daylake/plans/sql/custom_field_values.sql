WITH cur AS (SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY landed_at DESC, ds DESC) = 1)
SELECT entry_id, CAST(i - 1 AS INTEGER) AS position, custom_fields[i].field_id AS field_id, custom_fields[i].value AS value
FROM cur, range(1, len(custom_fields) + 1) r(i) WHERE custom_fields IS NOT NULL
