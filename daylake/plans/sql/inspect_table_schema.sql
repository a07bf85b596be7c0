SELECT * FROM (VALUES ('entry_id', 'string', true), ('workspace_id', 'string', true), ('user_id', 'string', true),
 ('project_id', 'string', true), ('task_id', 'string', true), ('description', 'string', true), ('billable', 'boolean', true),
 ('start_at', 'string', true), ('end_at', 'string', true), ('duration', 'string', true), ('tag_ids', 'array<string>', true),
 ('hourly_rate', 'struct<amount:bigint,currency:string>', true), ('hourly_rate.amount', 'bigint', true), ('hourly_rate.currency', 'string', true),
 ('is_locked', 'boolean', true), ('entry_type', 'string', true), ('custom_fields', 'array<struct<field_id:string,value:string>>', true),
 ('ds', 'date', true), ('landed_at', 'timestamp_ntz', true)) v(field_path, data_type, nullable)
