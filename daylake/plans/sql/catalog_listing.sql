SELECT * FROM (VALUES ('bronze', 'time_entries', false), ('bronze', 'workspaces', false)) v(namespace, table_name, is_temporary)
