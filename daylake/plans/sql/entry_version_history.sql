WITH r AS (SELECT DISTINCT * FROM time_entries),
b AS (SELECT *, lag(struct_pack(workspace_id := workspace_id, user_id := user_id, project_id := project_id, task_id := task_id, description := description, billable := billable, start_at := start_at, end_at := end_at, duration := duration, tag_ids := tag_ids, hourly_rate := hourly_rate, is_locked := is_locked, entry_type := entry_type, custom_fields := custom_fields))
    OVER (PARTITION BY entry_id ORDER BY landed_at, ds) AS p FROM r),
c AS (SELECT *, CASE WHEN p IS NULL THEN [] ELSE list_filter([
    CASE WHEN billable IS DISTINCT FROM p.billable THEN 'billable' END,
    CASE WHEN custom_fields IS DISTINCT FROM p.custom_fields THEN 'custom_fields' END,
    CASE WHEN description IS DISTINCT FROM p.description THEN 'description' END,
    CASE WHEN duration IS DISTINCT FROM p.duration THEN 'duration' END,
    CASE WHEN end_at IS DISTINCT FROM p.end_at THEN 'end_at' END,
    CASE WHEN entry_type IS DISTINCT FROM p.entry_type THEN 'entry_type' END,
    CASE WHEN hourly_rate IS DISTINCT FROM p.hourly_rate THEN 'hourly_rate' END,
    CASE WHEN is_locked IS DISTINCT FROM p.is_locked THEN 'is_locked' END,
    CASE WHEN project_id IS DISTINCT FROM p.project_id THEN 'project_id' END,
    CASE WHEN start_at IS DISTINCT FROM p.start_at THEN 'start_at' END,
    CASE WHEN tag_ids IS DISTINCT FROM p.tag_ids THEN 'tag_ids' END,
    CASE WHEN task_id IS DISTINCT FROM p.task_id THEN 'task_id' END,
    CASE WHEN user_id IS DISTINCT FROM p.user_id THEN 'user_id' END,
    CASE WHEN workspace_id IS DISTINCT FROM p.workspace_id THEN 'workspace_id' END], lambda x: x IS NOT NULL) END AS changed_fields FROM b)
SELECT entry_id, CAST(row_number() OVER w AS INTEGER) AS version, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, changed_fields,
    workspace_id, user_id, project_id, task_id, description, billable, start_at, end_at, duration, tag_ids, hourly_rate, is_locked, entry_type, custom_fields
FROM c WHERE p IS NULL OR len(changed_fields) > 0 WINDOW w AS (PARTITION BY entry_id ORDER BY landed_at, ds)
