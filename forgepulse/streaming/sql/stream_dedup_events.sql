SELECT staging_id, load_no, event_id, event_type, repo_name, created_at
FROM staged_events
QUALIFY row_number() OVER (PARTITION BY event_id, raw_event ORDER BY load_no, staging_id) = 1
