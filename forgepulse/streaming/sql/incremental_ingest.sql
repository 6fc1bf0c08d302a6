-- uses: load_archive_into_table
SELECT event_id, event_type, repo_name, actor_login, org_login, created_at, month, raw_event
FROM load_archive_into_table
