-- uses: screened_records
SELECT event_id, event_type, repo_name, actor_login, org_login, created_at, origin AS file_name,
       place::INT AS position
FROM screened_records
WHERE source = 'snapshot' AND outcome = 'kept'
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY origin_time DESC, origin DESC, place DESC) = 1
