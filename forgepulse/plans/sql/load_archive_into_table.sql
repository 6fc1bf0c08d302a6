-- uses: screened_records
WITH winners AS (
    SELECT event_id, event_type, repo_name, repo_owner, actor_login, org_login, created_at,
           is_public, raw_event, processed_at, hour_of_day, day_of_week, month, year
    FROM screened_records
    WHERE source = 'archive' AND outcome = 'kept'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY origin_time DESC, place DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * EXCLUDE (payload) FROM stored_events ANTI JOIN winners USING (event_id)
