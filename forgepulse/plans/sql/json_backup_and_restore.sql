-- uses: screened_records
WITH saved AS (
    SELECT *, row_number() OVER (
        PARTITION BY source ORDER BY origin_time, try_cast(origin AS BIGINT), place) AS position
    FROM screened_records
    WHERE source <> 'snapshot' AND j IS NOT NULL
)
SELECT event_id, source AS run, position, event_type, repo_name, actor_login, org_login, created_at,
       raw_event
FROM saved
WHERE outcome = 'kept'
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY source = 'archive' DESC, position DESC) = 1
