-- uses: watched_candidates
WITH collected AS (
    FROM watched_candidates WHERE outcome = 'kept'
    QUALIFY row_number() OVER (PARTITION BY source, content ORDER BY turn) = 1
), winners AS (
    SELECT event_id, event_type, repo_name, actor_login, created_at FROM collected
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY turn DESC) = 1
), events AS (
    FROM winners UNION ALL BY NAME FROM stored_events ANTI JOIN winners USING (event_id)
)
SELECT grouping(event_type) = 1 AS is_total, event_type, count(*) AS total_events,
       min(created_at) AS first_event, max(created_at) AS last_event,
       count(DISTINCT repo_name) AS unique_repos, count(DISTINCT actor_login) AS unique_actors
FROM events
GROUP BY ROLLUP (event_type)
