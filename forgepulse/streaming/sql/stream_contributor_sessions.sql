WITH moments AS (
    SELECT actor_login, created_at, count(DISTINCT event_id) AS events,
           created_at > lag(created_at) OVER in_order + INTERVAL 30 MINUTE AS follows_pause
    FROM staged_events
    WHERE actor_login <> ''
    GROUP BY actor_login, created_at
    WINDOW in_order AS (PARTITION BY actor_login ORDER BY created_at)
), numbered AS (
    SELECT *,
           count(*) FILTER (follows_pause) OVER (PARTITION BY actor_login ORDER BY created_at) AS n
    FROM moments
)
SELECT actor_login, min(created_at) AS session_start, max(created_at) AS session_end,
       sum(events)::BIGINT AS events
FROM numbered
GROUP BY actor_login, n
