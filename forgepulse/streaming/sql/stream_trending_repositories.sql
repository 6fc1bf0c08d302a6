WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(6 * step) AS window_start, repo_name,
           count(DISTINCT event_id) AS events
    FROM staged_events, range(4) AS steps(step)
    WHERE repo_name <> ''
    GROUP BY ALL
)
SELECT window_start, repo_name,
       (row_number() OVER (PARTITION BY window_start ORDER BY events DESC, repo_name))::INT
           AS repo_rank,
       events
FROM counts
QUALIFY repo_rank <= 15
