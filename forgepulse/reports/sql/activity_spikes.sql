WITH days AS (
    SELECT repo_name, created_at::DATE AS date, count(*) AS event_count,
           count(*) FILTER (event_type = 'WatchEvent') AS star_events
    FROM stored_events
    WHERE repo_name <> ''
    GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(b.event_count), 0) AS total,
           coalesce(sum(b.event_count * b.event_count), 0) AS squares
    FROM days d
    LEFT JOIN days b ON b.repo_name = d.repo_name AND d.date - b.date BETWEEN 1 AND 30
    WHERE d.event_count >= 10 AND d.date >= (SELECT min(created_at)::DATE + 30 FROM stored_events)
    GROUP BY ALL
)
SELECT repo_name, date, event_count, star_events, total / 30 AS baseline_mean,
       sqrt(30 * squares - total * total) / 30 AS baseline_stddev
FROM compared
WHERE 30 * event_count - total > 3 * sqrt(30 * squares - total * total)
