SELECT actor_login, count(*) AS total_events, count(DISTINCT event_type) AS event_types_count,
       count(DISTINCT repo_name) AS repos_contributed_to,
       min(created_at) AS first_activity, max(created_at) AS last_activity
FROM stored_events
WHERE actor_login <> ''
GROUP BY ALL
ORDER BY total_events DESC, actor_login
LIMIT 20
