SELECT created_at::DATE AS date, event_type, count(*) AS event_count,
       count(DISTINCT repo_name) AS unique_repos, count(DISTINCT actor_login) AS unique_actors
FROM stored_events
GROUP BY ALL
