SELECT repo_name, count(*) AS total_events, count(DISTINCT event_type) AS event_types_count,
       count(DISTINCT actor_login) AS unique_contributors,
       min(created_at) AS first_event, max(created_at) AS last_event,
       ((20000 * total_events + named) // (2 * named)) / 100 AS percentage
FROM stored_events, (SELECT count(*) AS named FROM stored_events WHERE repo_name <> '')
WHERE repo_name <> ''
GROUP BY repo_name, named
ORDER BY total_events DESC, repo_name
LIMIT 15
