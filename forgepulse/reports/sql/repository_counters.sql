-- The health counters of every repository with at least ten events.
SELECT repo_name, count(*) AS total_events, count(DISTINCT actor_login) AS unique_contributors,
       count(DISTINCT event_type) AS activity_diversity,
       count(*) FILTER (event_type = 'PushEvent') AS push_events,
       count(*) FILTER (event_type = 'IssuesEvent') AS issue_events,
       count(*) FILTER (event_type = 'PullRequestEvent') AS pr_events,
       count(*) FILTER (event_type = 'WatchEvent') AS star_events,
       count(*) FILTER (created_at >= '2024-03-31') AS recent_activity
FROM stored_events
GROUP BY ALL
HAVING total_events >= 10
