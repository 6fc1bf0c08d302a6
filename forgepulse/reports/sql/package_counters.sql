-- uses: package_events
SELECT package_name, count(event_id) AS total_events, count(DISTINCT event_type) AS event_types,
       count(DISTINCT actor_login) AS unique_contributors,
       count(*) FILTER (event_type = 'PushEvent') AS push_events,
       count(*) FILTER (event_type = 'IssuesEvent') AS issue_events,
       count(*) FILTER (event_type = 'PullRequestEvent') AS pr_events,
       count(*) FILTER (event_type = 'WatchEvent') AS star_events,
       count(*) FILTER (created_at >= '2024-03-31') AS events_last_30_days
FROM package_events
GROUP BY ALL
