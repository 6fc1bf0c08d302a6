SELECT CASE grouping(repo_owner, month) WHEN 0 THEN 'owner_month' WHEN 1 THEN 'owner' ELSE 'total'
       END AS level,
       repo_owner, month, count(*) AS event_count, count(DISTINCT repo_name) AS unique_repos,
       count(DISTINCT actor_login) AS unique_actors
FROM stored_events
GROUP BY ROLLUP (repo_owner, month)
