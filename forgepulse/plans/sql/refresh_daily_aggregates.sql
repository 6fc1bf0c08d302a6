-- uses: daily_aggregates, upsert_events
WITH merged AS (
    SELECT created_at::DATE AS date, event_type, count(*) AS event_count,
           count(DISTINCT repo_name) AS unique_repos, count(DISTINCT actor_login) AS unique_actors
    FROM upsert_events
    GROUP BY ALL
)
SELECT coalesce(n.date, o.date) AS date, coalesce(n.event_type, o.event_type) AS event_type,
       CASE WHEN o.date IS NULL THEN 'inserted' WHEN n.date IS NULL THEN 'removed' ELSE 'updated'
       END AS change,
       coalesce(o.event_count, 0) AS old_event_count, coalesce(n.event_count, 0) AS event_count,
       coalesce(n.unique_repos, 0) AS unique_repos, coalesce(n.unique_actors, 0) AS unique_actors
FROM daily_aggregates o
FULL JOIN merged n ON o.date = n.date AND o.event_type IS NOT DISTINCT FROM n.event_type
WHERE [o.event_count, o.unique_repos, o.unique_actors]
      IS DISTINCT FROM [n.event_count, n.unique_repos, n.unique_actors]
