-- uses: repository_counters
SELECT * EXCLUDE (recent_activity),
       ((20000 * push_events + total_events) // (2 * total_events)) / 100 AS push_percentage,
       ((20000 * (issue_events + pr_events) + total_events) // (2 * total_events)) / 100
           AS collaboration_percentage,
       recent_activity
FROM repository_counters
ORDER BY total_events DESC, repo_name
LIMIT 50
