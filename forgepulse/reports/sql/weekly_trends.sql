-- uses: weekly_activity
SELECT * EXCLUDE (prev_week_events)
FROM weekly_activity
WHERE week_start >= '2024-03-31'
ORDER BY growth_percentage DESC, repo_name, week_start
LIMIT 20
