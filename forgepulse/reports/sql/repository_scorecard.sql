-- uses: repository_counters, weekly_activity
WITH latest AS (
    FROM weekly_activity QUALIFY week_start = max(week_start) OVER (PARTITION BY repo_name)
)
SELECT repo_name, total_events, rank() OVER (ORDER BY total_events DESC) AS activity_rank,
       unique_contributors, recent_activity, week_start AS latest_week, weekly_events,
       growth_percentage, trend_category
FROM repository_counters LEFT JOIN latest USING (repo_name)
