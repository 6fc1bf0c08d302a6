-- uses: event_types, top_repositories, repository_health, package_comparison
-- uses: hourly_pattern, weekday_pattern, monthly_pattern
WITH health AS (FROM repository_health ORDER BY total_events DESC, repo_name LIMIT 10)
SELECT 'event_types' AS chart, 'events' AS series, event_type AS label, count AS value
FROM event_types
UNION ALL SELECT 'top_repositories', 'events', repo_name, total_events FROM top_repositories
UNION ALL SELECT 'hourly', 'events', hour_of_day::VARCHAR, event_count FROM hourly_pattern
UNION ALL SELECT 'weekday', 'events', day_of_week, event_count FROM weekday_pattern
UNION ALL SELECT 'monthly', 'events', month, event_count FROM monthly_pattern
UNION ALL SELECT 'monthly', 'actors', month, unique_actors FROM monthly_pattern
UNION ALL SELECT 'monthly', 'repositories', month, unique_repos FROM monthly_pattern
UNION ALL SELECT 'health', 'events', repo_name, total_events FROM health
UNION ALL SELECT 'health', 'actors', repo_name, unique_contributors FROM health
UNION ALL SELECT 'health', 'event_types', repo_name, activity_diversity FROM health
UNION ALL SELECT 'packages', 'events', package_name, total_events FROM package_comparison
UNION ALL SELECT 'packages', 'actors', package_name, unique_contributors FROM package_comparison
UNION ALL SELECT 'packages', 'recent_events', package_name, events_last_30_days
FROM package_comparison
