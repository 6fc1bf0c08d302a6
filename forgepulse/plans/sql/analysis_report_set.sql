-- uses: event_types, top_repositories, top_contributors, repository_health
-- uses: hourly_pattern, weekday_pattern, monthly_pattern
WITH entries(report, item, events, precedence) AS (
    SELECT 'basic_statistics', 'all', count(*), 0 FROM stored_events
    UNION ALL SELECT 'insights', 'all', count(*), 0 FROM stored_events
    UNION ALL SELECT 'event_types', event_type, count, -count FROM event_types
    UNION ALL SELECT 'top_repositories', repo_name, total_events, -total_events
    FROM top_repositories
    UNION ALL SELECT 'top_contributors', actor_login, total_events, -total_events
    FROM top_contributors
    UNION ALL SELECT 'repository_health', repo_name, total_events, -total_events
    FROM repository_health
    UNION ALL SELECT 'hourly', hour_of_day::VARCHAR, event_count, hour_of_day FROM hourly_pattern
    UNION ALL SELECT 'weekday', day_of_week, event_count, day_number FROM weekday_pattern
    UNION ALL SELECT 'monthly', month, event_count, 0 FROM monthly_pattern
)
SELECT report,
       (row_number() OVER (PARTITION BY report ORDER BY precedence, item NULLS LAST))::INT
           AS position,
       item, events
FROM entries
