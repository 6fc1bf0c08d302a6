-- uses: basic_statistics, event_types, top_repositories, hourly_pattern, weekday_pattern
SELECT s.total_events, s.date_range_days, t.event_type AS top_event_type,
       t.count AS top_event_count, t.percentage AS top_event_percentage,
       h.hour_of_day AS busiest_hour, h.event_count AS busiest_hour_events,
       r.repo_name AS top_repo, r.total_events AS top_repo_events,
       r.unique_contributors AS top_repo_contributors,
       d.day_of_week AS busiest_day, d.percentage AS busiest_day_percentage
FROM basic_statistics s
LEFT JOIN (FROM event_types ORDER BY count DESC, event_type NULLS LAST LIMIT 1) t ON true
LEFT JOIN (FROM hourly_pattern ORDER BY event_count DESC, hour_of_day LIMIT 1) h ON true
LEFT JOIN (FROM top_repositories ORDER BY total_events DESC, repo_name LIMIT 1) r ON true
LEFT JOIN (FROM weekday_pattern ORDER BY event_count DESC, day_number LIMIT 1) d ON true
