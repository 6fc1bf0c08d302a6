SELECT hour_of_day, count(*) AS event_count, count(DISTINCT event_type) AS unique_event_types
FROM stored_events
GROUP BY ALL
