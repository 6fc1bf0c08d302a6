-- uses: basic_statistics
SELECT total_events, first_event, last_event, repositories AS unique_repos,
       actors AS unique_actors, event_types AS unique_event_types
FROM basic_statistics
