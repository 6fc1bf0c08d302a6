SELECT event_type, count(*) AS count FROM stored_events GROUP BY ALL
