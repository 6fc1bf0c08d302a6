SELECT month, count(*) AS events, min(created_at) AS first_event, max(created_at) AS last_event,
       count(*) FILTER (actor_login IS NULL) AS null_actors,
       count(*) FILTER (actor_login = '') AS blank_actors,
       sum(length(payload))::BIGINT AS payload_chars,
       sum(length(raw_event))::BIGINT AS raw_event_chars
FROM stored_events
GROUP BY month
