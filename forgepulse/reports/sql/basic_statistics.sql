SELECT count(*) AS total_events, min(created_at) AS first_event, max(created_at) AS last_event,
       coalesce((epoch_us(last_event) - epoch_us(first_event)) // 86400000000, 0)
           AS date_range_days,
       count(DISTINCT repo_name) AS repositories, count(DISTINCT actor_login) AS actors,
       count(DISTINCT event_type) AS event_types, count(DISTINCT org_login) AS organizations
FROM stored_events
