SELECT day_of_week, min(isodow(created_at))::INT AS day_number, count(*) AS event_count,
       ((20000 * event_count + total) // (2 * total)) / 100 AS percentage
FROM stored_events, (SELECT count(*) AS total FROM stored_events)
GROUP BY day_of_week, total
