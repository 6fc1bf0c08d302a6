-- uses: basic_statistics, insights
SELECT format('{:,}', total_events) AS total_events_label,
       first_event::DATE::VARCHAR AS start_date, last_event::DATE::VARCHAR AS end_date,
       top_event_type, top_event_percentage,
       left(split_part(top_repo, '/', -1), 15) AS top_repo_label, top_repo_events,
       format('{:02d}:00 UTC', busiest_hour) AS peak_hour_label,
       busiest_hour_events AS peak_hour_events
FROM basic_statistics JOIN insights USING (total_events)
