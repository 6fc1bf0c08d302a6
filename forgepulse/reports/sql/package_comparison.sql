-- uses: package_counters
SELECT package_name, total_events, event_types, unique_contributors,
       if(total_events > 0, push_events, NULL) AS push_events,
       if(total_events > 0, star_events, NULL) AS star_events,
       if(total_events > 0, issue_events, NULL) AS issue_events,
       if(total_events > 0, pr_events, NULL) AS pr_events,
       ((20000 * push_events + total_events) // nullif(2 * total_events, 0)) / 100
           AS push_percentage,
       events_last_30_days, total_events / 90 AS events_per_day
FROM package_counters
