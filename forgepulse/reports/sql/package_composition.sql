-- uses: package_counters
SELECT package_name,
       unnest(['push_events', 'star_events', 'issue_events', 'pr_events']) AS category,
       unnest([push_events, star_events, issue_events, pr_events]) AS events,
       unnest([0, push_events, push_events + star_events, push_events + star_events + issue_events])
           AS stack_offset
FROM package_counters
