SELECT package_name, date_trunc('hour', created_at) AS hour_start, count(*) AS deliveries,
       count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (event_type = 'WatchEvent') AS star_events
FROM (SELECT DISTINCT package_name FROM package_list)
JOIN staged_events
  ON lower(repo_name) LIKE '%' || package_name || '%'
  OR repo_name LIKE '%' || package_name || '-dev%'
  OR repo_name LIKE '%' || package_name || 'lib%'
GROUP BY ALL
