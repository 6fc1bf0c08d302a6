-- uses: screened_records
WITH winners AS (
    SELECT event_id, repo_name, actor_login, created_at, true AS is_loaded
    FROM screened_records
    WHERE source = 'archive' AND origin = '2024-04-29-15.json.gz' AND outcome = 'kept'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY place DESC) = 1
), events AS (
    FROM winners UNION ALL BY NAME FROM stored_events ANTI JOIN winners USING (event_id)
)
SELECT package_name, count(event_id) AS total_events, count(is_loaded) AS loaded_events,
       count(*) FILTER (created_at >= '2024-03-31') AS events_last_30_days,
       count(DISTINCT actor_login) AS unique_contributors
FROM (SELECT DISTINCT package_name FROM package_list)
LEFT JOIN events
  ON lower(repo_name) LIKE '%' || package_name || '%'
  OR repo_name LIKE '%' || package_name || '-dev%'
  OR repo_name LIKE '%' || package_name || 'lib%'
GROUP BY package_name
