-- uses: screened_records
WITH ids AS (
    SELECT event_id, count(DISTINCT json_normalize(j)) AS versions, count(*) AS deliveries,
           list({file: origin, type: event_type, repo: repo_name, month: month}
                ORDER BY origin_time, place) AS seen
    FROM screened_records
    WHERE source = 'archive' AND outcome = 'kept'
    GROUP BY event_id
)
SELECT event_id, versions, deliveries, seen[1].file AS first_file, seen[-1].file AS last_file,
       seen[1].type IS DISTINCT FROM seen[-1].type AS type_changed,
       seen[1].repo <> seen[-1].repo AS repo_changed,
       seen[1].month <> seen[-1].month AS month_changed
FROM ids
WHERE versions > 1
