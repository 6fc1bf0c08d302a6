-- uses: screened_records
WITH runs(as_of) AS (
    VALUES (DATE '2024-04-30'), (DATE '2024-05-07')
), dated AS (
    SELECT *, as_of - origin_time::DATE AS back, hour(origin_time) AS hour
    FROM runs, screened_records
), fast AS (
    SELECT as_of, 'fast' AS method, event_id FROM dated
    WHERE source = 'archive' AND j IS NOT NULL
      AND (back IN (0, 1, 2) AND hour IN (12, 15, 18) OR back = 0 AND hour IN (10, 11, 13, 14))
), standard AS (
    SELECT DISTINCT as_of, 'standard' AS method, event_id, source, json_normalize(j) FROM dated
    WHERE problem IS NULL AND as_of NOT IN (SELECT as_of FROM fast)
      AND (requested_repo IN (SELECT repo_name FROM watched_repos)
           OR source = 'archive' AND back IN (0, 1, 2) AND hour = 13)
)
SELECT as_of, coalesce(min(method), 'none') AS method, count(method) AS records,
       count(DISTINCT event_id) AS distinct_ids
FROM runs LEFT JOIN (FROM fast UNION ALL BY NAME FROM standard) USING (as_of)
GROUP BY as_of
