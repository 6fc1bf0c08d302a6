-- The records that the standard collector visits on 2024-04-30, numbered by their turn.
-- uses: screened_records, selected_hours
WITH listed AS (
    SELECT repo_name AS requested_repo, min(list_position) AS priority
    FROM watched_repos
    GROUP BY ALL
), visited AS (
    SELECT r.*, priority, try_cast(origin AS BIGINT) AS request_id
    FROM screened_records r JOIN listed USING (requested_repo)
    UNION ALL
    SELECT r.*, days_back, 0
    FROM screened_records r JOIN selected_hours ON origin = file_name
    WHERE source = 'archive' AND preset = 'backfill' AND j IS NOT NULL
)
SELECT *, json_normalize(j)::VARCHAR AS content,
       row_number() OVER (PARTITION BY source, origin ORDER BY place) AS record_no,
       row_number() OVER (ORDER BY source, priority, origin_time, request_id, place) AS turn
FROM visited
