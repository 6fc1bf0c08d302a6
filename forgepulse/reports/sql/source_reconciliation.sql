-- uses: screened_records
WITH delivered AS (
    SELECT repo_name, bool_or(source = 'api') AS api, bool_or(source = 'archive') AS archive,
           event_id IN (SELECT event_id FROM stored_events) AS is_stored
    FROM screened_records
    WHERE source <> 'snapshot' AND outcome = 'kept'
    GROUP BY repo_name, event_id
)
SELECT repo_name, count(*) FILTER (api AND archive) AS in_both,
       count(*) FILTER (NOT archive) AS api_only, count(*) FILTER (NOT api) AS archive_only,
       count(*) FILTER (is_stored) AS already_stored
FROM (SELECT DISTINCT repo_name FROM watched_repos) LEFT JOIN delivered USING (repo_name)
GROUP BY repo_name
