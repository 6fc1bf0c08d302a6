-- Every archive line, API array member and snapshot array member; j is null unless it is JSON.
WITH documents AS (
    SELECT 'api' AS source, request_id::VARCHAR AS origin, fetched_at AS origin_time,
           repo_name AS requested_repo, body
    FROM api_pages WHERE status_code = 200
    UNION ALL
    SELECT 'snapshot', file_name, saved_at, NULL, body FROM raw_snapshots
), arrays AS (
    SELECT * EXCLUDE (body),
           json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS members
    FROM documents
), texts AS (
    SELECT source, origin, origin_time, requested_repo,
           generate_subscripts(members, 1) AS place,
           coalesce(unnest(members)::VARCHAR, 'null') AS line
    FROM arrays
    UNION ALL
    SELECT 'archive', file_name, strptime(file_name, '%Y-%m-%d-%H.json.gz'), NULL, line_no, line
    FROM archive_lines
)
SELECT *, (CASE WHEN json_valid(line) THEN line END)::JSON AS j FROM texts
