WITH identified AS (
    SELECT event_id, repo_name, created_at,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j ->> '$.repo.id' AS BIGINT) END AS repo_id
    FROM (SELECT *, (CASE WHEN json_valid(raw_event) THEN raw_event END)::JSON AS j
          FROM stored_events)
    WHERE repo_name <> ''
), marked AS (
    SELECT *, repo_name IS DISTINCT FROM lag(repo_name) OVER (
        PARTITION BY repo_id ORDER BY created_at, event_id) AS is_renamed
    FROM identified
    WHERE repo_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_renamed) OVER (
        PARTITION BY repo_id ORDER BY created_at, event_id) AS version
    FROM marked
)
SELECT repo_id, version::INT AS version, repo_name, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY repo_id ORDER BY version) AS valid_to,
       count(*) AS events
FROM numbered
GROUP BY repo_id, version, repo_name
