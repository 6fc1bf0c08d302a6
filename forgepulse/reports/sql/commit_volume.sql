WITH pushes AS (
    SELECT repo_name, month, json_extract_string(j, '$.commits[*].sha') AS shas,
           CASE WHEN json_type(j, '$.size') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j ->> '$.size' AS BIGINT) END AS size
    FROM (SELECT *, (CASE WHEN json_valid(payload) THEN payload END)::JSON AS j FROM stored_events)
    WHERE event_type = 'PushEvent' AND repo_name <> ''
)
SELECT repo_name, month, count(*) AS pushes, count(*) - count(size) AS unsized_pushes,
       coalesce(sum(size), 0)::BIGINT AS commits, max(size) AS largest_push,
       len(list_distinct(flatten(list(coalesce(shas, []))))) AS listed_commits
FROM pushes
GROUP BY ALL
