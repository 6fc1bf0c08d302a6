WITH RECURSIVE claims AS (
    SELECT (CASE WHEN json_valid(payload) THEN payload END) ->> '$.forkee.full_name' AS fork_name,
           repo_name AS parent_name, created_at, event_id
    FROM stored_events
    WHERE event_type = 'ForkEvent'
), parents AS (
    SELECT fork_name, first(parent_name ORDER BY created_at, event_id) AS parent_name
    FROM claims
    WHERE fork_name <> '' AND claims.parent_name NOT IN ('', fork_name)
    GROUP BY fork_name
), descendants AS (
    SELECT fork_name, parent_name AS root_name, 1 AS depth
    FROM parents
    WHERE parent_name NOT IN (SELECT fork_name FROM parents)
    UNION ALL
    SELECT p.fork_name, root_name, depth + 1
    FROM parents p JOIN descendants d ON p.parent_name = d.fork_name
)
SELECT fork_name, parent_name, root_name, depth FROM parents LEFT JOIN descendants USING (fork_name)
