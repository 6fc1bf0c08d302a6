WITH parsed AS (
    SELECT repo_name, event_type, actor_login, created_at,
           (CASE WHEN json_valid(payload) THEN payload END)::JSON AS j
    FROM stored_events
    WHERE repo_name <> ''
), releases AS (
    SELECT *, row_number() OVER in_order::INT AS release_no,
           (epoch_us(released_at) - epoch_us(lag(released_at) OVER in_order)) / 86400e6
               AS days_since_previous
    FROM (
        SELECT repo_name, j ->> '$.release.tag_name' AS tag_name, min(created_at) AS released_at
        FROM parsed
        WHERE event_type = 'ReleaseEvent' AND json_type(j, '$.release.tag_name') = 'VARCHAR'
        GROUP BY ALL
    )
    WINDOW in_order AS (PARTITION BY repo_name ORDER BY released_at, tag_name)
), work AS (
    SELECT repo_name, nullif(actor_login, '') AS contributor,
           (SELECT min(release_no) FROM releases
            WHERE releases.repo_name = parsed.repo_name AND released_at >= created_at
           ) AS release_no,
           CASE WHEN event_type = 'PushEvent' AND json_type(j, '$.size') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j ->> '$.size' AS BIGINT) END AS size,
           CASE WHEN event_type = 'PullRequestEvent' AND (j -> '$.merged')::VARCHAR = 'true'
                     AND json_type(j, '$.number') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j ->> '$.number' AS BIGINT) END AS merged
    FROM parsed
    WHERE event_type IN ('PushEvent', 'PullRequestEvent')
), with_debuts AS (
    SELECT *, release_no = min(release_no) OVER (PARTITION BY repo_name, contributor) AS is_debut
    FROM work
)
SELECT repo_name, tag_name, release_no, released_at, days_since_previous,
       coalesce(sum(size), 0)::BIGINT AS commits, count(DISTINCT merged) AS merged_pull_requests,
       count(DISTINCT contributor) AS contributors,
       count(DISTINCT contributor) FILTER (is_debut) AS new_contributors
FROM releases LEFT JOIN with_debuts USING (repo_name, release_no)
GROUP BY ALL
