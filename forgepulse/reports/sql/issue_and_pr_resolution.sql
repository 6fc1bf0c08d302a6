WITH actions AS (
    SELECT repo_name, event_type, created_at, j ->> '$.action' AS action,
           json_extract(j, '$.merged')::VARCHAR = 'true' AS merged,
           CASE WHEN json_type(j, '$.number') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j ->> '$.number' AS BIGINT) END AS number
    FROM (SELECT *, (CASE WHEN json_valid(payload) THEN payload END)::JSON AS j FROM stored_events)
    WHERE event_type IN ('IssuesEvent', 'PullRequestEvent') AND repo_name <> ''
), openings AS (
    SELECT repo_name, event_type, number, min(created_at) AS opened_at
    FROM actions
    WHERE action = 'opened'
    GROUP BY ALL
), tickets AS (
    SELECT repo_name, event_type, bool_or(closes AND merged) AS merged,
           (epoch_us(min(created_at) FILTER (closes)) - epoch_us(opened_at)) / 3.6e9 AS hours
    FROM (SELECT *, action = 'closed' AND created_at >= opened_at AS closes
          FROM actions JOIN openings USING (repo_name, event_type, number))
    GROUP BY repo_name, event_type, number, opened_at
)
SELECT repo_name, event_type, count(*) AS opened, count(hours) AS closed,
       count(*) FILTER (merged) AS merged, median(hours) AS median_hours
FROM tickets
GROUP BY ALL
