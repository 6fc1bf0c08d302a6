WITH pushes AS (
    SELECT repo_name, event_id, created_at AS pushed_at, actor_login AS pusher_login,
           CASE WHEN json_type(j, '$.ref') = 'VARCHAR' THEN j ->> '$.ref' END AS ref,
           json_extract(j, '$.commits[*]') AS members
    FROM (SELECT *, (CASE WHEN json_valid(payload) THEN payload END)::JSON AS j FROM stored_events)
    WHERE event_type = 'PushEvent' AND repo_name <> ''
), listings AS (
    SELECT * EXCLUDE (members), generate_subscripts(members, 1) AS place, unnest(members) AS c
    FROM pushes
), firsts AS (
    SELECT *, c ->> '$.sha' AS sha
    FROM listings
    WHERE json_type(c, '$.sha') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY repo_name, sha ORDER BY pushed_at, event_id, place) = 1
)
SELECT repo_name, sha,
       row_number() OVER (PARTITION BY repo_name ORDER BY pushed_at, event_id, place) AS commit_no,
       event_id, pushed_at, pusher_login, ref,
       CASE WHEN json_type(c, '$.author.name') = 'VARCHAR' THEN c ->> '$.author.name' END
           AS author_name,
       CASE WHEN json_type(c, '$.message') = 'VARCHAR' THEN c ->> '$.message' END AS message
FROM firsts
