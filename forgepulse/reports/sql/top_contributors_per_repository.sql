WITH activity AS (
    SELECT repo_name, actor_login, count(*) AS total_events, min(created_at) AS first_activity,
           max(created_at) AS last_activity, sum(count(*)) OVER (PARTITION BY repo_name) AS in_repo
    FROM stored_events
    WHERE repo_name <> '' AND actor_login <> ''
    GROUP BY repo_name, actor_login
)
SELECT repo_name, actor_login,
       (row_number() OVER (PARTITION BY repo_name ORDER BY total_events DESC, actor_login))::INT
           AS contributor_rank,
       total_events, first_activity, last_activity,
       ((20000 * total_events + in_repo) // (2 * in_repo)) / 100 AS percentage
FROM activity
QUALIFY contributor_rank <= 20
