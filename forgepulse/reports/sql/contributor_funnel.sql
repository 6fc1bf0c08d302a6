WITH people AS (
    SELECT * FROM stored_events
    WHERE repo_name <> '' AND actor_login <> '' AND NOT ends_with(actor_login, '[bot]')
), interests AS (
    SELECT repo_name, actor_login, min(created_at) AS interest_at
    FROM people
    WHERE event_type IN ('WatchEvent', 'ForkEvent')
    GROUP BY ALL
), prospects AS (
    SELECT repo_name, count(DISTINCT created_at::DATE) AS dates,
           (epoch_us(min(created_at)) - epoch_us(interest_at)) / 3.6e9 AS hours
    FROM interests
    LEFT JOIN (SELECT * FROM people WHERE event_type IN ('PushEvent', 'PullRequestEvent'))
        USING (repo_name, actor_login)
    GROUP BY repo_name, actor_login, interest_at
    HAVING count(*) FILTER (created_at <= interest_at) = 0
)
SELECT repo_name, count(*) AS prospects, count(*) FILTER (dates > 0) AS converted,
       count(*) FILTER (dates > 1) AS returned,
       ((20000 * converted + count(*)) // (2 * count(*))) / 100 AS conversion_percentage,
       median(hours) AS median_hours
FROM prospects
GROUP BY repo_name
